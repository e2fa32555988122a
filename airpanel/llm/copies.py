"""Exact copies by most-significant-digit radix partitioning over the text's own bytes; no digest decides equality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.tables import LOWER, UPPER, store


def exact_copies(documents: DataFrame, first_digit: int = 64, growth: int = 8) -> DataFrame:
    """Groups of texts that are equal after lower-casing A to Z; the row with the largest id stays.

    Each level splits every open group by the next bytes of its texts: 64 bytes first, then ever wider
    digits, so a text of any length takes few levels.  A group that has shrunk to one row, or whose texts
    have all ended, is settled and drops out; only the rest of the open texts is carried on.  Sizes and
    largest ids combine before the shuffle.  Groups are stored before texts look theirs up, so that Spark can
    deal the texts of one that fills a third of the table to many tasks.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the lower-cased text).  A null text counts as empty.  Rows that repeat an id and its text are
    members of one group and all have ``kept`` set if theirs is the largest id; a row without an id is
    kept only when alone.
    """
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER).cast("binary")
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("rest"), F.lit("").cast("binary").alias("node"))
    rows = rows.withColumn("text_sha256", F.sha2("rest", 256))
    width, settled = first_digit, []
    while True:
        ended = F.octet_length("rest") <= width
        rows = rows.withColumns({"digit": F.substring("rest", 1, width), "ended": ended})
        row = F.col("row") if settled else F.lit(0).cast("long")
        groups = rows.groupBy("node", "digit", "ended").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.min(row).alias("first"))
        split = rows.join(store(groups.where("group_size > 1")).hint("merge"), ["node", "digit", "ended"], "left")
        still_open = F.col("group_size").isNotNull() & ~F.col("ended")
        # After the first level a group is named by its digit, later by the number of its first row.
        node = F.col("first").cast("string").cast("binary") if settled else F.col("digit")
        level = store(split.select(
            "doc_id", "text_sha256", "keep_id", "group_size",
            F.when(still_open, node).alias("node"),
            F.when(still_open, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            (row if settled else F.monotonically_increasing_id()).alias("row"),
        ))
        settled.append(level.where("rest is null"))
        rows = level.where("rest is not null").select("doc_id", "text_sha256", "node", "rest", "row")
        if rows.isEmpty():
            break
        width *= growth
    result = reduce(DataFrame.unionByName, settled)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    return result.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), ((size == 1) | F.coalesce(F.col("doc_id") == keep, F.lit(False))).alias("kept"), "text_sha256")
