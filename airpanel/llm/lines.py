"""Removes boilerplate lines: those that stand on many different sites.

Everything is DataFrame functions.  A HyperLogLog sketch per line hash counts the sites; sketches merge
before and after the shuffle, so a line that a third of all documents carry is as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.tables import own, store


def widespread_lines(lines: DataFrame, min_sites: int = 10, precision: int = 12, errors: float = 4.0) -> DataFrame:
    """Hashes of lines that stand on at least ``min_sites`` sites, with their first ``place``.

    ``lines`` has ``line`` (a hash), ``site`` and ``place``.  A sketch of ``2**precision`` registers has a
    relative standard error of about ``1.04 / 2**(precision / 2)``; a line whose estimate lies within
    ``errors`` of these from the threshold gets an exact count of its distinct sites.  Candidates are stored first:
    Spark then knows how few they are, and finds their places without a shuffle of all lines.
    """
    margin = max(1.0, min_sites * errors * 1.04 / 2 ** (precision / 2))
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(precision)).alias("sites"), F.min("place").alias("first"), F.count("*").alias("n"))
    sketched = sketched.where(F.col("n") >= min_sites).select("line", "first", F.hll_sketch_estimate("sites").alias("spread"))
    sketched = store(sketched.where(F.col("spread") >= min_sites - margin))
    sure = sketched.where(F.col("spread") > min_sites + margin)
    near = sketched.where(F.col("spread") <= min_sites + margin)
    # Dealt anew by line and site, a line that fills many rows can be split while it is looked up.
    exact = lines.join(near, "line").select("line", "first", "site").repartition("line", "site").distinct().groupBy("line", "first").agg(F.count("site").alias("spread"))
    return sure.select("line", "first").unionByName(exact.where(F.col("spread") >= min_sites).select("line", "first"))


def drop_boilerplate(documents: DataFrame, min_sites: int = 10, site: str = "source", counts: bool = True) -> DataFrame:
    """The documents without boilerplate lines, all columns kept, and with ``counts`` also ``n_lines`` and ``n_removed``.

    A line counts by its text without surrounding blanks; blank lines are never boilerplate.  The first
    place of a boilerplate line, by smallest ``doc_id``, keeps it, so that a document with many copies
    does not vanish with them.  A row without a site adds no site but loses its boilerplate too.  Null
    texts stay null; a text may become empty.  Repeated rows have the same places and lose the same lines.
    The counts replace columns of their names; any other column may have any name.
    """
    documents = documents.drop("n_lines", "n_removed") if counts else documents
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    lines = documents.select(row.alias("row"), own(site).cast("string").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where("trim(line) <> ''").select(F.struct("row", "at").alias("place"), "site", F.xxhash64(F.trim("line")).alias("line"))
    found = store(widespread_lines(lines, min_sites)).withColumnRenamed("line", "hash")
    gone = lines.join(found, F.col("line") == F.col("hash")).where("place <> first")
    gone = gone.groupBy(F.col("place.row.id").alias("id"), F.col("place.row.text").alias("hash")).agg(F.collect_set("place.at").alias("gone"))
    rows = documents.select(F.struct(*map(own, documents.columns)).alias("document"))
    column = lambda name: F.col("document").getField(name)
    joined = rows.join(gone, column("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(column("text")) == F.col("hash")), "left")
    split = F.split(column("text"), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone")
    text = F.when(F.col("gone").isNull(), column("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n"))
    n_lines = F.when(column("text").isNull(), 0).otherwise(F.size(split)).alias("n_lines")
    n_removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed")
    return joined.select(*((text if c == "text" else column(c)).alias(c) for c in documents.columns), *([n_lines, n_removed] if counts else []))
