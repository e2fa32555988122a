"""What each of several quality filters removes, for every order in which they could run.

Documents are reduced to the set of filters that they fail.  The few different sets then walk through all
orders in higher-order SQL functions: an order folds over its filters, and the results of all sets add up
element by element.  So the number of orders costs nothing per document.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters, in the order of their bits: too short, repetitive, shouting, odd marks, copy of an earlier text.
FILTERS = "ABCDE"
BLANKS = " \t\n\x0b\f\r"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(rows: DataFrame) -> DataFrame:
    """``rows`` with ``failed`` in place of ``text``: a bit for each of the first four filters that the text fails."""
    words = F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[\x20\x09-\x0D]+"))
    rows = rows.withColumn("trimmed", F.btrim("text", F.lit(BLANKS))).withColumn("words", words)
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    # One after another, so that a text is split only once.
    rows = rows.withColumns({"n": F.size("words"), "distinct": F.size(F.array_distinct("words"))})
    fails = [F.col("n") < 100, 100 * F.col("distinct") < 80 * F.col("n"), 100 * capitals > 10 * F.length("text"), F.col("text").rlike(r"[#$%&*|]")]
    return rows.withColumn("failed", sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(fails)), F.lit(0))).drop("text", "trimmed", "words", "n", "distinct")


def with_copies(rows: DataFrame) -> DataFrame:
    """Counts ``n`` of documents by ``part``, ``failed``, ``good`` and ``toxic``, the last filter's bit now set for copies.

    All rows of a text but the one with the smallest id fail.  They are counted in groups before and after the
    shuffle and never joined back, so a text that fills a third of the table is no burden.
    """
    cell = ["part", "failed", "good", "toxic"]
    texts = rows.groupBy("digest", *cell).agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"))) == 1
    counts = texts.withColumn("originals", first.cast("long")).groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("originals").alias("originals"))
    copies = F.struct((F.col("failed") + (1 << len(FILTERS) - 1)).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))
    both = F.explode(F.array(F.struct("failed", F.col("originals").alias("n")), copies)).alias("cell")
    return counts.select("part", "good", "toxic", both).select("part", "good", "toxic", "cell.*").where("n > 0")


def _steps(order: Column) -> Column:
    """What the filters of ``order``, given as bits, do one after another to the documents of one row."""
    n = F.col("n")

    def step(state: Column, bit: Column) -> Column:
        here, fails = state["here"], F.col("failed").bitwiseAND(bit) > 0
        removed = here & fails
        true = {
            "kept": here & ~fails, "removed": removed, "redundant": ~here & fails, "unique_fails": F.col("failed") == bit,
            "good_lost": removed & F.col("good"), "toxic_lost": removed & F.col("toxic"),
        }
        found = F.struct(*(F.when(true[c], n).otherwise(0).alias(c) for c in COUNTS))
        return F.struct((here & ~fails).alias("here"), F.concat(state["steps"], F.array(found)).alias("steps"))

    none = F.array().cast(f"array<struct<{','.join(c + ':bigint' for c in COUNTS)}>>")
    return F.aggregate(order, F.struct(F.lit(True).alias("here"), none.alias("steps")), step, lambda state: state["steps"])


def _sums(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(*((x[c] + y[c]).alias(c) for c in COUNTS)))


def every_order(cells: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` from counts ``n`` by ``part``, ``failed``, ``good`` and ``toxic``."""
    names = ["".join(p) for p in permutations(FILTERS)]
    orders = F.lit([[1 << FILTERS.index(f) for f in name] for name in names])
    folded = cells.select("part", F.flatten(F.transform(orders, _steps)).alias("steps"))
    # At most 2**5 sets of failures, times four kinds of labels, meet in a part.
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("all"))
    total = F.aggregate(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), F.get("all", F.lit(0)), _sums)
    rows = merged.select("part", F.posexplode(total).alias("at", "counts"))
    order, step = F.get(F.lit(names), (F.col("at") / len(FILTERS)).cast("int")), (F.col("at") % len(FILTERS) + 1).cast("int")
    rows = rows.select("part", order.alias("filter_order"), step.alias("step"), "counts.*")
    own = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(own))


def filter_interactions(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter does at every place in every order, within each value of ``part``.

    A document fails filter A with under 100 words, B with under 80 % distinct words, C with over 10 % capitals
    among its characters, D with one of the marks ``#$%&*|``, and E if a smaller ``doc_id`` anywhere has the same
    text.  Per step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but gone before),
    ``unique_fails`` (failing no other filter), removed ones labelled good (``good_lost``) or toxic
    (``toxic_lost``), and ``shapley``, what the filter removes over all orders together.

    A null text counts as empty and a null ``part`` as an empty string.  Labels that repeat a ``doc_id`` count
    as one; a document without labels is neither good nor toxic.  Of rows that repeat an id and its text one is
    the original; rows without an id come last.  An empty table gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = failed_by_text(rows.withColumn("digest", F.unhex(F.sha2("text", 256))))
    is_one = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(is_one("quality"), is_one("toxic"))
    good, toxic = (F.coalesce(c, F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    return every_order(with_copies(rows.join(marks, "doc_id", "left").select("doc_id", "part", "failed", "digest", good, toxic)))
