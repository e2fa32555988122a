"""Exact per-group order statistics.

A group's values are first counted per distinct value (a map-side combined
aggregation, so a hot group is split across many tasks); only the distinct
values of a group are then ordered, with running counts giving each value's
span of positions.  Memory and skew therefore follow the number of distinct
values, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_spans(df: DataFrame, keys: Sequence[str], value: str, copies: str | None = None) -> DataFrame:
    """(keys, value, first position, end position, n) per distinct value; a null value takes up no position.

    ``copies`` names a column that says how many values a row stands for.
    """
    each = F.when(F.col(value).isNotNull(), F.col(copies) if copies else F.lit(1)).otherwise(0)
    counted = df.groupBy(*keys, value).agg(F.sum(each).alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return (
        counted.withColumn("_end", F.sum("_c").over(ordered))
        .withColumn("_n", F.sum("_c").over(whole))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )


def _value_at(position) -> F.Column:
    return F.min(F.when((F.col("_start") <= position) & (position < F.col("_end")), F.col("_v")))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float], copies: str | None = None
) -> DataFrame:
    """Exact percentiles with linear interpolation at position ``p * (n - 1)``.

    The position and the interpolation ``lo + (hi - lo) * fraction`` are
    computed in doubles, as SQL engines do.

    Returns ``keys``, ``values`` (n, the count of non-null values) and one
    column per probability; a group without values has ``values`` 0 and
    null percentiles.
    """
    spans = _value_spans(df, keys, value, copies).withColumnRenamed(value, "_v")
    aggs = [F.first("_n").alias("values")]
    for name, p in probabilities.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo_pos = F.floor(pos)
        hi_pos = F.ceil(pos)
        spans = spans.withColumn(f"_lo_{name}", lo_pos).withColumn(f"_hi_{name}", hi_pos).withColumn(
            f"_fr_{name}", pos - lo_pos
        )
        aggs += [
            _value_at(F.col(f"_lo_{name}")).alias(f"_lo_{name}"),
            _value_at(F.col(f"_hi_{name}")).alias(f"_hi_{name}"),
            F.first(f"_fr_{name}").alias(f"_fr_{name}"),
        ]
    grouped = spans.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("values").cast("bigint").alias("values")]
    for name in probabilities:
        lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return grouped.select(*out)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", copies: str | None = None) -> DataFrame:
    """Exact median per group: the middle value, or the midpoint of the middle two.

    The midpoint is interpolated as ``lo + (hi - lo) * 0.5`` in doubles, as
    SQL engines do.  Groups without values are absent.
    """
    spans = _value_spans(df, keys, value, copies).withColumnRenamed(value, "_v").where("_n > 0")
    lower = F.floor((F.col("_n") - 1) / 2)
    upper = F.floor(F.col("_n") / 2)
    grouped = spans.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        _value_at(lower).alias("_a"),
        _value_at(upper).alias("_b"),
    )
    mid = F.col("_a") + (F.col("_b") - F.col("_a")) * F.lit(0.5)
    return grouped.select(
        *keys,
        F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(mid).alias(name),
        F.col("_n").cast("bigint").alias("values"),
    )
