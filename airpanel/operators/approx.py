"""Approximate aggregates for very large groups.

Quantiles use Spark's mergeable quantile summaries: partial summaries are
built on every task and merged, so memory per group is bounded by the
accuracy, not by the group's size.  The default accuracy keeps the rank
error within n/10000, well inside a 1% rank bound; the result is always one
of the group's own values.  Distinct counts use HyperLogLog++ sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.numeric import nan_to_null
from airpanel.operators.enrich import add_calendar, clean_measures, fill_from_lookup

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_quantiles(
    df: DataFrame, keys, value: str, probabilities: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``values`` (non-null count) and one approximate quantile column per probability."""
    probs = list(probabilities.values())
    grouped = df.groupBy(*keys).agg(
        F.count(value).cast("bigint").alias("values"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return grouped.select(
        *keys, "values", *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)]
    )


def approx_city_median(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median AQI per non-null city (NaN as missing)."""
    rows = readings.where(F.col("city").isNotNull()).select("city", nan_to_null("aqi").alias("aqi"))
    return approx_quantiles(rows, ["city"], "aqi", {"median_aqi": 0.5}, accuracy)


def approx_monthly_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of filled AQI per city and month."""
    rows = daily.where(F.col("city").isNotNull() & F.col("year").isNotNull())
    return approx_quantiles(
        rows, ["city", "year", "month"], "aqi", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy
    )


def approx_distinct_stations(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stations and exact row count per city and year."""
    rows = readings.where(F.col("city").isNotNull() & F.col("station_id").isNotNull())
    return rows.groupBy("city", F.year("reading_date").cast("bigint").alias("year")).agg(
        F.approx_count_distinct("station_id", rsd).cast("bigint").alias("stations"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_daily_table(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """The daily table with an approximate city median as the fill value."""
    clean = clean_measures(readings)
    medians = approx_city_median(clean, accuracy).select("city", F.col("median_aqi").alias("_fill"))
    return add_calendar(fill_from_lookup(clean, medians, "city", "aqi"))
