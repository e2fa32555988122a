"""Monthly figures from counted values, so that new readings only add counts.

Per city and month, equal AQI values are kept once with their number.  That small table gives the exact
city medians, the filled months and their means, and two such tables add up; rereading old readings is
never needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.bands import POOR_THRESHOLD
from airpanel.functions.numeric import mean_of_units, nan_to_null, rint_places, units
from airpanel.operators.joins import stored_lookup
from airpanel.operators.rollups import with_trailing_mean
from airpanel.operators.stats import exact_median

KEYS = ["city", "year", "month"]


def month_values(readings: DataFrame, *more_keys: str) -> DataFrame:
    """Rows per city, month and AQI value (null: missing), with the sum and number of their PM2.5 values."""
    rows = readings.where(F.col("city").isNotNull()).select(
        "city", F.year("reading_date").cast("bigint").alias("year"), F.month("reading_date").cast("bigint").alias("month"),
        nan_to_null("aqi").alias("aqi"), nan_to_null("pm25").alias("pm25"), *more_keys,
    )
    return rows.groupBy(*KEYS, "aqi", *more_keys).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(units("pm25")), F.lit(0)).cast("bigint").alias("pm25_units"), F.count("pm25").alias("pm25_n")
    )


def added(values: DataFrame) -> DataFrame:
    """The values of several sets of readings together."""
    return values.groupBy(*KEYS, "aqi").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n", "pm25_units", "pm25_n")))


def filled(values: DataFrame) -> DataFrame:
    """Missing AQI replaced by the exact median of the city over all its dates; rows without a month go."""
    medians = stored_lookup(exact_median(values, ["city"], "aqi", "_fill", copies="n").drop("values"))
    whole = values.where("year is not null and month is not null").join(medians, "city", "left")
    return whole.withColumn("aqi", F.coalesce("aqi", "_fill")).drop("_fill")


def monthly_from_values(values: DataFrame) -> DataFrame:
    """The monthly summary per city, equal to the one made from the readings themselves."""
    known = F.when(F.col("aqi").isNotNull(), F.col("n"))
    months = filled(values).groupBy(*KEYS).agg(
        rint_places(mean_of_units(F.sum(units("aqi") * F.col("n")), F.coalesce(F.sum(known), F.lit(0)))).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.coalesce(F.sum(F.when(F.col("aqi") > float(POOR_THRESHOLD), F.col("n"))), F.lit(0)).cast("bigint").alias("days_poor"),
        rint_places(mean_of_units(F.sum("pm25_units"), F.sum("pm25_n"))).alias("avg_pm25"),
    )
    return with_trailing_mean(months, "city")
