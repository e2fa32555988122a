"""Rollups of the daily table: months, years, days, seasons and bands.

Group-bys run as partial aggregations before the shuffle, so a city holding
a large share of the rows is combined on every task first.  Windows run only
over already-aggregated monthly or daily rows, partitioned by their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.bands import POOR_THRESHOLD, aqi_category, season_of_month
from airpanel.functions.numeric import mean_away, mean_even, mean_of_units, nan_to_null, rint_places, units
from airpanel.operators.quality import loose_name

MONTHLY_COLUMNS = [
    "city", "year", "month", "season", "avg_aqi", "max_aqi", "min_aqi", "days_poor", "avg_pm25", "rolling_3m",
]


def trailing_mean(
    value: str, keys: Sequence[str], order: Sequence[str], rows: int = 3, places: int = 2
) -> F.Column:
    """Exact mean of the non-null ``value`` over this row and the ``rows - 1`` before it.

    The frame counts rows, so a missing month is skipped rather than filled;
    the result is rounded half to even.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return mean_even(value, places, window=w)


def monthly_by(daily: DataFrame, key: str, rolling_rows: int = 3) -> DataFrame:
    """Monthly measures per ``key``: means, extremes, poor days and a trailing mean."""
    rows = daily.where(F.col(key).isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    grouped = rows.groupBy(key, "year", "month").agg(
        mean_even("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.count_if(F.col("aqi") > F.lit(float(POOR_THRESHOLD))).cast("bigint").alias("days_poor"),
        mean_even("pm25").alias("avg_pm25"),
    )
    return with_trailing_mean(grouped, key, rolling_rows)


def with_trailing_mean(months: DataFrame, key: str, rolling_rows: int = 3) -> DataFrame:
    """Monthly measures in their published order, with the season and the trailing mean."""
    return months.select(
        key,
        "year",
        "month",
        season_of_month("month").alias("season"),
        "avg_aqi",
        "max_aqi",
        "min_aqi",
        "days_poor",
        "avg_pm25",
        trailing_mean("avg_aqi", [key], ["year", "month"], rolling_rows).alias("rolling_3m"),
    )


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Monthly rollup per city from the enriched daily table (null cities left out)."""
    return monthly_by(daily, "city")


def station_monthly_summary(daily: DataFrame) -> DataFrame:
    """Monthly rollup per station, with the same measures as the city rollup."""
    return monthly_by(daily, "station_id").drop("season")


def rolling_mean(monthly: DataFrame, n: int = 3, order_by=("year", "month")) -> DataFrame:
    """Trailing mean of each city's monthly mean over ``n`` monthly rows.

    ``order_by=("month", "year")`` orders by month first, which only makes
    sense for a single year of data.
    """
    return monthly.select(
        "city", "year", "month", "avg_aqi",
        trailing_mean("avg_aqi", ["city"], list(order_by), n).alias("rolling"),
    )


def annual_summary(monthly: DataFrame) -> DataFrame:
    """Annual figures per city: unweighted mean of monthly means and total poor days."""
    return monthly.groupBy("city", "year").agg(
        mean_away("avg_aqi").alias("annual_avg_aqi"),
        F.sum("days_poor").cast("bigint").alias("total_poor_days"),
    )


def city_day_mean(daily: DataFrame) -> DataFrame:
    """One row per city and date: row count, exact mean and maximum of the filled AQI."""
    return daily.where(F.col("city").isNotNull()).groupBy("city", "reading_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        mean_even("aqi").alias("day_aqi"),
        F.max("aqi").alias("max_aqi"),
    )


def city_exceedance_days(city_days: DataFrame, threshold: float = float(POOR_THRESHOLD)) -> DataFrame:
    """Per city and year: days with a mean AQI, and those whose mean lies above ``threshold``."""
    return city_days.groupBy("city", F.year("reading_date").cast("bigint").alias("year")).agg(
        F.count("day_aqi").cast("bigint").alias("days"),
        F.count_if(F.col("day_aqi") > threshold).cast("bigint").alias("exceedance_days"),
    )


def pollutant_monthly(readings: DataFrame) -> DataFrame:
    """Monthly means of PM2.5, PM10 and NO2 per city, values as stored (NaN as missing)."""
    rows = readings.where(F.col("city").isNotNull()).select(
        "city",
        F.year("reading_date").cast("bigint").alias("year"),
        F.month("reading_date").cast("bigint").alias("month"),
        *[nan_to_null(c).alias(c) for c in ("pm25", "pm10", "no2")],
    )
    return rows.groupBy("city", "year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        mean_even("pm25").alias("avg_pm25"),
        mean_even("pm10").alias("avg_pm10"),
        mean_even("no2").alias("avg_no2"),
    )


def season_year_summary(monthly: DataFrame) -> DataFrame:
    """Mean AQI, poor days and month count per city, year and season."""
    return monthly.groupBy("city", "year", "season").agg(
        mean_away("avg_aqi").alias("season_avg"),
        F.sum("days_poor").cast("bigint").alias("poor_days"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
    )


def band_day_counts(daily: DataFrame) -> DataFrame:
    """Daily rows per city, year and AQI band, after filling."""
    return (
        daily.where(F.col("city").isNotNull())
        .groupBy("city", "year", "aqi_category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def category_bands(readings: DataFrame) -> DataFrame:
    """Each distinct stored AQI value (NaN as null) with its band and row count."""
    values = readings.select(nan_to_null("aqi").alias("aqi")).groupBy("aqi").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return values.select("aqi", aqi_category("aqi").alias("aqi_category"), "rows")


def season_lookup(readings: DataFrame) -> DataFrame:
    """Each calendar month present, its season and the rows in it."""
    months = readings.groupBy(F.month("reading_date").cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return months.where(F.col("month").isNotNull()).select("month", season_of_month("month").alias("season"), "rows")


def population_exposure(readings: DataFrame, cities: DataFrame, threshold: float = float(POOR_THRESHOLD)) -> DataFrame:
    """Per state and year: person-days with a value, those above ``threshold``, and the mean AQI that people had.

    Names match without case and surrounding white space; a name listed twice counts for each city.  Readings
    become city-days, then city-years, before they meet the city list.
    """
    rows = readings.select("city", "reading_date", nan_to_null("aqi").alias("aqi")).where("city is not null and aqi is not null")
    by_name = rows.groupBy("city", "reading_date").agg(F.sum(units("aqi")).alias("total"), F.count("*").alias("n"))
    days = by_name.groupBy(loose_name(F.col("city")).alias("name"), "reading_date").agg(rint_places(mean_of_units(F.sum("total"), F.sum("n"))).alias("aqi"))
    years = days.groupBy("name", F.year("reading_date").cast("bigint").alias("year")).agg(
        F.count("*").alias("days"), F.count_if(F.col("aqi") > threshold).alias("poor"), F.sum("aqi").alias("sum"))
    people = cities.where("population is not null").select(loose_name(F.col("city")).alias("name"), "city_id", "state", "population")
    people_times = lambda c: F.sum(F.col("population") * F.col(c))
    return years.join(people, "name").groupBy("state", "year").agg(
        F.count_distinct("city_id").alias("cities"), people_times("days").alias("person_days"), people_times("poor").alias("poor_person_days"),
        F.try_divide(people_times("sum"), F.nullif(people_times("days"), F.lit(0))).alias("exposure"))
