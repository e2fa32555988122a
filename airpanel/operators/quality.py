"""Input checks: missing values, duplicate keys, profiles and coverage.

Counts per city or date combine map-side, so a hot one never lands whole on
one task.  Rows that hardly repeat are dealt out by key before they are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from airpanel.functions.numeric import exact_mean, moment, nan_to_null
from airpanel.operators.stats import exact_median
from airpanel.session import partitions_for


def is_missing(c: str) -> F.Column:
    """True when a measure is null or NaN."""
    return F.col(c).isNull() | F.isnan(F.col(c))


def null_count(readings: DataFrame, value: str = "aqi") -> DataFrame:
    """One row: readings whose ``value`` is null or NaN (each repeat counts)."""
    return readings.agg(F.count_if(is_missing(value)).cast("bigint").alias("null_aqi"))


def duplicate_count(readings: DataFrame, keys=("city", "reading_date")) -> DataFrame:
    """One row: rows beyond the first per key; a null key equals a null key."""
    per_key = readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def dataset_profile(readings: DataFrame) -> DataFrame:
    """One-row profile before cleaning: rows, cities, date range, missing AQI, duplicate city-dates.

    Computed from one aggregation per (city, date), so distinct cities and
    duplicates need no separate pass over the rows.
    """
    per_key = readings.groupBy("city", "reading_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_missing("aqi")).alias("_nulls")
    )
    per_city = per_key.groupBy("city").agg(
        F.sum("_n").alias("_n"),
        F.sum("_nulls").alias("_nulls"),
        F.sum(F.col("_n") - 1).alias("_dups"),
        F.min("reading_date").alias("_first"),
        F.max("reading_date").alias("_last"),
    )
    return per_city.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("city").cast("bigint").alias("city_count"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_aqi"),
        F.coalesce(F.sum("_dups"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def median_impute(readings: DataFrame, key: str = "city", value: str = "aqi") -> DataFrame:
    """Per city: the exact median used to fill missing AQI and how many rows it fills."""
    clean = readings.where(F.col(key).isNotNull()).select(key, nan_to_null(value).alias(value))
    missing = clean.groupBy(key).agg(F.count_if(F.col(value).isNull()).alias("_missing"))
    medians = exact_median(clean, [key], value, name="median_aqi").drop("values")
    joined = missing.join(medians, key, "left")
    return joined.select(
        key,
        "median_aqi",
        F.when(F.col("median_aqi").isNotNull(), F.col("_missing")).otherwise(F.lit(0)).cast("bigint").alias(
            "filled_rows"
        ),
    )


def coverage_report(readings: DataFrame) -> DataFrame:
    """Completeness per city and year: rows, days, months, stations, missing AQI, day coverage.

    Distinct days come from a (city, date) pre-aggregation and stations from
    a (city, year, station) one, avoiding several distinct counts at once.
    """
    named = readings.where(F.col("city").isNotNull()).withColumn("year", F.year("reading_date").cast("bigint"))
    per_day = named.groupBy("city", "year", "reading_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_missing("aqi")).alias("_nulls")
    )
    days = per_day.groupBy("city", "year").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("days_reported"),
        F.count_distinct(F.month("reading_date")).cast("bigint").alias("months_reported"),
        F.sum("_nulls").cast("bigint").alias("null_aqi"),
    )
    stations = (
        named.where(F.col("station_id").isNotNull())
        .select("city", "year", "station_id")
        .distinct()
        .groupBy("city", "year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("stations"))
    )
    year_days = F.dayofyear(F.make_date(F.col("year").cast("int"), F.lit(12), F.lit(31)))
    return days.join(stations, ["city", "year"], "left").select(
        "city",
        "year",
        "rows",
        "days_reported",
        "months_reported",
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        "null_aqi",
        (F.col("days_reported") / year_days).cast("double").alias("completeness"),
    )


def exact_dedup(readings: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, with the number of copies.

    Grouping compares null with null and NaN with NaN; revisions differ in
    some column and so stay separate rows.  Few rows repeat, so they are dealt out
    before they are grouped, to so many tasks that each groups a share that stays small.
    """
    cols = readings.columns
    # Floating-point columns are left out: grouping compares them in a form of its own.
    exact = [f.name for f in readings.schema if not isinstance(f.dataType, FractionalType)]
    dealt = readings.repartition(partitions_for(readings), *exact) if exact else readings
    return dealt.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def duplicate_key_report(readings: DataFrame, keys=("station_id", "reading_date")) -> DataFrame:
    """Keys reported more than once: rows, distinct versions and arrival span.

    Keys are counted first; only rows of the few that repeat are compared in full.
    """
    repeated = readings.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").select(*(F.col(k).alias(f"_{k}") for k in keys))
    same_key = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    versions = readings.join(repeated, same_key, "left_semi").groupBy(*readings.columns).agg(F.count("*").alias("_copies"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key


def unknown_cities(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Reading city names with no exact match in the city list, with a suggested listed name.

    The suggestion matches after trimming white space and lower-casing both
    names; the smallest listed name wins when several match.
    """
    names = readings.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    listed = cities.select(F.col("city").alias("_listed")).distinct()
    unknown = names.join(listed, names["city"] == listed["_listed"], "left_anti")
    suggestions = (
        cities.select(loose_name(F.col("city")).alias("_key"), F.col("city").alias("_match"))
        .groupBy("_key")
        .agg(F.min("_match").alias("close_match"))
    )
    return unknown.join(suggestions, loose_name(unknown["city"]) == suggestions["_key"], "left").select(
        "city", "rows", "close_match"
    )


def loose_name(c: F.Column) -> F.Column:
    """A name without surrounding white space (Unicode), lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def version_order(columns, keys=("station_id", "reading_date")) -> F.Column:
    """Ordering of versions of one key: arrival time, then source file, then the remaining values.

    The trailing values only separate rows that arrived at the same moment
    in the same file, so the choice among them is the same on every run.
    """
    rest = [c for c in columns if c not in (*keys, "received_at", "source_file")]
    return F.struct("received_at", "source_file", *rest)


def latest_versions(readings: DataFrame, keys=("station_id", "reading_date")) -> DataFrame:
    """Latest version per key: largest ``received_at``, then largest ``source_file``.

    Rows with a null key are left out.  Rows are dealt out by key before they are
    sorted, to so many tasks that each sorts a share that stays small.
    """
    cols = readings.columns
    present = readings
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    present = present.repartition(partitions_for(readings), *keys)
    newest_first = Window.partitionBy(*keys).orderBy(version_order(cols, keys).desc())
    return present.withColumn("_place", F.row_number().over(newest_first)).where("_place = 1").select(*cols)


def latest_as_of(readings: DataFrame, as_of) -> DataFrame:
    """The readings as they stood at ``as_of``: latest version received by then."""
    return latest_versions(readings.where(F.col("received_at") <= moment(as_of)))


def profile_from_readings(readings: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each city's stored AQI (NaN as missing)."""
    rows = readings.where(F.col("city").isNotNull()).select("city", nan_to_null("aqi").alias("aqi"))
    grouped = rows.groupBy("city").agg(
        F.count("aqi").alias("_n"),
        exact_mean("aqi").alias("aqi_mean"),
        F.stddev_samp("aqi").alias("_sd"),
    )
    return grouped.where(F.col("_n") > 0).select("city", "aqi_mean", F.when(F.col("_n") > 1, F.col("_sd")).alias("aqi_sd"))
