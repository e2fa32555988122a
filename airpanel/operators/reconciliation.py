"""Reconciles two sources of daily values per city and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.numeric import exact_mean, nan_to_null
from airpanel.operators.quality import loose_name


def _city_days(rows: DataFrame, name: str) -> DataFrame:
    days = rows.select(loose_name(F.col("city")).alias("city"), "reading_date", nan_to_null("aqi").alias("aqi"))
    days = days.where("city is not null and reading_date is not null").groupBy("city", "reading_date")
    return days.agg(exact_mean("aqi").alias(name), F.lit(True).alias(f"has_{name}"))


def upload_reconciliation(uploads: DataFrame, readings: DataFrame) -> DataFrame:
    """Per city and month: days present in either source and in both, and how far their AQI differs.

    Each source is first reduced to one mean per city and day, so the join sees no repeated rows.  City
    names are compared without case and surrounding white space.
    """
    both = _city_days(uploads, "upload").join(_city_days(readings, "reading"), ["city", "reading_date"], "full_outer")
    apart = F.abs(F.col("upload") - F.col("reading"))
    year, month = (f("reading_date").cast("bigint") for f in (F.year, F.month))
    return both.groupBy("city", year.alias("year"), month.alias("month")).agg(
        F.count("has_upload").cast("bigint").alias("upload_days"),
        F.count("has_reading").cast("bigint").alias("reading_days"),
        F.count_if(F.col("has_upload") & F.col("has_reading")).cast("bigint").alias("common_days"),
        F.count(apart).cast("bigint").alias("compared_days"),
        F.avg(apart).alias("mean_abs_diff"),
        F.max(apart).alias("max_abs_diff"),
    )
