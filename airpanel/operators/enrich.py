"""The enriched daily table: missing AQI filled by the city median, plus
band, calendar columns and season.

The fill value is an exact median over all of a city's dates.  Medians form
a lookup of one row per city, written once and joined back to the readings;
Spark broadcasts it as long as it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.bands import aqi_category, season_of_month
from airpanel.functions.numeric import nan_to_null
from airpanel.operators.joins import stored_lookup
from airpanel.operators.stats import exact_median
from airpanel.sources.tables import MEASURES


def clean_measures(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """Readings with NaN in every measure column turned into null."""
    present = [m for m in measures if m in readings.columns]
    return readings.withColumns({m: nan_to_null(m) for m in present})


def city_medians(readings: DataFrame, key: str = "city", value: str = "aqi") -> DataFrame:
    """Exact median of ``value`` per non-null ``key``; NaN counts as missing.

    Keys without any value are absent (their rows stay unfilled).
    """
    clean = readings.select(key, nan_to_null(value).alias(value)).where(F.col(key).isNotNull())
    return exact_median(clean, [key], value, name="_fill").drop("values")


def fill_from_lookup(readings: DataFrame, lookup: DataFrame, key: str = "city", value: str = "aqi") -> DataFrame:
    """Fill missing ``value`` from a ``(key, _fill)`` lookup with an exact key match.

    A null key matches nothing, so its rows keep their missing value.
    """
    joined = readings.join(stored_lookup(lookup), on=key, how="left")
    cols = [F.coalesce(F.col(value), F.col("_fill")).alias(value) if c == value else F.col(c) for c in readings.columns]
    return joined.select(*cols)


def add_calendar(df: DataFrame, date_col: str = "reading_date", value: str = "aqi") -> DataFrame:
    """Append ``aqi_category``, ``month``, ``year`` and ``season``."""
    month = F.month(date_col).cast("bigint")
    return df.withColumns(
        {
            "aqi_category": aqi_category(value),
            "month": month,
            "year": F.year(date_col).cast("bigint"),
            "season": season_of_month(month),
        }
    )


def daily_table(readings: DataFrame, key: str = "city") -> DataFrame:
    """Enriched daily rows, one per input row, repeats kept.

    Every input column is kept; NaN measures become null, a missing AQI is
    filled with the exact median of its city's AQI over all dates, and
    ``aqi_category``, ``month``, ``year`` and ``season`` are appended.
    """
    clean = clean_measures(readings)
    filled = fill_from_lookup(clean, city_medians(clean, key), key, "aqi")
    return add_calendar(filled)
