"""Readers for the stored tables.

Tables are Parquet folders or files under one base location; the base is an
argument so the same code reads a laptop sample or a cluster warehouse.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

READINGS_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("reading_date", DateType()),
        StructField("aqi", DoubleType()),
        StructField("pm25", DoubleType()),
        StructField("pm10", DoubleType()),
        StructField("no2", DoubleType()),
        StructField("station_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("source_file", StringType()),
        StructField("remark", StringType()),
    ]
)

FEED_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Measures of a reading, in table order.
MEASURES = ["aqi", "pm25", "pm10", "no2"]


def table_path(base: str, name: str) -> str:
    """Location of a stored table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_readings(spark: SparkSession, base: str) -> DataFrame:
    """Station readings, one row per station report of one day, in arrival order."""
    return read_table(spark, base, "readings")


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of uploaded city-day CSV files, one row per line."""
    return read_table(spark, base, "feed_lines")


def read_cities(spark: SparkSession, base: str) -> DataFrame:
    """The city reference list (id, name, state, zone, population, position)."""
    return read_table(spark, base, "cities")


def read_city_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Typical level and spread of daily AQI per city."""
    return read_table(spark, base, "city_profiles")


def stream_location(base: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading table ``name`` as a stream of arriving files.

    A table stored as a folder of part files is streamed from that folder.
    A table stored as one local file is streamed from its parent folder,
    keeping only that file name.
    """
    path = table_path(base, name)
    local = path[len("file:"):] if path.startswith("file:") else (path if "://" not in path else None)
    if local is not None and os.path.isfile(local):
        return base.rstrip("/"), os.path.basename(local)
    return path, None
