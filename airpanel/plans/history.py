"""The full history of readings: every version of each station-day with the time it was valid.

The history lies in one folder per month of the readings.  An update reads and replaces only the months that its
readings fall in, and merging the same readings again changes nothing, so a stopped update can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from airpanel.session import partitions_for
from airpanel.sources.tables import MEASURES, READINGS_SCHEMA

KEYS = ("station_id", "reading_date", "received_at")
COLUMNS = [f.name for f in READINGS_SCHEMA.fields]
_MONTH = "month"
HISTORY_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField("version", LongType()), StructField("valid_to", TimestampNTZType()), StructField(_MONTH, IntegerType())])


def _ordered(measure: str) -> list[Column]:
    """A measure as it compares: null, then NaN, then numbers."""
    x = F.col(measure)
    return [F.when(x.isNull(), 0).when(F.isnan(x), 1).otherwise(2), x]


def versions(readings: DataFrame, spread: Sequence[str] = ()) -> DataFrame:
    """One row per station-day and time of arrival, numbered, with the arrival of the next as ``valid_to``.

    Of rows that agree in these, the greatest by source file and then by content stays.  ``spread`` names further
    columns that follow from the station-day, by which the rows are already dealt out.
    """
    station_day = Window.partitionBy(*spread, "station_id", "reading_date")
    content = station_day.orderBy("received_at", "source_file", *(c for m in MEASURES for c in _ordered(m)), "city", "remark")
    rows = readings.where("station_id is not null").withColumn("valid_to", F.lead("received_at").over(content))
    rows = rows.where("valid_to is null or valid_to > received_at")
    return rows.withColumn("version", F.row_number().over(station_day.orderBy("received_at")).cast("bigint"))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history; no rows before the first update."""
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HISTORY_SCHEMA)


def update_history(spark: SparkSession, folder: str, new_readings: DataFrame) -> DataFrame:
    """Merge readings into the history under ``folder`` and return it; a version that a new one follows is closed."""
    month = F.year("reading_date") * 100 + F.month("reading_date")
    new = new_readings.where("station_id is not null").select(*COLUMNS, month.alias(_MONTH))
    months = [r[0] for r in new.select(_MONTH).distinct().collect()]  # calendar months, however many readings
    rows = read_history(spark, folder).where(F.col(_MONTH).isin(months)).select(*new.columns).unionByName(new)
    # Rows move once: a slice of a month holds whole station-days, and becomes one file.
    parts = partitions_for(rows)
    slices = -(-2 * parts // max(1, len(months)))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("station_id"), F.lit(slices))).repartition(parts, _MONTH, "slice")
    merged = versions(rows, [_MONTH, "slice"]).select(*HISTORY_SCHEMA.names)
    # Months are replaced when all tasks have ended, so they can be read until then.
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_MONTH).parquet(folder)
    return read_history(spark, folder)
