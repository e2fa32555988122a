"""Incremental refresh of a published monthly table.

Beside the monthly table stands a small table of counted values per city and month.  New readings add to
it, and the monthly table follows from it alone, moved medians and trailing means included; readings that
were counted before are not read again.  Each row names the batch that it came with, so a batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.functions.numeric import moment
from airpanel.operators.joins import stored_lookup
from airpanel.operators.month_values import added, month_values, monthly_from_values
from airpanel.plans.publish import new_run_id, publish_table


def values_table(table: str) -> str:
    """Name of the counted values behind the monthly ``table``."""
    return f"{table}_values"


def _publish(values: DataFrame, table: str, root: str, run_id: str | None) -> DataFrame:
    """Publish the monthly table, then the values behind it.

    In this order a run that stops in between can simply be repeated: it starts from the old values again.
    """
    run_id, values = run_id or new_run_id(), stored_lookup(values)
    monthly = publish_table(monthly_from_values(added(values)), table, root, run_id)
    publish_table(values, values_table(table), root, run_id)
    return monthly


def publish_monthly(readings: DataFrame, table: str, root: str, run_id: str | None = None) -> DataFrame:
    """Publish the monthly table over ``readings`` so that it can be refreshed later."""
    return _publish(month_values(readings).withColumn("batch", F.lit("first")), table, root, run_id)


def refresh_monthly(spark: SparkSession, table: str, new_readings: DataFrame, root: str, batch: str | None = None, run_id: str | None = None) -> DataFrame:
    """Bring the published monthly ``table`` up to date with ``new_readings``; equals a full rebuild.

    A ``batch`` of a name that was counted before changes nothing, so a caller may safely try again.
    """
    run_id = run_id or new_run_id()
    batch, known = batch or run_id, spark.table(values_table(table))
    if not known.where(F.col("batch") == batch).isEmpty():
        return spark.table(table)
    return _publish(known.unionByName(month_values(new_readings).withColumn("batch", F.lit(batch))), table, root, run_id)


def publish_then_refresh(spark: SparkSession, readings: DataFrame, cutoff, table: str, root: str) -> DataFrame:
    """Publish the monthly table over rows received before ``cutoff``, then refresh it with the rest."""
    publish_monthly(readings.where(F.col("received_at") < moment(cutoff)), table, root)
    return refresh_monthly(spark, table, readings.where(F.col("received_at") >= moment(cutoff)), root)
