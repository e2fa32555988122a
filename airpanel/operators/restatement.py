"""Late data: how monthly figures change when late readings are added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.numeric import moment
from airpanel.operators.joins import stored_lookup
from airpanel.operators.month_values import KEYS, month_values, monthly_from_values


def restatement_report(readings: DataFrame, cutoff) -> DataFrame:
    """Monthly rows whose mean AQI or poor days differ once rows received at or after ``cutoff`` count.

    ``before`` is the monthly rollup of rows received before the cutoff and
    ``after`` that of all rows; a row present on one side only is listed
    with nulls for the other.  The readings are read once and reduced to
    counted values, from which both rollups follow.
    """
    values = stored_lookup(month_values(readings.withColumn("_early", F.col("received_at") < moment(cutoff)), "_early"))
    before, after = (
        monthly_from_values(part).select(*KEYS, F.col("avg_aqi").alias(f"avg_{name}"), F.col("days_poor").alias(f"poor_{name}"))
        for name, part in (("before", values.where("_early")), ("after", values))
    )
    # A month that is there always has a number of poor days, so a null tells that it is absent.
    changed = ~F.col("avg_before").eqNullSafe(F.col("avg_after")) | ~F.col("poor_before").eqNullSafe(F.col("poor_after"))
    return before.join(after, KEYS, "full_outer").where(changed).select(*KEYS, "avg_before", "avg_after", "poor_before", "poor_after")
