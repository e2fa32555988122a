"""Next-month AQI forecast per city from its monthly history.

Method: a seasonal profile with a level correction.  For each city the
seasonal level of a calendar month is the mean of its monthly means for
that month over all years.  The forecast for the month after the city's
last monthly row is that month's seasonal level plus the city's recent
anomaly: the mean difference between its last ``recent`` monthly means and
their seasonal levels, damped by ``damping``.  Without a seasonal level for
the target month the forecast falls back to the mean of the recent months.

All steps are grouped aggregations and windows over monthly rows, which
hold at most one row per city and month; means use exact sums, so the
forecast does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.numeric import exact_mean, rint_places


def next_month_forecast(monthly: DataFrame, recent: int = 3, damping: float = 0.5) -> DataFrame:
    """City, target year and month, forecast mean AQI, history length and method used."""
    hist = monthly.where(F.col("avg_aqi").isNotNull()).select("city", "year", "month", "avg_aqi")
    with_season = hist.withColumn("_seasonal", exact_mean("avg_aqi", Window.partitionBy("city", "month")))
    w = Window.partitionBy("city").orderBy(F.desc("year"), F.desc("month"))
    latest = with_season.withColumn("_rn", F.row_number().over(w))
    summary = latest.groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("history_months"),
        F.max_by(F.struct("year", "month"), F.struct("year", "month")).alias("_last"),
        exact_mean(F.when(F.col("_rn") <= recent, F.col("_seasonal"))).alias("_recent_norm"),
        exact_mean(F.when(F.col("_rn") <= recent, F.col("avg_aqi"))).alias("_recent"),
        # Twelve entries at most.
        F.map_from_entries(F.collect_set(F.struct("month", "_seasonal"))).alias("_by_month"),
    )
    target = summary.select(
        "city",
        "history_months",
        (F.col("_recent") - F.col("_recent_norm")).alias("_anomaly"),
        "_recent",
        F.when(F.col("_last.month") == 12, F.col("_last.year") + 1).otherwise(F.col("_last.year")).alias("year"),
        (F.col("_last.month") % 12 + 1).alias("month"),
        F.try_element_at("_by_month", F.col("_last.month") % 12 + 1).alias("_seasonal"),
    )
    value = F.when(
        F.col("_seasonal").isNotNull(), F.col("_seasonal") + F.lit(damping) * F.col("_anomaly")
    ).otherwise(F.col("_recent"))
    method = F.when(F.col("_seasonal").isNotNull(), "seasonal").otherwise("recent")
    return target.select(
        "city",
        F.col("year").cast("bigint").alias("year"),
        F.col("month").cast("bigint").alias("month"),
        rint_places(value, 2).alias("forecast_aqi"),
        "history_months",
        method.alias("method"),
    )
