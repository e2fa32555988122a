"""Stand-in daily readings generated from per-city profiles.

Every random draw is a pure function of (seed, city, day, draw name): a
64-bit hash mapped to a uniform in (0, 1), and two uniforms turned into a
normal by the Box-Muller transform.  The rows are therefore identical for
the same parameters whatever the partitioning, and generation runs in
parallel: cities are split into runs of days, which are dealt to tasks
before they expand.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.session import default_parallelism

_TWO_53 = float(2**53)


def _uniform(seed: int, name: str) -> Column:
    """Uniform draw in (0, 1) keyed by seed, city, date and draw name."""
    h = F.xxhash64(F.lit(seed), F.col("city"), F.col("reading_date"), F.lit(name))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def _normal(seed: int, name: str, mean: Column | float, sd: Column | float) -> Column:
    u1 = _uniform(seed, name + ":a")
    u2 = _uniform(seed, name + ":b")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + z * F.lit(sd) if not isinstance(mean, Column) else mean + z * sd


def _round1(c: Column) -> Column:
    return F.round(c.cast("decimal(20,6)"), 1).cast("double")


def synthetic_readings(
    profiles: DataFrame,
    start: dt.date | str = "2023-01-01",
    days: int = 365,
    seed: int = 42,
    blank_rate: float = 0.05,
    aqi_floor: float = 10.0,
    days_per_run: int = 366,
) -> DataFrame:
    """One row per profile city and day from ``start`` for ``days`` days.

    AQI is normal with the city's mean and spread, rounded to one place and
    floored; PM2.5 and PM10 are fixed fractions of it drawn uniformly; NO2
    is normal (40, 15); finally AQI is blanked with probability
    ``blank_rate`` (the PM values keep the pre-blanking AQI).
    """
    start_col = F.to_date(F.lit(str(start)))
    runs = profiles.select(
        "city", "aqi_mean", "aqi_sd", F.explode(F.sequence(F.lit(0), F.lit(days - 1), F.lit(days_per_run))).alias("_from")
    )
    tasks = default_parallelism(profiles.sparkSession) * 2
    last = F.least(F.col("_from") + days_per_run, F.lit(days)) - 1
    expanded = runs.repartition(tasks, "city", "_from").select(
        "city", "aqi_mean", "aqi_sd",
        F.explode(F.sequence(F.date_add(start_col, F.col("_from")), F.date_add(start_col, last))).alias("reading_date"),
    )
    aqi = F.greatest(F.lit(aqi_floor), _round1(_normal(seed, "aqi", F.col("aqi_mean"), F.col("aqi_sd"))))
    staged = expanded.withColumn("_aqi", aqi)
    pm25 = _round1(F.col("_aqi") * (F.lit(0.35) + F.lit(0.20) * _uniform(seed, "pm25")))
    pm10 = _round1(F.col("_aqi") * (F.lit(0.60) + F.lit(0.30) * _uniform(seed, "pm10")))
    no2 = _round1(_normal(seed, "no2", 40.0, 15.0))
    blank = _uniform(seed, "blank") < F.lit(blank_rate)
    return staged.select(
        "city",
        "reading_date",
        F.when(~blank, F.col("_aqi")).alias("aqi"),
        pm25.alias("pm25"),
        pm10.alias("pm10"),
        no2.alias("no2"),
    )
