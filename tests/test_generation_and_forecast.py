"""Stand-in readings are reproducible and plausible; forecasts beat a naive guess."""

from __future__ import annotations

from pyspark.sql import functions as F

from airpanel.operators import rollups
from airpanel.operators.enrich import daily_table
from airpanel.operators.forecast import next_month_forecast
from airpanel.sources.synthetic import synthetic_readings
from airpanel.sources.tables import read_city_profiles, read_readings


def test_same_seed_same_rows_whatever_the_partitioning(spark, data_root):
    profiles = read_city_profiles(spark, f"{data_root}/sf0.001")
    a = synthetic_readings(profiles, days=60, seed=7).collect()
    b = synthetic_readings(profiles.repartition(5), days=60, seed=7).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    c = synthetic_readings(profiles, days=60, seed=8).collect()
    assert sorted(map(tuple, a), key=repr) != sorted(map(tuple, c), key=repr)


def test_generated_values_follow_the_profiles(spark, data_root):
    profiles = read_city_profiles(spark, f"{data_root}/sf0.001")
    rows = synthetic_readings(profiles, days=365, seed=42)
    assert rows.count() == profiles.count() * 365
    assert rows.select("city", "reading_date").distinct().count() == rows.count()
    stats = rows.groupBy("city").agg(F.avg("aqi").alias("m"), F.min("aqi").alias("lo")).join(profiles, "city").collect()
    for r in stats:
        assert abs(r.m - r.aqi_mean) <= 0.1 * r.aqi_mean
        assert r.lo >= 10.0
    share = rows.agg(F.avg(F.col("aqi").isNull().cast("double"))).first()[0]
    assert abs(share - 0.05) <= 0.02
    ratios = rows.where(F.col("aqi").isNotNull()).select(
        (F.col("pm25") / F.col("aqi")).alias("r25"), (F.col("pm10") / F.col("aqi")).alias("r10")
    ).agg(F.min("r25"), F.max("r25"), F.min("r10"), F.max("r10")).first()
    assert 0.34 <= ratios[0] and ratios[1] <= 0.56 and 0.59 <= ratios[2] and ratios[3] <= 0.91
    dates = rows.agg(F.min("reading_date"), F.max("reading_date")).first()
    assert (str(dates[0]), str(dates[1])) == ("2023-01-01", "2023-12-31")


def test_forecast_beats_last_value_on_held_out_months(spark, data_root):
    """Hold out each city's last month; the forecast should err less than repeating the previous month."""
    monthly = rollups.monthly_summary(daily_table(read_readings(spark, f"{data_root}/sf0.1")))
    monthly = monthly.where(F.col("avg_aqi").isNotNull())
    key = F.col("year") * 12 + F.col("month")
    last = monthly.groupBy("city").agg(F.max(key).alias("_last"))
    marked = monthly.join(last, "city")
    history = marked.where(key < F.col("_last")).drop("_last")
    truth = marked.where(key == F.col("_last")).select("city", "year", "month", F.col("avg_aqi").alias("actual"))
    prev = history.groupBy("city").agg(F.max_by("avg_aqi", key).alias("naive"), F.max(key).alias("_pk"))
    fc = next_month_forecast(history)
    # Only cities whose held-out month directly follows their history are comparable.
    scored = truth.join(fc, ["city", "year", "month"]).join(prev, "city").where(F.col("history_months") >= 24)
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_aqi") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errors.n >= 10
    assert errors.model < errors.naive
