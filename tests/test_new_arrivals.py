"""Results after new data arrived in a running session, and the jobs that publish."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airpanel.operators.enrich import daily_table
from airpanel.plans import jobs, refresh
from airpanel.sources.feed import csv_extract, feed_bad_lines
from airpanel.sources.tables import FEED_LINES_SCHEMA, read_readings
from tests.builders import readings

HEADER = "City,Date,AQI,PM2.5,PM10,NO2"


@pytest.fixture
def tables(spark, scratch):
    readings(spark, [("A", "2023-01-01", 10.0), ("A", "2023-01-02", None)]).coalesce(1).write.parquet(f"{scratch}/readings.parquet")
    return scratch


def test_medians_follow_new_arrivals(spark, tables):
    job = lambda: sorted(r.aqi for r in jobs.daily_table(spark, tables).collect())
    run = lambda: [(r.avg_aqi, r.days_poor) for r in jobs.aqi_etl_run(spark, tables).collect()]
    assert job() == [10.0, 10.0] and run() == [(10.0, 0)]
    readings(spark, [("A", f"2023-01-{d:02}", 300.0) for d in range(3, 8)]).coalesce(1).write.mode("append").parquet(f"{tables}/readings.parquet")
    assert job() == [10.0, *[300.0] * 6] and run() == [(258.57, 6)]


def test_new_uploads_are_parsed(spark, scratch):
    path = f"{scratch}/feed_lines.parquet"
    upload = lambda name: spark.createDataFrame([(name, 1, HEADER), (name, 2, "A,2023-01-01,1,1,1,1")], FEED_LINES_SCHEMA).coalesce(1)
    upload("one").write.parquet(path)
    assert csv_extract(spark.read.parquet(path)).count() == 1
    upload("two").write.mode("append").parquet(path)
    assert csv_extract(spark.read.parquet(path)).count() == 2 and feed_bad_lines(spark.read.parquet(path)).count() == 0


def test_open_quotes_are_set_aside(spark):
    lines = [HEADER, '"A,2023-01-01,1,1,1,1', '"A, b",2023-01-01,1,1,1,1', '"A ""x""",2023-01-01,1,1,1,1', 'A,2023-01-01,1,1,1,"']
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], FEED_LINES_SCHEMA)
    assert sorted(r.city for r in csv_extract(lines).collect()) == ['A "x"', "A, b"]
    assert sorted(r.line_no for r in feed_bad_lines(lines).collect()) == [2, 5]


def test_refresh_reads_only_new_rows(spark, scratch):
    early = [("A", "2023-01-01", 10.0), ("A", "2023-01-02", None), ("B", "2023-01-01", 7.0)]
    late = [("A", "2023-02-01", 300.0), ("A", "2023-02-02", 310.0)]
    refresh.publish_monthly(readings(spark, early), "refreshed", scratch)
    for _ in range(2):  # a batch that is sent again counts once
        got = refresh.refresh_monthly(spark, "refreshed", readings(spark, late), scratch, batch="February")
    assert {(r.city, r.month, r.avg_aqi, r.days_poor, r.rolling_3m) for r in got.collect()} == {("A", 1, 155.0, 1, 155.0), ("A", 2, 305.0, 2, 230.0), ("B", 1, 7.0, 0, 7.0)}


def test_model_fill_beats_the_median(spark, data_root):
    src = read_readings(spark, f"{data_root}/sf0.01")
    got = jobs.aqi_model_fill(spark, f"{data_root}/sf0.01").cache()
    assert got.where("estimate is null or isnan(estimate) or estimate < 0").count() == 0
    early = src.where("reading_date < '2024-01-01' and aqi is not null and not isnan(aqi)")
    medians, overall = early.groupBy("city").agg(F.median("aqi").alias("m")), early.agg(F.median("aqi")).first()[0]
    errors = got.where("aqi is not null").join(medians, "city", "left").agg(F.avg(F.abs(F.col("estimate") - F.col("aqi"))), F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("aqi")))).first()
    assert errors[0] <= 0.5 * errors[1]


def test_daily_rows_without_any_reading(spark):
    assert daily_table(readings(spark, [])).count() == 0
