"""Approximate aggregates within their stated bounds; versions, restatements and refreshes."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airpanel.operators import approx, quality, restatement, rollups
from airpanel.operators.enrich import daily_table
from airpanel.plans import refresh
from airpanel.sources.tables import read_readings
from tests.builders import readings
from tests.rows import diff, same_rows, spark_rows


def _rank_ok(values: list[float], got: float | None, p: float) -> bool:
    """``got`` is one of ``values`` at a sorted position within 1% of n from p * (n - 1).

    In a small group no position may lie that close to a fractional target
    (four values put the median at 1.5), so the two neighbouring positions
    are accepted as well.
    """
    import math

    n = len(values)
    if n == 0:
        return got is None
    target = p * (n - 1)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
    if lo > hi:
        return False
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n or math.floor(target) <= nearest <= math.ceil(target)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_city_median_rank_bound(spark, data_root, sample):
    src = read_readings(spark, f"{data_root}/{sample}")
    values = defaultdict(list)
    for r in src.where(F.col("city").isNotNull() & F.col("aqi").isNotNull() & ~F.isnan("aqi")).select("city", "aqi").collect():
        values[r.city].append(r.aqi)
    got = approx.approx_city_median(src).collect()
    assert {r.city for r in got} == {r.city for r in src.where(F.col("city").isNotNull()).select("city").distinct().collect()}
    for r in got:
        vals = sorted(values.get(r.city, []))
        assert r.values == len(vals)
        assert _rank_ok(vals, r.median_aqi, 0.5), r


def test_approx_monthly_quantiles_rank_bound(spark, data_root):
    daily = daily_table(read_readings(spark, f"{data_root}/sf0.01"))
    values = defaultdict(list)
    for r in daily.where(F.col("city").isNotNull() & F.col("aqi").isNotNull()).select("city", "year", "month", "aqi").collect():
        values[(r.city, r.year, r.month)].append(r.aqi)
    for r in approx.approx_monthly_quantiles(daily).collect():
        vals = sorted(values.get((r.city, r.year, r.month), []))
        assert r.values == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, p), (r, p)
        if vals:
            assert r.p50 <= r.p90 <= r.p99


def test_approx_distinct_stations_close_to_exact(spark, data_root):
    src = read_readings(spark, f"{data_root}/sf0.01")
    exact = {
        (r.city, r.year): (r.n, r.rows)
        for r in src.where(F.col("city").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("city", F.year("reading_date").alias("year"))
        .agg(F.countDistinct("station_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = approx.approx_distinct_stations(src).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.city, r.year)]
        assert r.rows == rows
        assert abs(r.stations - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_daily_table_differs_only_in_filled_values(spark, data_root):
    src = read_readings(spark, f"{data_root}/sf0.01")
    exact = daily_table(src).drop("aqi", "aqi_category").collect()
    approx_rows = approx.approx_daily_table(src).drop("aqi", "aqi_category").collect()
    assert sorted(map(tuple, exact), key=repr) == sorted(map(tuple, approx_rows), key=repr)


def test_latest_versions_prefer_later_arrival_then_file(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("A", "2023-01-01", 10.0, 1.0, 7, t1, "drop/a.csv"),
        ("A", "2023-01-01", 20.0, 1.0, 7, t2, "drop/a.csv"),
        ("A", "2023-01-01", 30.0, 1.0, 7, t2, "drop/b.csv"),
        ("A", "2023-01-02", 40.0, 1.0, None, t2, "drop/b.csv"),
    ]
    df = readings(spark, rows)
    got = [(r.station_id, r.aqi) for r in quality.latest_versions(df).collect()]
    assert got == [(7, 30.0)]
    as_of = [(r.station_id, r.aqi) for r in quality.latest_as_of(df, "2024-01-15 00:00:00").collect()]
    assert as_of == [(7, 10.0)]


def test_restatement_lists_changed_and_new_months(spark):
    import datetime as dt

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)
    rows = [
        ("A", "2023-01-01", 100.0, 1.0, 1, early),
        ("A", "2023-02-01", 100.0, 1.0, 1, early),
        ("A", "2023-02-02", 300.0, 1.0, 1, late),
        ("A", "2023-03-01", 50.0, 1.0, 1, late),
    ]
    got = {
        (r.month, r.avg_before, r.avg_after, r.poor_before, r.poor_after)
        for r in restatement.restatement_report(readings(spark, rows), "2025-01-01 00:00:00").collect()
    }
    assert got == {(2, 100.0, 200.0, 0, 1), (3, None, 50.0, None, 0)}


def test_incremental_refresh_equals_full_rebuild(spark, data_root, scratch):
    src = read_readings(spark, f"{data_root}/sf0.01")
    got = spark_rows(refresh.publish_then_refresh(spark, src, "2024-06-01 00:00:00", "inc_monthly", scratch))
    want = spark_rows(rollups.monthly_summary(daily_table(src)))
    assert same_rows(got, want), diff(got, want)


def test_refresh_keeps_untouched_cities(spark, scratch):
    import datetime as dt

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)
    rows = [("A", "2023-01-01", 10.0, 1.0, 1, early), ("B", "2023-01-01", 20.0, 1.0, 2, early),
            ("B", "2023-01-02", None, 1.0, 2, late)]
    got = refresh.publish_then_refresh(spark, readings(spark, rows), "2025-01-01 00:00:00", "inc_small", scratch)
    assert sorted((r.city, r.avg_aqi) for r in got.collect()) == [("A", 10.0), ("B", 20.0)]


def test_pollutant_correlation_matches_numpy(spark, data_root):
    import numpy as np

    from airpanel.operators.analytics import pollutant_correlation

    src = read_readings(spark, f"{data_root}/sf0.01")
    rows = src.where(F.col("city").isNotNull()).select("city", "aqi", "pm25", "pm10", "no2").collect()
    by_city = defaultdict(list)
    for r in rows:
        by_city[r.city].append(r)
    got = {r.city: r for r in pollutant_correlation(src).collect()}
    assert set(got) == set(by_city)
    for city, rs in by_city.items():
        def ok(v):
            return v is not None and v == v

        for col in ("pm25", "pm10", "no2"):
            pairs = [(r.aqi, getattr(r, col)) for r in rs if ok(r.aqi) and ok(getattr(r, col))]
            value = getattr(got[city], f"corr_{col}")
            if len(pairs) < 2 or len({p[0] for p in pairs}) < 2 or len({p[1] for p in pairs}) < 2:
                continue
            want = np.corrcoef(np.array(pairs).T)[0, 1]
            assert abs(value - want) < 1e-9, (city, col, value, want)
        assert got[city].rows == sum(1 for r in rs if ok(r.aqi))
