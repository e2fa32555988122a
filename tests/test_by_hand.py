"""Questions on inputs small enough to work out by hand, with their literal expected rows."""

from __future__ import annotations

import datetime as dt

from airpanel.operators import analytics, month_values, quality, reconciliation, rollups, stations
from airpanel.operators.enrich import daily_table
from airpanel.operators.stats import exact_percentiles
from tests.builders import annual_rows, monthly_rows, readings


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=lambda r: [(x is None, x) for x in r])


def day(text):
    return dt.date.fromisoformat(text)


def daily(spark, data):
    return daily_table(readings(spark, data))


def test_exceedance_days(spark):
    data = [("A", "2023-01-01", 200.0), ("A", "2023-01-02", 100.0), ("A", "2023-01-02", 301.0), ("A", "2024-01-01", 500.0), ("B", "2023-01-01", None)]
    days = rollups.city_day_mean(daily(spark, data))
    assert rows(rollups.city_exceedance_days(days)) == [("A", 2023, 2, 1), ("A", 2024, 1, 1), ("B", 2023, 0, 0)]


CITIES = [(1, "Ashapur", "North State", "North", 100), (2, "Belnagar", "North State", "East", 200), (3, "Ashapur", "South State", "South", None)]


def cities(spark):
    return spark.createDataFrame(CITIES, "city_id bigint, city string, state string, zone string, population bigint")


def test_city_list_joins(spark):
    annual = annual_rows(spark, [("Ashapur", 2023, 100.0, 1), ("Belnagar", 2023, 50.0, 2), ("Elsewhere", 2023, 10.0, 4)])
    merged = analytics.keyed_merge(annual, cities(spark))
    assert rows(merged, "city", "city_id", "annual_avg_aqi", "population") == [("Ashapur", 1, 100.0, 100), ("Ashapur", 3, 100.0, None), ("Belnagar", 2, 50.0, 200)]
    ranked = analytics.state_rank(annual, cities(spark))
    assert rows(ranked, "state", "city_id", "state_rank") == [("North State", 1, 1), ("North State", 2, 2), ("South State", 3, 1)]
    rolled = analytics.state_rollup(annual, cities(spark))
    assert rows(rolled, "level", "zone", "state", "avg_aqi", "poor_days", "cities") == [
        ("all", None, None, 83.3, 4, 3), ("state", None, "North State", 75.0, 3, 2), ("state", None, "South State", 100.0, 1, 1),
        ("zone", "East", None, 50.0, 2, 1), ("zone", "North", None, 100.0, 1, 1), ("zone", "South", None, 100.0, 1, 1),
    ]


def test_unknown_cities(spark):
    data = [("Ashapur", "2023-01-01", 1.0), (" ASHAPUR", "2023-01-01", 1.0), ("Nowhere", "2023-01-01", 1.0), ("Nowhere", "2023-01-02", 1.0)]
    assert rows(quality.unknown_cities(readings(spark, data), cities(spark))) == [(" ASHAPUR", 1, "Ashapur"), ("Nowhere", 2, None)]


def test_trend_and_rank_movement(spark):
    annual = annual_rows(spark, [("A", 2021, 10.0), ("A", 2022, 20.0), ("A", 2023, 60.0), ("B", 2021, 30.0), ("B", 2023, 5.0)])
    assert rows(analytics.city_trend(annual)) == [("A", 3, 25.0), ("B", 2, -12.5)]
    moved = analytics.rank_movement(analytics.annual_rank(annual))
    assert rows(moved) == [("A", 2021, 2, None, None), ("A", 2022, 1, 2, 1), ("A", 2023, 1, 1, 0), ("B", 2021, 1, None, None), ("B", 2023, 2, None, None)]


def test_duplicates_and_coverage(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    data = [("A", "2023-01-01", 1.0, 1.0, 1, early), ("A", "2023-01-01", 1.0, 1.0, 1, early), ("A", "2023-01-01", 2.0, 1.0, 1, late), ("A", "2023-03-01", None, 1.0, 2, early)]
    table = readings(spark, data)
    assert rows(quality.duplicate_key_report(table)) == [(1, day("2023-01-01"), 3, 2, early, late)]
    assert rows(quality.coverage_report(table)) == [("A", 2023, 4, 2, 2, 2, 1, 2 / 365)]


def test_bands_pollutants_and_profile(spark):
    data = [("A", "2023-01-01", 50.0, 1.0), ("A", "2023-01-02", 150.0, 2.0), ("A", "2023-01-03", None, None)]
    assert rows(rollups.band_day_counts(daily(spark, data))) == [("A", 2023, "Good", 1), ("A", 2023, "Moderate", 1), ("A", 2023, "Satisfactory", 1)]
    assert rows(rollups.pollutant_monthly(readings(spark, data))) == [("A", 2023, 1, 3, 1.5, 20.0, 30.0)]
    assert [(c, m, round(s, 6)) for c, m, s in rows(quality.profile_from_readings(readings(spark, data)))] == [("A", 100.0, 70.710678)]


def test_station_months_and_reliability(spark):
    data = [("A", "2023-01-01", 10.0, 4.0, 1), ("A", "2023-01-04", 300.0, 6.0, 1), ("A", "2023-02-01", 50.0, 2.0, 2)]
    months = rollups.station_monthly_summary(daily(spark, data))
    assert rows(months, "station_id", "month", "avg_aqi", "max_aqi", "min_aqi", "days_poor", "avg_pm25", "rolling_3m") == [(1, 1, 155.0, 300.0, 10.0, 1, 5.0, 155.0), (2, 2, 50.0, 50.0, 50.0, 0, 2.0, 50.0)]
    found = stations.station_reliability(readings(spark, data))
    assert rows(found.where("station_id = 1"), "days_reported", "coverage", "rows", "revised_days", "median_delay_days") == [(2, 0.5, 2, 0, 363.5)]


def test_seasons_norms_and_national_means(spark):
    monthly = monthly_rows(spark, [("A", 2022, 1, 10.0, 1), ("A", 2022, 2, 20.0, 2), ("A", 2023, 1, 30.0, 0), ("B", 2022, 1, 40.0, 0)])
    assert rows(rollups.season_year_summary(monthly)) == [("A", 2022, "Winter", 15.0, 3, 2), ("A", 2023, "Winter", 30.0, 0, 1), ("B", 2022, "Winter", 40.0, 0, 1)]
    assert rows(analytics.monthly_anomaly(monthly)) == [("A", 2022, 1, 10.0, 20.0, 2, -10.0), ("A", 2022, 2, 20.0, 20.0, 1, 0.0), ("A", 2023, 1, 30.0, 20.0, 2, 10.0), ("B", 2022, 1, 40.0, 40.0, 1, 0.0)]
    assert rows(analytics.national_monthly_average(monthly)) == [(2022, 1, 25.0, 2), (2022, 2, 20.0, 1), (2023, 1, 30.0, 1)]


def test_monthly_percentiles(spark):
    data = [("A", "2023-01-01", 10.0), ("A", "2023-01-02", 20.0), ("A", "2023-01-03", None), ("A", "2023-01-04", 20.0), ("B", "2023-01-01", None)]
    values = month_values.filled(month_values.month_values(readings(spark, data)))
    found = exact_percentiles(values, ["city", "year", "month"], "aqi", {"p50": 0.5, "p90": 0.9}, copies="n")
    assert rows(found) == [("A", 2023, 1, 4, 20.0, 20.0), ("B", 2023, 1, 0, None, None)]


def test_silent_stations(spark):
    listed = [(1, "A", "2020-01-01", None), (2, "A", "2020-01-01", "2023-03-08"), (3, None, "2023-03-01", None), (4, "A", "2023-03-09", None), (5, "A", "2020-01-01", None)]
    listed = spark.createDataFrame([(i, c, day(a), b and day(b)) for i, c, a, b in listed], "station_id bigint, city string, commissioned date, decommissioned date")
    data = [("A", "2023-03-01", 1.0, 1.0, 1), ("A", "2023-03-20", 1.0, 1.0, 1), ("A", "2023-03-02", None, 1.0, 5)]
    found = stations.silent_stations(listed, readings(spark, data), "2023-03-08")
    assert rows(found) == [(1, "A", day("2020-01-01"), day("2023-03-01"), 7), (3, None, day("2023-03-01"), None, 8)]


def test_station_bias(spark):
    data = [("A", "2023-01-01", 10.0, 1.0, 1), (" a", "2023-01-01", 30.0, 1.0, 1), ("A", "2023-01-01", 10.0, 1.0, 2), ("A", "2023-01-01", 30.0, 1.0, 3), ("A", "2023-01-02", 99.0, 1.0, 1)]
    assert rows(stations.station_bias(readings(spark, data))) == [(1, "a", 2023, 1, 20.0, 20.0, 1.0), (2, "a", 2023, 1, 10.0, 25.0, 0.4), (3, "a", 2023, 1, 30.0, 15.0, 2.0)]


def test_upload_reconciliation(spark):
    uploads = readings(spark, [("A", "2023-01-01", 10.0), ("A", "2023-01-02", None), ("A", "2023-01-03", 5.0), ("B", "2023-01-01", 1.0)])
    stored = readings(spark, [(" a", "2023-01-01", 10.0), ("A", "2023-01-01", 14.0), ("A", "2023-01-02", 3.0), (None, "2023-01-03", 3.0)])
    assert rows(reconciliation.upload_reconciliation(uploads, stored)) == [("a", 2023, 1, 3, 2, 2, 1, 2.0, 2.0), ("b", 2023, 1, 1, 0, 0, 0, None, None)]
