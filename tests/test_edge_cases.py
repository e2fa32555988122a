"""Edge cases of cleaning, banding, rolling up and ranking, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from airpanel.operators import analytics, quality, rollups
from airpanel.operators.enrich import daily_table
from tests.builders import annual_rows, monthly_rows, readings


def _daily_aqi(spark, rows):
    return [(r.city, r.aqi, r.aqi_category) for r in daily_table(readings(spark, rows)).orderBy("reading_date").collect()]


def test_even_count_median_fills_with_midpoint(spark):
    got = _daily_aqi(spark, [("A", "2023-01-01", 10.0), ("A", "2023-01-02", 40.0), ("A", "2023-01-03", None)])
    assert got[2] == ("A", 25.0, "Good")


def test_repeats_count_toward_the_median(spark):
    rows = [("A", "2023-01-01", 10.0), ("A", "2023-01-01", 10.0), ("A", "2023-01-02", 70.0), ("A", "2023-01-03", None)]
    assert _daily_aqi(spark, rows)[-1][1] == 10.0


def test_nan_is_missing_and_gets_filled(spark):
    got = _daily_aqi(spark, [("A", "2023-01-01", 30.0), ("A", "2023-01-02", float("nan"))])
    assert got[1][1] == 30.0


def test_all_null_city_stays_null_and_severe(spark):
    rows = [("B", "2023-01-01", None), ("B", "2023-01-02", None)]
    assert _daily_aqi(spark, rows) == [("B", None, "Severe"), ("B", None, "Severe")]
    monthly = rollups.monthly_summary(daily_table(readings(spark, rows))).collect()
    assert len(monthly) == 1 and monthly[0].avg_aqi is None and monthly[0].days_poor == 0


def test_null_city_is_not_filled_and_left_out_of_months(spark):
    rows = [(None, "2023-01-01", 7.0), (None, "2023-01-02", None), ("A", "2023-01-01", 50.0)]
    daily = daily_table(readings(spark, rows))
    assert daily.where(F.col("city").isNull()).where(F.col("aqi").isNull()).count() == 1
    assert rollups.monthly_summary(daily).where(F.col("city").isNull()).count() == 0


def test_band_edges_are_inclusive(spark):
    values = [-1.0, 50.0, 50.1, 100.0, 100.1, 200.0, 200.1, 300.0, 300.1]
    rows = [("A", f"2023-01-{i + 1:02d}", v) for i, v in enumerate(values)]
    daily = daily_table(readings(spark, rows)).orderBy("reading_date")
    assert [r.aqi_category for r in daily.collect()] == [
        "Good", "Good", "Satisfactory", "Satisfactory", "Moderate", "Moderate", "Poor", "Poor", "Severe",
    ]
    assert rollups.monthly_summary(daily).first().days_poor == 3


def test_imputed_value_can_be_a_poor_day(spark):
    rows = [("A", "2023-01-01", 250.0), ("A", "2023-01-02", 350.0), ("A", "2023-01-03", None)]
    assert rollups.monthly_summary(daily_table(readings(spark, rows))).first().days_poor == 3


def test_duplicates_counted_not_removed(spark):
    rows = [("A", "2023-01-01", 1.0)] * 3 + [("A", "2023-01-02", 1.0)] + [(None, "2023-01-01", 1.0)] * 2
    df = readings(spark, rows)
    assert quality.duplicate_count(df).first().duplicate_rows == 3
    assert daily_table(df).count() == 6
    profile = quality.dataset_profile(df).first()
    assert (profile.row_count, profile.city_count, profile.duplicate_rows) == (6, 1, 3)


def test_seasons_follow_calendar_months(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12]
    rows = [("A", f"2023-{m:02d}-01", 10.0) for m in months]
    got = [r.season for r in daily_table(readings(spark, rows)).orderBy("reading_date").collect()]
    assert got == ["Winter", "Spring", "Spring", "Monsoon", "Monsoon", "Post-Monsoon", "Post-Monsoon", "Winter"]


def test_missing_months_are_skipped_by_rolling_and_change(spark):
    monthly = monthly_rows(spark, [("A", 2023, 1, 10.0), ("A", 2023, 2, 20.0), ("A", 2023, 4, 60.0), ("A", 2023, 7, 100.0)])
    rolling = [r.rolling for r in rollups.rolling_mean(monthly).orderBy("month").collect()]
    assert rolling == [10.0, 15.0, 30.0, 60.0]
    change = [r.change for r in analytics.monthly_change(monthly, "A").collect()]
    assert change == [None, 10.0, 40.0, 40.0]


def test_rolling_crosses_the_year_boundary_in_calendar_order(spark):
    monthly = monthly_rows(spark, [("A", 2022, 11, 10.0), ("A", 2022, 12, 20.0), ("A", 2023, 1, 60.0)])
    got = [r.rolling for r in rollups.rolling_mean(monthly).orderBy("year", "month").collect()]
    assert got == [10.0, 15.0, 30.0]


def test_annual_is_mean_of_monthly_means(spark):
    rows = [("A", "2023-01-05", 100.0)] + [("A", f"2023-02-0{d}", 200.0) for d in (1, 2, 3)]
    monthly = rollups.monthly_summary(daily_table(readings(spark, rows)))
    assert rollups.annual_summary(monthly).first().annual_avg_aqi == 150.0


def test_rank_ties_share_a_rank_and_leave_a_gap(spark):
    annual = annual_rows(spark, [("A", 2023, 100.0), ("B", 2023, 100.0), ("C", 2023, 50.0), ("D", 2023, None)])
    got = {r.city: r.rank for r in analytics.annual_rank(annual).collect()}
    assert got == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_worst_month_tie_goes_to_earliest(spark):
    monthly = monthly_rows(spark, [("A", 2023, 3, 90.0), ("A", 2023, 7, 90.0), ("A", 2023, 5, 10.0)])
    got = analytics.worst_month(monthly).collect()
    assert [(r.year, r.month) for r in got] == [(2023, 3)]


def test_equal_to_national_mean_is_below(spark):
    annual = annual_rows(spark, [("A", 2023, 50.0), ("B", 2023, 100.0), ("C", 2023, 150.0)])
    got = {r.city: r.vs_nat for r in analytics.versus_national(annual).collect()}
    assert got == {"A": "Below", "B": "Below", "C": "Above"}


def test_empty_pivot_cell_is_null(spark):
    monthly = monthly_rows(spark, [("A", 2023, 1, 80.0), ("A", 2023, 2, 90.0)])
    row = analytics.season_pivot(monthly).first()
    assert (row.winter, row.monsoon) == (85.0, None)
    pivot = analytics.pivot_table(monthly).first()
    assert (pivot.winter, pivot.spring, pivot.monsoon, pivot.post_monsoon) == (85.0, None, None, None)


def test_anchor_absent_or_zero(spark):
    annual = annual_rows(spark, [("A", 2023, 50.0), ("Z", 2023, 0.0), ("A", 2024, 60.0)])
    assert analytics.versus_anchor(annual, "Nowhere").count() == 0
    got = analytics.versus_anchor(annual, "Z").collect()
    assert [(r.city, r.year, r.pct_vs_anchor) for r in got] == [("A", 2023, None)]


def test_quartiles_split_ten_rows_three_three_two_two(spark):
    annual = annual_rows(spark, [(f"C{i}", 2023, float(i)) for i in range(10)])
    got = [r.quartile for r in analytics.annual_quartile(annual).orderBy("annual_avg_aqi").collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_quartiles_with_fewer_rows_than_groups(spark):
    annual = annual_rows(spark, [("A", 2023, 1.0), ("B", 2023, 2.0)])
    assert [r.quartile for r in analytics.annual_quartile(annual).orderBy("city").collect()] == [1, 2]


def test_year_over_year_uses_only_the_previous_calendar_year(spark):
    annual = annual_rows(spark, [("A", 2020, 100.0), ("A", 2022, 110.0), ("A", 2023, 99.0)])
    got = {r.year: (r.prev_avg, r.change, r.pct_change) for r in analytics.year_over_year_change(annual).collect()}
    assert got == {2020: (None, None, None), 2022: (None, None, None), 2023: (110.0, -11.0, -10.0)}


def test_top_cities_tie_break_and_nulls(spark):
    annual = annual_rows(spark, [("B", 2023, 90.0), ("A", 2023, 90.0), ("C", 2023, None), ("A", 2022, 90.0)])
    got = [(r.city, r.year) for r in analytics.top_cities(annual, 3).collect()]
    assert got == [("A", 2022), ("A", 2023), ("B", 2023)]


def test_empty_input_gives_empty_tables_and_zero_counts(spark):
    empty = readings(spark, [])
    assert daily_table(empty).count() == 0
    assert rollups.monthly_summary(daily_table(empty)).count() == 0
    profile = quality.dataset_profile(empty).first()
    assert (profile.row_count, profile.city_count, profile.null_aqi, profile.duplicate_rows) == (0, 0, 0, 0)
    assert profile.first_date is None
    assert quality.null_count(empty).first().null_aqi == 0
    assert quality.duplicate_count(empty).first().duplicate_rows == 0


def test_city_names_compare_exactly(spark):
    rows = [("Pune", "2023-01-01", 10.0), ("PUNE", "2023-01-01", 90.0), (" Pune", "2023-01-02", None)]
    got = {r.city: r.median_aqi for r in quality.median_impute(readings(spark, rows)).collect()}
    assert got == {"Pune": 10.0, "PUNE": 90.0, " Pune": None}


def test_month_first_order_reproduces_single_year_behaviour(spark):
    monthly = monthly_rows(spark, [("A", 2022, 11, 10.0), ("A", 2022, 12, 20.0), ("A", 2023, 1, 60.0)])
    got = {(r.year, r.month): r.rolling for r in rollups.rolling_mean(monthly, order_by=("month", "year")).collect()}
    assert got == {(2023, 1): 60.0, (2022, 11): 35.0, (2022, 12): 30.0}


def test_means_round_as_doubles(spark):
    from airpanel.functions.numeric import mean_away, mean_even

    # Means of exactly 1.015 and 0.125 (half to even), and 0.25, -0.25, -0.04 (half away).
    df = spark.createDataFrame(
        [("a", 1.01), ("a", 1.02), ("b", 0.12), ("b", 0.13), ("c", 0.25), ("d", -0.25), ("e", -0.04)],
        "k string, x double",
    )
    got = {r.k: (r.e, r.a) for r in df.groupBy("k").agg(mean_even("x").alias("e"), mean_away("x").alias("a")).collect()}
    assert got["a"][0] == 1.01
    assert got["b"][0] == 0.12
    assert (got["c"][1], got["d"][1], got["e"][1]) == (0.3, -0.3, 0.0)
    assert str(got["e"][1]) == "0.0"
