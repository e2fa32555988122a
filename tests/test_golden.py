"""The single-year acceptance checks: row counts of the questions and a known annual table."""

from __future__ import annotations

from pyspark.sql import functions as F

from airpanel.operators import analytics, rollups
from airpanel.operators.enrich import daily_table
from airpanel.sources.synthetic import synthetic_readings

# Level and spread of ten invented cities.
PROFILES = [(f"City {i}", 60.0 + 13 * i, 20.0 + 4 * i) for i in range(10)]

# An annual table for one year (city, annual mean, poor days), with the rank,
# national label, quarter and percent difference from Delhi each must get.
ANNUAL = [
    ("Delhi", 181.4, 133, 1, "Above", 4, None),
    ("Lucknow", 158.4, 71, 2, "Above", 4, -12.7),
    ("Kolkata", 140.5, 37, 3, "Above", 3, -22.5),
    ("Ahmedabad", 116.8, 2, 4, "Above", 3, -35.6),
    ("Jaipur", 107.8, 1, 5, "Below", 2, -40.6),
    ("Mumbai", 95.4, 0, 6, "Below", 2, -47.4),
    ("Chennai", 88.0, 0, 7, "Below", 2, -51.5),
    ("Hyderabad", 85.8, 0, 8, "Below", 1, -52.7),
    ("Pune", 79.0, 0, 9, "Below", 1, -56.4),
    ("Bengaluru", 73.2, 0, 10, "Below", 1, -59.6),
]


def test_ten_cities_one_year_give_the_expected_row_counts(spark):
    profiles = spark.createDataFrame(PROFILES, "city string, aqi_mean double, aqi_sd double")
    readings = synthetic_readings(profiles, "2023-01-01", 365, seed=42)
    daily = daily_table(readings)
    monthly = rollups.monthly_summary(daily).cache()
    annual = rollups.annual_summary(monthly).cache()
    counts = [
        daily.count(), monthly.count(), annual.count(),
        analytics.city_average(monthly).count(),
        analytics.annual_rank(annual).count(),
        analytics.worst_month(monthly).count(),
        analytics.monthly_change(monthly, "City 3").count(),
        analytics.versus_national(annual).count(),
        analytics.season_pivot(monthly).count(),
        analytics.annual_quartile(annual).count(),
        analytics.versus_anchor(annual, "City 3").count(),
        analytics.season_summary(monthly).count(),
        analytics.top_cities(annual, 3).count(),
        analytics.city_lookup(annual, "City 5").count(),
    ]
    assert counts == [3650, 120, 10, 10, 10, 10, 12, 10, 10, 10, 9, 4, 3, 1]
    assert daily.where(F.col("aqi").isNull()).count() == 0


def test_known_annual_table(spark):
    annual = spark.createDataFrame(
        [(c, 2023, v, p) for c, v, p, *_ in ANNUAL],
        "city string, year bigint, annual_avg_aqi double, total_poor_days bigint",
    )
    expected = {c: rest for c, _, _, *rest in ANNUAL}
    ranks = {r.city: r.rank for r in analytics.annual_rank(annual).collect()}
    national = analytics.versus_national(annual).collect()
    quarters = {r.city: r.quartile for r in analytics.annual_quartile(annual).collect()}
    anchor = {r.city: r.pct_vs_anchor for r in analytics.versus_anchor(annual, "Delhi").collect()}
    for city, (rank, label, quarter, pct) in expected.items():
        assert ranks[city] == rank
        assert quarters[city] == quarter
        assert anchor.get(city) == pct
    assert {r.city: r.vs_nat for r in national} == {c: e[1] for c, e in expected.items()}
    assert {r.nat_avg for r in national} == {112.6}
    assert [r.city for r in national] == [c for c, *_ in ANNUAL]
    top = [(r.city, r.annual_avg_aqi, r.total_poor_days) for r in analytics.top_cities(annual, 3).collect()]
    assert top == [("Delhi", 181.4, 133), ("Lucknow", 158.4, 71), ("Kolkata", 140.5, 37)]
    lookup = [tuple(r) for r in analytics.city_lookup(annual, "Bengaluru").collect()]
    assert lookup == [(2023, 73.2, 0)]
