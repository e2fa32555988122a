"""Reference SQL for the queries, written for DuckDB over the stored tables.

Each constant states in plain SQL what one query returns, over views named
``readings``, ``feed_lines``, ``cities`` and ``city_profiles``.  The tests
run these against the Spark jobs.  A mean is the exact decimal sum as a
double over the count; rounding half to even is ``round_even(x * 100, 0) /
100`` and half away from zero ``round(x * 10, 0) / 10``, with ``+ 0``
removing negative zeros, as the Spark code computes them.
"""

from __future__ import annotations


def _mean(x: str, over: str = "") -> str:
    """Mean of the non-null values: the exact decimal sum as a double over the count."""
    return f"(CAST(SUM(CAST({x} AS DECIMAL(18,4))){over} AS DOUBLE) / NULLIF(COUNT({x}){over}, 0))"


def _even(x: str, places: int = 2) -> str:
    """Round a double half to even at ``places`` decimals, without negative zero."""
    return f"(round_even(({x}) * {10 ** places}, 0) / {10 ** places} + 0)"


def _away(x: str, places: int = 1) -> str:
    """Round a double half away from zero at ``places`` decimals, without negative zero."""
    return f"(round(({x}) * {10 ** places}, 0) / {10 ** places} + 0)"


def _mean_away(x: str, places: int = 1, over: str = "") -> str:
    return _away(_mean(x, over), places)


def _mean_even(x: str, places: int = 2, over: str = "") -> str:
    return _even(_mean(x, over), places)


def _diff_away(a: str, b: str, places: int = 1) -> str:
    return _away(f"({a} - {b})", places)


def _pct_away(value: str, base: str) -> str:
    return _away(f"((({value} - {base}) / NULLIF({base}, 0)) * 100)", 1)


def _band(x: str) -> str:
    return (
        f"CASE WHEN {x} <= 50 THEN 'Good' WHEN {x} <= 100 THEN 'Satisfactory' "
        f"WHEN {x} <= 200 THEN 'Moderate' WHEN {x} <= 300 THEN 'Poor' ELSE 'Severe' END"
    )


def _season(m: str) -> str:
    return (
        f"CASE WHEN {m} IN (12, 1, 2) THEN 'Winter' WHEN {m} IN (3, 4, 5) THEN 'Spring' "
        f"WHEN {m} IN (6, 7, 8) THEN 'Monsoon' WHEN {m} IN (9, 10, 11) THEN 'Post-Monsoon' END"
    )


def _nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def daily_ctes(source: str = "readings", tag: str = "") -> str:
    """CTEs ``clean{tag}``, ``med{tag}`` and ``daily{tag}``: readings cleaned, filled and enriched."""
    return f"""
clean{tag} AS (
  SELECT city, reading_date, {_nan('aqi')} AS aqi, {_nan('pm25')} AS pm25, {_nan('pm10')} AS pm10,
         {_nan('no2')} AS no2, station_id, received_at, source_file, remark
  FROM {source}
),
med{tag} AS (
  SELECT city, median(aqi) AS fill
  FROM clean{tag} WHERE city IS NOT NULL AND aqi IS NOT NULL GROUP BY city
),
daily{tag} AS (
  SELECT c.city, c.reading_date, COALESCE(c.aqi, m.fill) AS aqi, c.pm25, c.pm10, c.no2, c.station_id,
         c.received_at, c.source_file, c.remark, {_band('COALESCE(c.aqi, m.fill)')} AS aqi_category,
         CAST(month(c.reading_date) AS BIGINT) AS month, CAST(year(c.reading_date) AS BIGINT) AS year,
         {_season('month(c.reading_date)')} AS season
  FROM clean{tag} c LEFT JOIN med{tag} m ON c.city = m.city
)"""


_WINDOW_3 = " OVER (PARTITION BY city ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"


def monthly_ctes(source: str = "readings", tag: str = "") -> str:
    """The daily CTEs plus ``month_groups{tag}`` and ``monthly{tag}``: the monthly rollup."""
    return f"""{daily_ctes(source, tag)},
month_groups{tag} AS (
  SELECT city, year, month,
         {_mean_even('aqi')} AS avg_aqi, MAX(aqi) AS max_aqi, MIN(aqi) AS min_aqi,
         CAST(COUNT(*) FILTER (WHERE aqi > 200) AS BIGINT) AS days_poor,
         {_mean_even('pm25')} AS avg_pm25
  FROM daily{tag} WHERE city IS NOT NULL AND year IS NOT NULL GROUP BY city, year, month
),
monthly{tag} AS (
  SELECT city, year, month, {_season('month')} AS season, avg_aqi, max_aqi, min_aqi, days_poor, avg_pm25,
         {_mean_even('avg_aqi', over=_WINDOW_3)} AS rolling_3m
  FROM month_groups{tag}
)"""


def annual_ctes(source: str = "readings", tag: str = "") -> str:
    """The monthly CTEs plus ``annual{tag}``: the annual view."""
    return f"""{monthly_ctes(source, tag)},
annual{tag} AS (
  SELECT city, year, {_mean_away('avg_aqi')} AS annual_avg_aqi, CAST(SUM(days_poor) AS BIGINT) AS total_poor_days
  FROM monthly{tag} GROUP BY city, year
)"""


_DAILY_CTES = daily_ctes()
_MONTHLY_CTES = monthly_ctes()
_ANNUAL_CTES = annual_ctes()

NULL_COUNT_SQL = "SELECT CAST(COUNT(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS BIGINT) AS null_aqi FROM readings"

DUPLICATE_COUNT_SQL = """
SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM readings GROUP BY city, reading_date)
"""

DATASET_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT city) AS BIGINT) AS city_count,
       MIN(reading_date) AS first_date, MAX(reading_date) AS last_date,
       CAST(COUNT(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS BIGINT) AS null_aqi,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT city, reading_date FROM readings)) AS BIGINT)
         AS duplicate_rows
FROM readings
"""

MEDIAN_IMPUTE_SQL = f"""
WITH {_DAILY_CTES}
SELECT c.city, m.fill AS median_aqi,
       CAST(CASE WHEN m.fill IS NULL THEN 0 ELSE COUNT(*) FILTER (WHERE c.aqi IS NULL) END AS BIGINT) AS filled_rows
FROM clean c LEFT JOIN med m ON c.city = m.city
WHERE c.city IS NOT NULL
GROUP BY c.city, m.fill
"""

CATEGORY_BANDS_SQL = f"""
SELECT aqi, {_band('aqi')} AS aqi_category, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT {_nan('aqi')} AS aqi FROM readings) GROUP BY aqi
"""

SEASON_LOOKUP_SQL = f"""
SELECT CAST(month(reading_date) AS BIGINT) AS month, {_season('month(reading_date)')} AS season,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM readings GROUP BY 1, 2
"""

DAILY_TABLE_SQL = f"""
WITH {_DAILY_CTES}
SELECT city, reading_date, aqi, pm25, pm10, no2, station_id, received_at, source_file, remark,
       aqi_category, month, year, season
FROM daily
"""

MONTHLY_SUMMARY_SQL = f"WITH {_MONTHLY_CTES} SELECT * FROM monthly"

ANNUAL_SUMMARY_SQL = f"WITH {_ANNUAL_CTES} SELECT * FROM annual"

ROLLING_MEAN_SQL = f"WITH {_MONTHLY_CTES} SELECT city, year, month, avg_aqi, rolling_3m AS rolling FROM monthly"

CITY_AVERAGE_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT city, {_mean_away('avg_aqi')} AS avg_aqi FROM monthly GROUP BY city
ORDER BY avg_aqi DESC NULLS LAST, city
"""

ANNUAL_RANK_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT city, year, annual_avg_aqi,
       CAST(RANK() OVER (PARTITION BY year ORDER BY annual_avg_aqi DESC NULLS LAST) AS BIGINT) AS rank
FROM annual
"""

WORST_MONTH_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT city, year, month, avg_aqi FROM (
  SELECT city, year, month, avg_aqi,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY avg_aqi DESC NULLS LAST, year, month) AS rn
  FROM monthly)
WHERE rn = 1
ORDER BY avg_aqi DESC NULLS LAST, city
"""

_CHANGE_SELECT = f"""
SELECT city, year, month, avg_aqi, prev, {_diff_away('avg_aqi', 'prev')} AS change FROM (
  SELECT city, year, month, avg_aqi, LAG(avg_aqi) OVER (PARTITION BY city ORDER BY year, month) AS prev
  FROM monthly {{where}})
"""

MONTHLY_CHANGE_SQL = f"WITH {_MONTHLY_CTES} " + _CHANGE_SELECT.format(where="WHERE city = 'Varunagar'") + (
    " ORDER BY year, month"
)

MONTHLY_CHANGE_ALL_SQL = f"WITH {_MONTHLY_CTES} " + _CHANGE_SELECT.format(where="")

VERSUS_NATIONAL_SQL = f"""
WITH {_ANNUAL_CTES},
nat AS (SELECT year, {_mean_away('annual_avg_aqi')} AS nat_avg FROM annual GROUP BY year)
SELECT a.city, a.year, a.annual_avg_aqi, n.nat_avg,
       CASE WHEN a.annual_avg_aqi > n.nat_avg THEN 'Above' ELSE 'Below' END AS vs_nat
FROM annual a JOIN nat n ON a.year = n.year
ORDER BY a.annual_avg_aqi DESC NULLS LAST, a.city, a.year
"""


def _season_mean_away(season: str) -> str:
    return _mean_away(f"CASE WHEN season = '{season}' THEN avg_aqi END")


SEASON_PIVOT_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT city, {_season_mean_away('Winter')} AS winter, {_season_mean_away('Monsoon')} AS monsoon
FROM monthly GROUP BY city
ORDER BY winter DESC NULLS LAST, city
"""

ANNUAL_QUARTILE_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT city, year, annual_avg_aqi,
       CAST(NTILE(4) OVER (PARTITION BY year ORDER BY annual_avg_aqi ASC NULLS FIRST, city) AS BIGINT) AS quartile
FROM annual
"""

VERSUS_ANCHOR_SQL = f"""
WITH {_ANNUAL_CTES},
anchor AS (SELECT year, annual_avg_aqi AS base FROM annual WHERE city = 'Varunagar')
SELECT a.city, a.year, a.annual_avg_aqi, {_pct_away('a.annual_avg_aqi', 'b.base')} AS pct_vs_anchor
FROM annual a JOIN anchor b ON a.year = b.year
WHERE a.city <> 'Varunagar'
ORDER BY pct_vs_anchor ASC NULLS FIRST, a.city, a.year
"""

SEASON_SUMMARY_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT season, {_mean_away('avg_aqi')} AS season_avg, CAST(SUM(days_poor) AS BIGINT) AS poor_days
FROM monthly GROUP BY season
ORDER BY season_avg DESC NULLS LAST, season
"""

TOP_CITIES_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT city, year, annual_avg_aqi, total_poor_days FROM annual
ORDER BY annual_avg_aqi DESC NULLS LAST, city, year LIMIT 3
"""

CITY_LOOKUP_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT year, annual_avg_aqi, total_poor_days FROM annual WHERE city = 'Varunagar' ORDER BY year
"""

KEYED_MERGE_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT a.city, a.year, a.annual_avg_aqi, a.total_poor_days, c.city_id, c.state, c.zone, c.population
FROM annual a JOIN cities c ON a.city = c.city
"""


def _season_mean_exact(season: str) -> str:
    return _mean(f"CASE WHEN season = '{season}' THEN avg_aqi END")


PIVOT_TABLE_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT city, {_season_mean_exact('Winter')} AS winter, {_season_mean_exact('Spring')} AS spring,
       {_season_mean_exact('Monsoon')} AS monsoon, {_season_mean_exact('Post-Monsoon')} AS post_monsoon
FROM monthly GROUP BY city
"""

NATIONAL_MONTHLY_AVERAGE_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT year, month, {_mean_away('avg_aqi')} AS nat_avg, CAST(COUNT(*) AS BIGINT) AS cities
FROM monthly GROUP BY year, month
"""

RANK_MOVEMENT_SQL = f"""
WITH {_ANNUAL_CTES},
ranked AS (
  SELECT city, year, CAST(RANK() OVER (PARTITION BY year ORDER BY annual_avg_aqi DESC NULLS LAST) AS BIGINT) AS rank
  FROM annual
)
SELECT r.city, r.year, r.rank, p.rank AS prev_rank, p.rank - r.rank AS movement
FROM ranked r LEFT JOIN ranked p ON p.city = r.city AND p.year = r.year - 1
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT a.city, a.year, a.annual_avg_aqi, p.annual_avg_aqi AS prev_avg,
       {_diff_away('a.annual_avg_aqi', 'p.annual_avg_aqi')} AS change,
       {_pct_away('a.annual_avg_aqi', 'p.annual_avg_aqi')} AS pct_change
FROM annual a LEFT JOIN annual p ON p.city = a.city AND p.year = a.year - 1
"""

STATE_RANK_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT c.state, c.city_id, a.city, a.year, a.annual_avg_aqi,
       CAST(RANK() OVER (PARTITION BY c.state, a.year ORDER BY a.annual_avg_aqi DESC NULLS LAST) AS BIGINT)
         AS state_rank
FROM annual a JOIN cities c ON a.city = c.city
"""

STATE_ROLLUP_SQL = f"""
WITH {_ANNUAL_CTES},
joined AS (SELECT a.*, c.state, c.zone FROM annual a JOIN cities c ON a.city = c.city)
SELECT 'state' AS level, NULL AS zone, state, year, {_mean_away('annual_avg_aqi')} AS avg_aqi,
       CAST(SUM(total_poor_days) AS BIGINT) AS poor_days, CAST(COUNT(*) AS BIGINT) AS cities
FROM joined GROUP BY state, year
UNION ALL
SELECT 'zone', zone, NULL, year, {_mean_away('annual_avg_aqi')}, CAST(SUM(total_poor_days) AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM joined GROUP BY zone, year
UNION ALL
SELECT 'all', NULL, NULL, year, {_mean_away('annual_avg_aqi')}, CAST(SUM(total_poor_days) AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM joined GROUP BY year
"""

SEASON_YEAR_SUMMARY_SQL = f"""
WITH {_MONTHLY_CTES}
SELECT city, year, season, {_mean_away('avg_aqi')} AS season_avg, CAST(SUM(days_poor) AS BIGINT) AS poor_days,
       CAST(COUNT(*) AS BIGINT) AS months
FROM monthly GROUP BY city, year, season
"""

BAND_DAY_COUNTS_SQL = f"""
WITH {_DAILY_CTES}
SELECT city, year, aqi_category, CAST(COUNT(*) AS BIGINT) AS rows
FROM daily WHERE city IS NOT NULL GROUP BY city, year, aqi_category
"""

_CITY_DAY_CTES = f"""{_DAILY_CTES},
city_day AS (
  SELECT city, reading_date, CAST(COUNT(*) AS BIGINT) AS rows, {_mean_even('aqi')} AS day_aqi, MAX(aqi) AS max_aqi
  FROM daily WHERE city IS NOT NULL GROUP BY city, reading_date
)"""

CITY_DAY_MEAN_SQL = f"WITH {_CITY_DAY_CTES} SELECT * FROM city_day"

_WINDOW_7 = " OVER (PARTITION BY city ORDER BY reading_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"

CITY_ROLLING_7DAY_SQL = f"""
WITH {_CITY_DAY_CTES}
SELECT city, reading_date, CAST(COUNT(day_aqi){_WINDOW_7} AS BIGINT) AS days,
       {_mean_even('day_aqi', over=_WINDOW_7)} AS rolling_7d
FROM city_day
"""

WORST_DAYS_SQL = f"""
WITH {_CITY_DAY_CTES}
SELECT city, reading_date, day_aqi, rows FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city ORDER BY day_aqi DESC, reading_date) AS rn
  FROM city_day WHERE day_aqi IS NOT NULL)
WHERE rn <= 3
"""

POLLUTANT_MONTHLY_SQL = f"""
WITH {_DAILY_CTES}
SELECT city, CAST(year(reading_date) AS BIGINT) AS year, CAST(month(reading_date) AS BIGINT) AS month,
       CAST(COUNT(*) AS BIGINT) AS rows, {_mean_even('pm25')} AS avg_pm25, {_mean_even('pm10')} AS avg_pm10,
       {_mean_even('no2')} AS avg_no2
FROM clean WHERE city IS NOT NULL GROUP BY 1, 2, 3
"""

COVERAGE_REPORT_SQL = """
SELECT city, CAST(year(reading_date) AS BIGINT) AS year, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT reading_date) AS BIGINT) AS days_reported,
       CAST(COUNT(DISTINCT month(reading_date)) AS BIGINT) AS months_reported,
       CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations,
       CAST(COUNT(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS BIGINT) AS null_aqi,
       COUNT(DISTINCT reading_date) / dayofyear(make_date(CAST(year(reading_date) AS BIGINT), 12, 31)) AS completeness
FROM readings WHERE city IS NOT NULL GROUP BY city, year(reading_date)
"""

EXACT_DEDUP_READINGS_SQL = """
SELECT city, reading_date, aqi, pm25, pm10, no2, station_id, received_at, source_file, remark,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM readings GROUP BY ALL
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT station_id, reading_date, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM (SELECT *, COUNT(*) AS copies FROM readings GROUP BY ALL)
GROUP BY station_id, reading_date
HAVING SUM(copies) > 1
"""

UNKNOWN_CITIES_SQL = """
WITH names AS (SELECT city, CAST(COUNT(*) AS BIGINT) AS rows FROM readings WHERE city IS NOT NULL GROUP BY city)
SELECT n.city, n.rows,
       (SELECT MIN(c.city) FROM cities c
        WHERE lower(regexp_replace(c.city, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(n.city, '^\\s+|\\s+$', '', 'g')))
         AS close_match
FROM names n
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city = n.city)
"""

STATION_GAPS_SQL = """
SELECT station_id, prev + 1 AS gap_start, reading_date - 1 AS gap_end,
       CAST(reading_date - prev - 1 AS BIGINT) AS missing_days
FROM (
  SELECT station_id, reading_date, LAG(reading_date) OVER (PARTITION BY station_id ORDER BY reading_date) AS prev
  FROM (SELECT DISTINCT station_id, reading_date FROM readings WHERE station_id IS NOT NULL))
WHERE reading_date - prev - 1 >= 7
"""

POOR_DAY_STREAKS_SQL = f"""
WITH {_DAILY_CTES},
poor AS (SELECT DISTINCT city, reading_date FROM daily WHERE city IS NOT NULL AND aqi > 200),
islands AS (
  SELECT city, reading_date,
         reading_date - CAST(ROW_NUMBER() OVER (PARTITION BY city ORDER BY reading_date) AS INTEGER) AS island
  FROM poor
),
runs AS (
  SELECT city, COUNT(*) AS len, MIN(reading_date) AS run_start, MAX(reading_date) AS run_end FROM islands
  GROUP BY city, island
),
best AS (
  SELECT city, len, run_start, run_end,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY len DESC, run_start) AS rn
  FROM runs
)
SELECT c.city, CAST(COALESCE(b.len, 0) AS BIGINT) AS longest_run, b.run_start, b.run_end
FROM (SELECT DISTINCT city FROM daily WHERE city IS NOT NULL) c
LEFT JOIN best b ON b.city = c.city AND b.rn = 1
"""

STATION_MONTHLY_SUMMARY_SQL = f"""
WITH {_DAILY_CTES},
g AS (
  SELECT station_id, year, month, {_mean_even('aqi')} AS avg_aqi, MAX(aqi) AS max_aqi, MIN(aqi) AS min_aqi,
         CAST(COUNT(*) FILTER (WHERE aqi > 200) AS BIGINT) AS days_poor, {_mean_even('pm25')} AS avg_pm25
  FROM daily WHERE station_id IS NOT NULL GROUP BY station_id, year, month
)
SELECT station_id, year, month, avg_aqi, max_aqi, min_aqi, days_poor, avg_pm25,
       {_mean_even('avg_aqi', over=_WINDOW_3.replace('PARTITION BY city', 'PARTITION BY station_id'))} AS rolling_3m
FROM g
"""

MONTHLY_PERCENTILES_SQL = f"""
WITH {_DAILY_CTES}
SELECT city, year, month, CAST(COUNT(aqi) AS BIGINT) AS values,
       quantile_cont(aqi, 0.5) AS p50, quantile_cont(aqi, 0.9) AS p90
FROM daily WHERE city IS NOT NULL AND year IS NOT NULL GROUP BY city, year, month
"""

STREAM_MONTHLY_ROLLUP_SQL = f"""
WITH {_DAILY_CTES}
SELECT city, CAST(year(reading_date) AS BIGINT) AS year, CAST(month(reading_date) AS BIGINT) AS month,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(aqi) AS BIGINT) AS aqi_rows, {_mean_even('aqi')} AS avg_aqi,
       MAX(aqi) AS max_aqi, MIN(aqi) AS min_aqi, CAST(COUNT(*) FILTER (WHERE aqi > 200) AS BIGINT) AS days_poor
FROM clean WHERE city IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT city, reading_date, {_band(_nan('aqi'))} AS aqi_category, CAST(COUNT(*) AS BIGINT) AS rows
FROM readings WHERE city IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_QUALITY_BY_ARRIVAL_SQL = """
SELECT CAST(received_at AS DATE) AS arrival_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS BIGINT) AS null_aqi,
       CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_city,
       CAST(COUNT(*) FILTER (WHERE CAST(received_at AS DATE) - reading_date > 1) AS BIGINT) AS late_rows,
       CAST(COUNT(DISTINCT city) AS BIGINT) AS cities
FROM readings GROUP BY 1
"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT city, CAST(year(reading_date) AS BIGINT) AS year, CAST(month(reading_date) AS BIGINT) AS month,
       CAST(COUNT(*) AS BIGINT) AS late_rows, CAST(MAX(CAST(received_at AS DATE) - reading_date) AS BIGINT) AS max_delay
FROM readings WHERE CAST(received_at AS DATE) - reading_date > 7 GROUP BY 1, 2, 3
"""

STREAM_INGEST_READINGS_SQL = "SELECT * FROM readings"

_LATEST = """
SELECT city, reading_date, aqi, pm25, pm10, no2, station_id, received_at, source_file, remark
FROM readings WHERE station_id IS NOT NULL {extra}
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY station_id, reading_date
  ORDER BY received_at DESC, source_file DESC, city DESC NULLS LAST, aqi DESC NULLS LAST, pm25 DESC NULLS LAST,
           pm10 DESC NULLS LAST, no2 DESC NULLS LAST, remark DESC NULLS LAST) = 1
"""

LATEST_READINGS_SQL = _LATEST.format(extra="")

LATEST_AS_OF_SQL = _LATEST.format(extra="AND received_at <= TIMESTAMP '2022-07-01 00:00:00'")

RESTATEMENT_REPORT_SQL = f"""
WITH early AS (SELECT * FROM readings WHERE received_at < TIMESTAMP '2025-01-01 00:00:00'),
{monthly_ctes('early', '_b')},
{monthly_ctes('readings', '_a')}
SELECT COALESCE(b.city, a.city) AS city, COALESCE(b.year, a.year) AS year, COALESCE(b.month, a.month) AS month,
       b.avg_aqi AS avg_before, a.avg_aqi AS avg_after, b.days_poor AS poor_before, a.days_poor AS poor_after
FROM monthly_b b FULL OUTER JOIN monthly_a a ON a.city = b.city AND a.year = b.year AND a.month = b.month
WHERE b.city IS NULL OR a.city IS NULL OR b.avg_aqi IS DISTINCT FROM a.avg_aqi OR b.days_poor IS DISTINCT FROM a.days_poor
"""

CITY_TREND_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT city, CAST(COUNT(annual_avg_aqi) AS BIGINT) AS years,
       CASE WHEN COUNT(annual_avg_aqi) >= 2 THEN regr_slope(annual_avg_aqi, CAST(year AS DOUBLE)) END AS slope
FROM annual GROUP BY city
"""

PROFILE_FROM_READINGS_SQL = f"""
WITH {_DAILY_CTES}
SELECT city, CAST(SUM(CAST(aqi AS DECIMAL(18,4))) AS DOUBLE) / COUNT(aqi) AS aqi_mean,
       CASE WHEN COUNT(aqi) > 1 THEN stddev_samp(aqi) END AS aqi_sd
FROM clean WHERE city IS NOT NULL GROUP BY city HAVING COUNT(aqi) > 0
"""

SUMMARY_DOCUMENT_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT (SELECT MAX(received_at) FROM readings) AS generated_at,
       COALESCE(list({{'city': city, 'year': year, 'annual_avg_aqi': annual_avg_aqi, 'total_poor_days': total_poor_days}}
                     ORDER BY annual_avg_aqi DESC NULLS LAST, city, year), []) AS cities
FROM annual
"""

RUN_SUMMARY_SQL = f"""
WITH {_ANNUAL_CTES}
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT city) AS BIGINT) AS cities,
       MIN(reading_date) AS first_date, MAX(reading_date) AS last_date,
       (SELECT CAST(COUNT(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS BIGINT) FROM readings) AS nulls_before,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM readings GROUP BY city, reading_date))
         AS duplicates,
       (SELECT COALESCE(list({{'city': city, 'year': year, 'annual_avg_aqi': annual_avg_aqi, 'total_poor_days': total_poor_days}}
                             ORDER BY annual_avg_aqi DESC NULLS LAST, city, year)[1:3], []) FROM annual) AS top,
       (SELECT COALESCE(list({{'year': year, 'annual_avg_aqi': annual_avg_aqi, 'total_poor_days': total_poor_days}}
                             ORDER BY year), []) FROM annual WHERE city = 'Varunagar') AS lookup
FROM daily
"""

STATION_RELIABILITY_SQL = """
WITH rows AS (SELECT * FROM readings WHERE station_id IS NOT NULL),
versions AS (SELECT *, COUNT(*) AS copies FROM rows GROUP BY ALL),
per_day AS (
  SELECT station_id, reading_date, SUM(copies) AS n, COUNT(*) AS v FROM versions GROUP BY station_id, reading_date
),
per_station AS (
  SELECT station_id, MIN(reading_date) AS first_date, MAX(reading_date) AS last_date,
         CAST(COUNT(*) AS BIGINT) AS days_reported, CAST(SUM(n) AS BIGINT) AS rows,
         CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS revised_days
  FROM per_day GROUP BY station_id
),
delays AS (
  SELECT station_id, median(CAST(CAST(received_at AS DATE) - reading_date AS DOUBLE)) AS d
  FROM rows GROUP BY station_id
)
SELECT p.station_id, first_date, last_date, days_reported,
       days_reported / (last_date - first_date + 1) AS coverage, rows, revised_days,
       CAST(d.d AS DOUBLE) AS median_delay_days
FROM per_station p LEFT JOIN delays d ON p.station_id = d.station_id
"""

MONTHLY_ANOMALY_SQL = f"""
WITH {_MONTHLY_CTES},
norms AS (
  SELECT city, month, {_mean_even('avg_aqi')} AS norm_aqi, CAST(COUNT(avg_aqi) AS BIGINT) AS years
  FROM monthly GROUP BY city, month
)
SELECT m.city, m.year, m.month, m.avg_aqi, n.norm_aqi, n.years,
       {_diff_away('m.avg_aqi', 'n.norm_aqi', 2)} AS anomaly
FROM monthly m JOIN norms n ON m.city = n.city AND m.month = n.month
"""

# Query name -> reference SQL, for the queries whose result SQL states exactly.
REFERENCE_SQL = {
    "null_count": NULL_COUNT_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "median_impute": MEDIAN_IMPUTE_SQL,
    "category_bands": CATEGORY_BANDS_SQL,
    "season_lookup": SEASON_LOOKUP_SQL,
    "daily_table": DAILY_TABLE_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "annual_summary": ANNUAL_SUMMARY_SQL,
    "rolling_mean": ROLLING_MEAN_SQL,
    "city_average": CITY_AVERAGE_SQL,
    "annual_rank": ANNUAL_RANK_SQL,
    "worst_month": WORST_MONTH_SQL,
    "monthly_change": MONTHLY_CHANGE_SQL,
    "monthly_change_all": MONTHLY_CHANGE_ALL_SQL,
    "versus_national": VERSUS_NATIONAL_SQL,
    "season_pivot": SEASON_PIVOT_SQL,
    "annual_quartile": ANNUAL_QUARTILE_SQL,
    "versus_anchor": VERSUS_ANCHOR_SQL,
    "season_summary": SEASON_SUMMARY_SQL,
    "top_cities": TOP_CITIES_SQL,
    "city_lookup": CITY_LOOKUP_SQL,
    "keyed_merge": KEYED_MERGE_SQL,
    "pivot_table": PIVOT_TABLE_SQL,
    "national_monthly_average": NATIONAL_MONTHLY_AVERAGE_SQL,
    "rank_movement": RANK_MOVEMENT_SQL,
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE_SQL,
    "state_rank": STATE_RANK_SQL,
    "state_rollup": STATE_ROLLUP_SQL,
    "season_year_summary": SEASON_YEAR_SUMMARY_SQL,
    "band_day_counts": BAND_DAY_COUNTS_SQL,
    "city_day_mean": CITY_DAY_MEAN_SQL,
    "city_rolling_7day": CITY_ROLLING_7DAY_SQL,
    "worst_days": WORST_DAYS_SQL,
    "pollutant_monthly": POLLUTANT_MONTHLY_SQL,
    "coverage_report": COVERAGE_REPORT_SQL,
    "exact_dedup_readings": EXACT_DEDUP_READINGS_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "unknown_cities": UNKNOWN_CITIES_SQL,
    "station_gaps": STATION_GAPS_SQL,
    "poor_day_streaks": POOR_DAY_STREAKS_SQL,
    "station_monthly_summary": STATION_MONTHLY_SUMMARY_SQL,
    "monthly_percentiles": MONTHLY_PERCENTILES_SQL,
    "aqi_etl_run": MONTHLY_SUMMARY_SQL,
    "annual_export_csv": ANNUAL_SUMMARY_SQL,
    "annual_export_json": ANNUAL_SUMMARY_SQL,
    "annual_export_parquet": ANNUAL_SUMMARY_SQL,
    "daily_export_partitioned": DAILY_TABLE_SQL,
    "stream_ingest_readings": STREAM_INGEST_READINGS_SQL,
    "stream_monthly_rollup": STREAM_MONTHLY_ROLLUP_SQL,
    "stream_category_counts": STREAM_CATEGORY_COUNTS_SQL,
    "stream_quality_by_arrival": STREAM_QUALITY_BY_ARRIVAL_SQL,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS_SQL,
    "latest_readings": LATEST_READINGS_SQL,
    "latest_as_of": LATEST_AS_OF_SQL,
    "restatement_report": RESTATEMENT_REPORT_SQL,
    "incremental_monthly_refresh": MONTHLY_SUMMARY_SQL,
    "city_trend": CITY_TREND_SQL,
    "profile_from_readings": PROFILE_FROM_READINGS_SQL,
    "summary_document": SUMMARY_DOCUMENT_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "station_reliability": STATION_RELIABILITY_SQL,
    "monthly_anomaly": MONTHLY_ANOMALY_SQL,
}
