"""One job per question, each taking a session and the folder holding the tables.

Jobs read the stored tables lazily and return a DataFrame; nothing is
collected.  They compose the operators in :mod:`airpanel.operators`, so a
user can call either the job or the operator on their own DataFrames.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import analytics, approx, forecast, model_fill, month_values, panel, quality, reconciliation, restatement, rollups, stations, timeseries
from airpanel.operators.enrich import daily_table as build_daily
from airpanel.operators.stats import exact_percentiles
from airpanel.plans import etl, history, publish, refresh
from airpanel.session import default_parallelism, fresh_work_path, partitions_for, work_path
from airpanel.sources import feed, synthetic
from airpanel.sources.tables import (
    READINGS_SCHEMA,
    read_cities,
    read_city_profiles,
    read_feed_lines,
    read_readings,
    read_table,
    stream_location,
)
from airpanel.streaming import feed as stream_feed
from airpanel.streaming import readings as streams
from airpanel.streaming.sinks import run_until_caught_up


def _export_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Export folder for ``name`` from the tables in ``tables_dir``.

    Reruns over the same tables replace the folder; exports of different
    tables never share one.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "exports", tag, name)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_daily(read_readings(spark, tables_dir))


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_summary(_daily(spark, tables_dir))


def _annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.annual_summary(_monthly(spark, tables_dir))


# --- cleaning and enrichment -------------------------------------------------

def daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with missing AQI filled by the city median, plus band, month, year and season."""
    return _daily(spark, tables_dir)


def null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose AQI is missing before cleaning."""
    return quality.null_count(read_readings(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beyond the first for each city and date."""
    return quality.duplicate_count(read_readings(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the raw readings."""
    return quality.dataset_profile(read_readings(spark, tables_dir))


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: the exact median fill value and the rows it fills."""
    return quality.median_impute(read_readings(spark, tables_dir))


def category_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored AQI value with its band and row count."""
    return rollups.category_bands(read_readings(spark, tables_dir))


def season_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month present with its season and row count."""
    return rollups.season_lookup(read_readings(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness per city and year."""
    return quality.coverage_report(read_readings(spark, tables_dir))


def exact_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings rows with their copy counts."""
    return quality.exact_dedup(read_readings(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days reported more than once."""
    return quality.duplicate_key_report(read_readings(spark, tables_dir))


def unknown_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading city names missing from the city list, with a suggestion."""
    return quality.unknown_cities(read_readings(spark, tables_dir), read_cities(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each station-day over all readings (batch form)."""
    return quality.latest_versions(read_readings(spark, tables_dir))


# --- rollups -------------------------------------------------------------------

def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rollup per city with a three-month trailing mean."""
    return _monthly(spark, tables_dir)


def annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual mean of monthly means and poor days per city and year."""
    return _annual(spark, tables_dir)


def rolling_mean(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Trailing mean over ``n`` monthly rows per city."""
    return rollups.rolling_mean(_monthly(spark, tables_dir), n)


def station_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rollup per station."""
    return rollups.station_monthly_summary(_daily(spark, tables_dir))


def city_day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per city and day with the mean and maximum filled AQI."""
    return rollups.city_day_mean(_daily(spark, tables_dir))


def pollutant_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of PM2.5, PM10 and NO2 per city."""
    return rollups.pollutant_monthly(read_readings(spark, tables_dir))


def season_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI and poor days per city, year and season."""
    return rollups.season_year_summary(_monthly(spark, tables_dir))


def band_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows per city, year and AQI band after filling."""
    return rollups.band_day_counts(_daily(spark, tables_dir))


# --- analytical questions ------------------------------------------------------

def city_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's mean of its monthly means over all years, most polluted first."""
    return analytics.city_average(_monthly(spark, tables_dir))


def annual_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each city within each year by annual mean AQI; ties share a rank."""
    return analytics.annual_rank(_annual(spark, tables_dir))


def worst_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's single worst month over all years; ties go to the earliest month."""
    return analytics.worst_month(_monthly(spark, tables_dir))


def monthly_change(spark: SparkSession, tables_dir: str, city: str = analytics.DEFAULT_CITY) -> DataFrame:
    """Month-over-month change of one city's mean AQI, in calendar order across years."""
    return analytics.monthly_change(_monthly(spark, tables_dir), city)


def monthly_change_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change for every city at once."""
    return analytics.monthly_change_all(_monthly(spark, tables_dir))


def versus_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city-year labelled Above or Below the mean of that year's annual values."""
    return analytics.versus_national(_annual(spark, tables_dir))


def season_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winter and Monsoon means side by side per city, all years pooled."""
    return analytics.season_pivot(_monthly(spark, tables_dir))


def pivot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per season with each city's unrounded mean monthly AQI."""
    return analytics.pivot_table(_monthly(spark, tables_dir))


def annual_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-count quarters of each year's cities by annual mean; 1 is the cleanest."""
    return analytics.annual_quartile(_annual(spark, tables_dir))


def versus_anchor(spark: SparkSession, tables_dir: str, anchor: str = analytics.DEFAULT_CITY) -> DataFrame:
    """Percent difference of each city-year from an anchor city's value in that year."""
    return analytics.versus_anchor(_annual(spark, tables_dir), anchor)


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI and poor days per season over all cities and years, worst first."""
    return analytics.season_summary(_monthly(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most polluted city-years with their poor-day totals."""
    return analytics.top_cities(_annual(spark, tables_dir), k)


def city_lookup(spark: SparkSession, tables_dir: str, city: str = analytics.DEFAULT_CITY) -> DataFrame:
    """One city's annual mean AQI and poor days, per year."""
    return analytics.city_lookup(_annual(spark, tables_dir), city)


def keyed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual figures joined to the city list by exact name, adding state, zone and population."""
    return analytics.keyed_merge(_annual(spark, tables_dir), read_cities(spark, tables_dir))


def national_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over cities of each calendar month's mean AQI, with the city count."""
    return analytics.national_monthly_average(_monthly(spark, tables_dir))


def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each city's annual rank moved since the previous calendar year."""
    return analytics.rank_movement(analytics.annual_rank(_annual(spark, tables_dir)))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each city's annual mean against the previous calendar year."""
    return analytics.year_over_year_change(_annual(spark, tables_dir))


def state_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each listed city within its state and year."""
    return analytics.state_rank(_annual(spark, tables_dir), read_cities(spark, tables_dir))


def state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual mean AQI and poor days by state, by zone and overall, per year."""
    return analytics.state_rollup(_annual(spark, tables_dir), read_cities(spark, tables_dir))


def city_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each city's annual mean AQI per year."""
    return analytics.city_trend(_annual(spark, tables_dir))


# --- calendar operators --------------------------------------------------------

def station_gaps(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` missing days inside each station's reporting period."""
    return timeseries.station_gaps(read_readings(spark, tables_dir), min_days)


def poor_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's longest run of consecutive days with a reading above the poor threshold."""
    return timeseries.poor_day_streaks(_daily(spark, tables_dir))


def city_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day trailing mean of each city's daily mean AQI."""
    return timeseries.city_rolling_7day(rollups.city_day_mean(_daily(spark, tables_dir)))


def worst_days(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each city's k dates with the highest daily mean AQI."""
    return timeseries.worst_days(rollups.city_day_mean(_daily(spark, tables_dir)), k)


# --- approximate aggregates ----------------------------------------------------

def approx_city_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median AQI per city from mergeable quantile summaries."""
    return approx.approx_city_median(read_readings(spark, tables_dir))


def approx_monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of filled AQI per city and month."""
    return approx.approx_monthly_quantiles(_daily(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations and exact row count per city and year."""
    return approx.approx_distinct_stations(read_readings(spark, tables_dir))


def approx_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table filled with an approximate city median instead of the exact one."""
    return approx.approx_daily_table(read_readings(spark, tables_dir))


# --- sources -------------------------------------------------------------------

def csv_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings parsed from uploaded CSV lines."""
    return feed.csv_extract(read_feed_lines(spark, tables_dir))


def feed_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lines that cannot be parsed."""
    return feed.feed_bad_lines(read_feed_lines(spark, tables_dir))


def feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation summary per uploaded file."""
    return feed.feed_file_report(read_feed_lines(spark, tables_dir))


def synthetic_readings(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", days: int = 365,
                       seed: int = 42, blank_rate: float = 0.05) -> DataFrame:
    """Seeded stand-in readings expanded from the city profiles."""
    return synthetic.synthetic_readings(read_city_profiles(spark, tables_dir), start, days, seed, blank_rate)


def profile_from_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and spread of AQI per city, in the shape of the city profiles."""
    return quality.profile_from_readings(read_readings(spark, tables_dir))


# --- versions and late data ----------------------------------------------------

# Default moment for as-of and cutoff questions: the start of the year after
# the readings' span, so everything received later counts as late.
DEFAULT_CUTOFF = "2025-01-01 00:00:00"
DEFAULT_AS_OF = "2022-07-01 00:00:00"


def latest_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The readings as they stood at ``as_of``."""
    return quality.latest_as_of(read_readings(spark, tables_dir), as_of)


def restatement_report(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly figures that change when rows received at or after ``cutoff`` are added."""
    return restatement.restatement_report(read_readings(spark, tables_dir), cutoff)


def incremental_monthly_refresh(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the monthly table as of ``cutoff``, then refresh it with later arrivals."""
    root = work_path(spark, "incremental_monthly_refresh")
    return refresh.publish_then_refresh(spark, read_readings(spark, tables_dir), cutoff, "refreshed_monthly", root)


def next_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast mean AQI of the month after each city's last month."""
    return forecast.next_month_forecast(_monthly(spark, tables_dir))


# --- publishing ----------------------------------------------------------------

def aqi_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch job over readings; returns the published monthly table."""
    monthly, _ = etl.publish_readings(spark, read_readings(spark, tables_dir), work_path(spark, "aqi_etl"))
    return monthly


def clean_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch job on settled readings, one value per city and day; returns the published monthly table."""
    return etl.publish_clean_readings(spark, read_readings(spark, tables_dir), read_cities(spark, tables_dir), work_path(spark, "clean_etl"))


def csv_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch job over uploaded CSV lines; returns the published monthly table."""
    monthly, _ = etl.publish_feed(spark, read_feed_lines(spark, tables_dir), work_path(spark, "csv_etl"))
    return monthly


def run_summary(spark: SparkSession, tables_dir: str, k: int = 3, city: str = analytics.DEFAULT_CITY) -> DataFrame:
    """Run the readings job, then report on what it published."""
    names = etl.TableNames("summary_daily", "summary_monthly", "summary_annual")
    _, report = etl.publish_readings(spark, read_readings(spark, tables_dir), work_path(spark, "run_summary"), names)
    return etl.run_summary(spark, report, k, city)


def annual_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the annual table as CSV with a header; returns the folder read back."""
    return publish.export_csv(_annual(spark, tables_dir), _export_path(spark, tables_dir, "annual_csv"))


def annual_export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the annual table as JSON records; returns the folder read back."""
    return publish.export_json(_annual(spark, tables_dir), _export_path(spark, tables_dir, "annual_json"))


def annual_export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the annual table as Parquet; returns the folder read back."""
    return publish.export_parquet(_annual(spark, tables_dir), _export_path(spark, tables_dir, "annual_parquet"))


def daily_export_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily table as Parquet split by year; returns the folder read back."""
    return publish.export_parquet(
        _daily(spark, tables_dir), _export_path(spark, tables_dir, "daily_by_year"), partition_by=["year"]
    )


def summary_document(spark: SparkSession, tables_dir: str, generated_at=None) -> DataFrame:
    """One JSON document of all city-years, worst first; also written to the work folder.

    Without ``generated_at`` the document is stamped with the latest arrival
    time in the readings, so reruns over the same data give the same document.
    """
    readings = read_readings(spark, tables_dir)
    if generated_at is None:
        latest = F.date_format(F.max("received_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        generated_at = readings.agg(latest).first()[0]
    doc = publish.summary_document(rollups.annual_summary(rollups.monthly_summary(build_daily(readings))), generated_at)
    return publish.write_summary_document(doc, _export_path(spark, tables_dir, "summary_document"))


# --- streams -------------------------------------------------------------------

def _run_twice(start) -> None:
    """Run a stream to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        run_until_caught_up(start)


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the readings as a stream into a raw table, with a restart; returns the table."""
    base = fresh_work_path(spark, "stream_ingest_readings")
    stream = streams.readings_stream(spark, *stream_location(tables_dir, "readings"))
    _run_twice(lambda: streams.start_landing(stream, f"{base}/landing", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/landing")


def _aggregate_stream(spark: SparkSession, tables_dir: str, name: str, build, keys, state_on_disk: bool = False, state_partitions: int | None = None) -> DataFrame:
    base = fresh_work_path(spark, name)
    stream = streams.readings_stream(spark, *stream_location(tables_dir, "readings"))
    agg = build(stream)
    logs = []

    # State partitions follow the cluster's parallelism, not the batch shuffle setting.
    state_partitions = state_partitions or default_parallelism(spark)

    def start():
        query, log = streams.start_aggregation(
            agg, keys, f"{base}/changes", f"{base}/checkpoint", state_partitions=state_partitions, state_on_disk=state_on_disk
        )
        logs.append(log)
        return query

    _run_twice(start)
    return logs[-1].current(spark)


def stream_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly AQI statistics kept current as readings arrive."""
    return _aggregate_stream(spark, tables_dir, "stream_monthly_rollup", streams.monthly_rollup_stream,
                             streams.MONTHLY_KEYS)


def stream_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per city, date and AQI band."""
    return _aggregate_stream(spark, tables_dir, "stream_category_counts", streams.category_counts_stream,
                             streams.CATEGORY_KEYS)


def stream_quality_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival date: rows, missing AQI or city, late rows and cities."""
    return _aggregate_stream(spark, tables_dir, "stream_quality_by_arrival", streams.quality_by_arrival_stream,
                             streams.ARRIVAL_KEYS)


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows arriving more than a week late, per city and reading month."""
    return _aggregate_stream(spark, tables_dir, "stream_late_arrivals", streams.late_arrivals_stream,
                             streams.MONTHLY_KEYS)


def stream_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current table of the latest version of each station-day, maintained as readings arrive."""
    cols = [f.name for f in READINGS_SCHEMA.fields]
    # The state grows with the readings, so its partitions do too.
    parts = partitions_for(read_readings(spark, tables_dir), 2_000_000)
    return _aggregate_stream(spark, tables_dir, "latest_readings", streams.latest_readings_stream,
                             streams.LATEST_KEYS, state_on_disk=True, state_partitions=parts).select(*cols)


def stream_poor_air_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per city and day as soon as a fresh reading shows poor air."""
    return _aggregate_stream(spark, tables_dir, "stream_poor_air_alerts", streams.poor_air_alerts_stream, streams.ALERT_KEYS)


def stream_pollution_episodes(spark: SparkSession, tables_dir: str, threshold: float = 200.0) -> DataFrame:
    """Runs of poor days per city, opened and closed as readings arrive."""
    days = _aggregate_stream(spark, tables_dir, "stream_pollution_episodes", streams.city_days_stream, streams.ALERT_KEYS)
    return timeseries.pollution_episodes(days, threshold)


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse uploads as a stream into a landing table and a quarantine, with a restart."""
    base = fresh_work_path(spark, "stream_feed_ingest")
    stream = stream_feed.feed_stream(spark, *stream_location(tables_dir, "feed_lines"))
    _run_twice(lambda: stream_feed.start_feed_ingest(
        stream, f"{base}/landing", f"{base}/quarantine", f"{base}/checkpoint"))
    return stream_feed.read_landing(spark, f"{base}/landing")


def monthly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of filled daily AQI per city and month."""
    values = month_values.filled(month_values.month_values(read_readings(spark, tables_dir)))
    return exact_percentiles(values, ["city", "year", "month"], "aqi", {"p50": 0.5, "p90": 0.9}, copies="n")


# --- further questions -----------------------------------------------------------

def city_exceedance_days(spark: SparkSession, tables_dir: str, threshold: float = 200.0) -> DataFrame:
    """Days per city and year whose mean AQI lies above ``threshold``."""
    return rollups.city_exceedance_days(rollups.city_day_mean(_daily(spark, tables_dir)), threshold)


def silent_stations(spark: SparkSession, tables_dir: str, as_of=None, min_days: int = 7) -> DataFrame:
    """Stations in service that stopped sending."""
    return stations.silent_stations(read_table(spark, tables_dir, "stations"), read_readings(spark, tables_dir), as_of, min_days)


def station_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's AQI against its city's other stations on the same days, per year."""
    return stations.station_bias(read_readings(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Share of each listed station's days in service with a reading, per year."""
    return stations.station_coverage(read_table(spark, tables_dir, "stations"), read_readings(spark, tables_dir), as_of)


def station_register_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose list entry and readings disagree."""
    return stations.station_register_check(read_table(spark, tables_dir, "stations"), read_readings(spark, tables_dir))


def station_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest lasting change of each station's level against its city's other stations."""
    return stations.station_level_shifts(read_readings(spark, tables_dir))


def population_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted AQI and person-days of poor air, per state and year."""
    return rollups.population_exposure(read_readings(spark, tables_dir), read_cities(spark, tables_dir))


def city_day_panel(spark: SparkSession, tables_dir: str, radius_km: float = 200.0) -> DataFrame:
    """Publish a daily series per city without missing dates, completed from nearby cities; returns the table."""
    series = panel.city_day_panel(read_readings(spark, tables_dir), read_cities(spark, tables_dir), radius_km)
    return publish.publish_table(series, "city_day_panel", work_path(spark, "city_day_panel"))


def readings_history(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Every version of each station-day with the time it was valid: rows up to ``cutoff`` first, then later ones merged in."""
    readings, folder = read_readings(spark, tables_dir), fresh_work_path(spark, "readings_history")
    early = F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")
    history.update_history(spark, folder, readings.where(early))
    return history.update_history(spark, folder, readings.where(~early)).drop("month")


def upload_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded city-days against station readings, per city and month."""
    return reconciliation.upload_reconciliation(feed.csv_extract(read_feed_lines(spark, tables_dir)), read_readings(spark, tables_dir))


def aqi_model_fill(spark: SparkSession, tables_dir: str, split: str = "2024-01-01") -> DataFrame:
    """Model estimates of AQI where it is missing or dated on or after ``split``.

    The model learns from earlier readings; all readings are also written, missing AQI filled by the estimate.
    """
    readings = read_readings(spark, tables_dir)
    later = F.col("reading_date") >= F.lit(split).cast("date")
    path = fresh_work_path(spark, "aqi_model_fill")
    estimated = model_fill.estimated_aqi(readings, ~later)
    estimated.withColumns({"stored_aqi": F.col("aqi"), "aqi": F.coalesce("aqi", "estimate")}).write.parquet(path)
    written = spark.read.parquet(path).where(later | F.col("stored_aqi").isNull())
    return written.select("city", "reading_date", "station_id", F.col("stored_aqi").alias("aqi"), "estimate")


def station_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: span, coverage, revised days and median arrival delay."""
    return stations.station_reliability(read_readings(spark, tables_dir))


def monthly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city-month against the city's multi-year norm for that calendar month."""
    return analytics.monthly_anomaly(_monthly(spark, tables_dir))


def pollutant_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of PM2.5, PM10 and NO2 with AQI per city."""
    return analytics.pollutant_correlation(read_readings(spark, tables_dir))
