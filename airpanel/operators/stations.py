"""Station-level operational checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.numeric import nan_to_null
from airpanel.operators.quality import duplicate_key_report, loose_name
from airpanel.operators.stats import exact_median
from airpanel.session import partitions_for


def station_reliability(readings: DataFrame) -> DataFrame:
    """Per station: reporting span and coverage, revisions and the typical arrival delay.

    ``days_reported`` counts distinct reading dates and ``coverage`` divides
    it by the calendar days from the first to the last date.  A revised day
    is a station-day with more than one distinct row.  ``median_delay_days``
    is the exact median of whole days from the reading date to the arrival
    date over all rows.  Everything is a grouped aggregation by station or
    by station and day; no station's rows are gathered in one place, and only
    rows of repeated station-days are compared in full.
    """
    rows = readings.where(F.col("station_id").isNotNull())
    per_day = rows.groupBy("station_id", "reading_date").agg(F.count("*").alias("_rows"))
    revised = duplicate_key_report(rows).where("versions > 1").groupBy("station_id").agg(F.count("*").alias("_revised"))
    per_station = per_day.groupBy("station_id").agg(
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days_reported"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )
    delays = rows.select("station_id", F.datediff(F.to_date("received_at"), F.col("reading_date")).alias("_delay"))
    median_delay = exact_median(delays, ["station_id"], "_delay", name="median_delay_days").drop("values")
    span = F.datediff("last_date", "first_date") + 1
    return per_station.join(revised, "station_id", "left").join(median_delay, "station_id", "left").select(
        "station_id",
        "first_date",
        "last_date",
        "days_reported",
        (F.col("days_reported") / span).cast("double").alias("coverage"),
        "rows",
        F.coalesce("_revised", F.lit(0)).cast("bigint").alias("revised_days"),
        "median_delay_days",
    )


def silent_stations(stations: DataFrame, readings: DataFrame, as_of=None, min_days: int = 7) -> DataFrame:
    """Listed stations in service on ``as_of`` whose last ``min_days`` or more days have no reading.

    ``as_of`` defaults to the latest reading's date.  A new station counts from the day it was commissioned.
    """
    as_of = F.lit(readings.agg(F.max("reading_date")).first()[0] if as_of is None else as_of).cast("date")
    last = readings.where(F.col("reading_date") <= as_of).groupBy("station_id").agg(F.max("reading_date").alias("last_date"))
    retired = F.coalesce(F.col("decommissioned") <= as_of, F.lit(False))
    in_service = stations.where((F.col("commissioned") <= as_of) & ~retired)
    silent = F.datediff(as_of, F.greatest("last_date", F.date_sub("commissioned", 1)))
    found = in_service.join(last, "station_id", "left").select("station_id", "city", "commissioned", "last_date", silent.cast("bigint").alias("silent_days"))
    return found.where(F.col("silent_days") >= min_days)


def _beside_peers(readings: DataFrame) -> DataFrame:
    """Per station, city and date: its mean AQI ``own``, that of the city's other stations, ``peer``, and their number."""
    rows = readings.select("station_id", loose_name(F.col("city")).alias("city"), "reading_date", nan_to_null("aqi").alias("aqi"))
    rows = rows.where("station_id is not null and city is not null and aqi is not null")
    days = rows.groupBy("station_id", "city", "reading_date").agg(F.avg("aqi").alias("own"))
    same_day = Window.partitionBy("city", "reading_date")
    peers = F.count("*").over(same_day) - 1
    return days.withColumns({"peer": (F.sum("own").over(same_day) - F.col("own")) / F.nullif(peers, F.lit(0)), "peers": peers})


def station_bias(readings: DataFrame) -> DataFrame:
    """Per station, city and year: its mean AQI against that of the city's other stations on the same days.

    City names are compared without case and surrounding white space.  A ratio that drifts from one
    year to the next points to an analyser that needs calibration.
    """
    yearly = _beside_peers(readings).where("peers > 0").groupBy("station_id", "city", F.year("reading_date").cast("bigint").alias("year")).agg(
        F.count("*").cast("bigint").alias("days"), F.avg("own").alias("own_mean"), F.avg("peer").alias("peer_mean"))
    return yearly.withColumn("ratio", F.try_divide("own_mean", F.nullif("peer_mean", F.lit(0.0))))


def station_level_shifts(readings: DataFrame, min_peers: int = 3, min_days: int = 10, min_months: int = 6) -> DataFrame:
    """Per station and city, the month that best splits its level against the city's other stations in two.

    Each month's level is the station's mean AQI over that of the others, on dates with ``min_peers`` of them.
    The best split has the least squared differences from the mean of either part.  A station's months, not
    its readings, come together to find it.
    """
    days = _beside_peers(readings).where(F.col("peers") >= min_peers)
    months = days.groupBy("station_id", "city", F.trunc("reading_date", "month").alias("month")).agg(F.count("*").alias("n"), F.avg("own").alias("own"), F.avg("peer").alias("peer"))
    months = months.where((F.col("n") >= min_days) & (F.col("peer") != 0)).select("station_id", "city", F.struct("month", (F.col("own") / F.col("peer")).alias("level")).alias("month"))
    series = months.groupBy("station_id", "city").agg(F.array_sort(F.collect_list("month")).alias("months")).where(F.size("months") >= 2 * min_months)
    total = lambda values, of=lambda x: x: F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + of(x))
    mean = lambda values: total(values) / F.size(values)

    def split(at: F.Column) -> F.Column:
        parts = F.slice("months.level", 1, at), F.slice("months.level", at + 1, F.size("months") - at)
        levels = [F.transform(F.array(part), lambda values: F.struct(mean(values).alias("mean"), values.alias("values")))[0] for part in parts]
        rest = sum(total(x["values"], lambda v, x=x: (v - x["mean"]) * (v - x["mean"])) for x in levels)
        return F.struct(rest.alias("rest"), F.get("months.month", at).alias("shift_month"), levels[0]["mean"].alias("before"), levels[1]["mean"].alias("after"))

    best = F.array_min(F.transform(F.sequence(F.lit(min_months), F.size("months") - min_months), split))
    change = F.try_divide("best.after", F.nullif("best.before", F.lit(0.0))) - 1
    return series.select("station_id", "city", best.alias("best")).select(
        "station_id", "city", "best.shift_month", F.col("best.before").alias("level_before"), F.col("best.after").alias("level_after"), change.alias("change"))


def station_coverage(stations: DataFrame, readings: DataFrame, as_of=None) -> DataFrame:
    """Per listed station and year, the share of its days in service up to ``as_of`` (default: the latest reading) with a reading."""
    as_of = F.lit(readings.agg(F.max("reading_date")).first()[0] if as_of is None else as_of).cast("date")
    service = stations.select("station_id", "city", F.col("commissioned").alias("first"), F.least(as_of, F.date_sub("decommissioned", 1)).alias("last")).where("first <= last")
    years = service.withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last"))))
    days = F.datediff(F.least("last", F.make_date("year", F.lit(12), F.lit(31))), F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))) + 1
    seen = readings.select("station_id", "reading_date").distinct().join(service, "station_id").where("reading_date between first and last")
    seen = seen.groupBy("station_id", F.year("reading_date").alias("year")).agg(F.count("*").alias("seen"))
    reported = F.coalesce("seen", F.lit(0)).cast("bigint")
    return years.join(seen, ["station_id", "year"], "left").select(
        "station_id", "city", F.col("year").cast("bigint").alias("year"), days.cast("bigint").alias("service_days"), reported.alias("reported_days"), (reported / days).alias("coverage"))


def station_register_check(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Stations whose list entry and readings disagree: unlisted, silent, outside their time in service, or in another city."""
    listed = stations.select("station_id", "commissioned", "decommissioned", loose_name(F.col("city")).alias("listed_city"), F.lit(True).alias("listed"))
    # Nearly all station-days differ, so tasks group them only after every station has gone to one of enough tasks.
    sent = readings.where("station_id is not null").select("station_id", "reading_date", "city").repartition(partitions_for(readings), "station_id")
    outside = (F.col("reading_date") < F.col("commissioned")) | (F.col("reading_date") >= F.col("decommissioned"))
    is_true = lambda c: F.max(F.coalesce(c, F.lit(False)).cast("int"))
    days = sent.join(listed, "station_id", "left").groupBy("station_id", "reading_date").agg(
        is_true(outside).alias("outside"), is_true(loose_name(F.col("city")) != F.col("listed_city")).alias("elsewhere"))
    found = days.groupBy("station_id").agg(
        F.count("reading_date").alias("days"), F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"),
        F.sum("outside").alias("days_outside"), F.sum("elsewhere").alias("days_other_city"))
    both = listed.select("station_id", "listed").join(found, "station_id", "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    both = both.select("station_id", F.coalesce("listed", F.lit(False)).alias("listed"), count("days"), "first_date", "last_date", count("days_outside"), count("days_other_city"))
    return both.where("not listed or days = 0 or days_outside > 0 or days_other_city > 0")
