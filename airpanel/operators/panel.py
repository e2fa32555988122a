"""A daily series per city without missing dates, completed from nearby cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.numeric import nan_to_null
from airpanel.operators.joins import stored_lookup
from airpanel.operators.quality import loose_name

EARTH_RADIUS_KM = 6371.0


def nearby_cities(cities: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of different cities within ``radius_km``: ``city_id``, ``neighbour_id`` and great-circle ``km``.

    Cities meet only where their bands of latitude, each as high as the radius, are the same or touch.
    """
    band = F.floor(F.radians("latitude") * EARTH_RADIUS_KM / radius_km)
    placed = cities.where("latitude is not null and longitude is not null").select("city_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"), band.alias("band"))
    others = placed.select(F.col("city_id").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat", "lat2") + F.cos("lat") * F.cos("lat2") * half("lon", "lon2")
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    pairs = placed.join(others, "band").where("city_id <> neighbour_id").select("city_id", "neighbour_id", km.alias("km"))
    return pairs.where(F.col("km") <= radius_km)


def city_day_panel(readings: DataFrame, cities: DataFrame, radius_km: float = 200.0) -> DataFrame:
    """One row per listed city with any value and date of the readings' span, with the city's mean AQI.

    Where a city has no value, ``aqi`` is the mean of what ``neighbours`` other cities within ``radius_km`` have on that
    date, weighted by 1/distance² (at least 1 km), or null if none has any.  Names match without case and surrounding
    white space; a name listed twice gives each city the same values.  Readings become city-days before they meet the list.
    """
    span = readings.agg(F.min("reading_date"), F.max("reading_date")).first()
    by_spelling = readings.select("city", "reading_date", nan_to_null("aqi").alias("aqi")).where("city is not null and aqi is not null").groupBy("city", "reading_date").agg(F.sum("aqi").alias("total"), F.count("*").alias("n"))
    by_name = by_spelling.groupBy(loose_name(F.col("city")).alias("name"), "reading_date").agg((F.sum("total") / F.sum("n")).alias("aqi"))
    listed = cities.select("city_id", "city", loose_name(F.col("city")).alias("name"))
    values = stored_lookup(by_name.join(listed, "name").select("city_id", "reading_date", "aqi"))

    dates = F.explode(F.sequence(*(F.lit(day).cast("date") for day in span)))
    days = listed.join(values, "city_id", "left_semi").select("city_id", "city", dates.alias("reading_date")).join(values, ["city_id", "reading_date"], "left")
    given = values.select(F.col("city_id").alias("neighbour_id"), "reading_date", F.col("aqi").alias("given"))
    weight = F.pow(F.greatest("km", F.lit(1.0)), -2)
    gaps = days.where("aqi is null").join(nearby_cities(cities, radius_km), "city_id").join(given, ["neighbour_id", "reading_date"])
    estimates = gaps.groupBy("city_id", "reading_date").agg((F.sum(weight * F.col("given")) / F.sum(weight)).alias("estimate"), F.count("*").alias("neighbours"))
    return days.join(estimates, ["city_id", "reading_date"], "left").select(
        "city_id", "city", "reading_date", F.coalesce("aqi", "estimate").alias("aqi"), F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"))
