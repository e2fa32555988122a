"""Analytical questions over the monthly and annual tables.

These inputs hold one row per city and month or year, so rankings and
windows here act on small, already-aggregated data.  Rankings that compare
cities run within each year; comparisons against a national or anchor value
join on the year instead of pairing every row with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.bands import SEASON_NAMES
from airpanel.functions.numeric import (
    exact_mean,
    mean_away,
    mean_even,
    nan_to_null,
    percent_difference,
    rounded_difference,
)

DEFAULT_CITY = "Varunagar"


def city_average(monthly: DataFrame) -> DataFrame:
    """Each city's mean of its monthly means over all years, most polluted first."""
    return (
        monthly.groupBy("city")
        .agg(mean_away("avg_aqi").alias("avg_aqi"))
        .orderBy(F.desc_nulls_last("avg_aqi"), F.asc("city"))
    )


def annual_rank(annual: DataFrame, within=("year",)) -> DataFrame:
    """Rank of each city within its year; 1 is the most polluted, ties share a rank.

    ``within=()`` ranks all city-years together, as a single-year report would.
    """
    w = Window.partitionBy(*within).orderBy(F.desc_nulls_last("annual_avg_aqi"))
    return annual.select("city", "year", "annual_avg_aqi", F.rank().over(w).cast("bigint").alias("rank"))


def worst_month(monthly: DataFrame) -> DataFrame:
    """Each city's single monthly row with the highest mean; ties go to the earliest month."""
    w = Window.partitionBy("city").orderBy(F.desc_nulls_last("avg_aqi"), F.asc("year"), F.asc("month"))
    return (
        monthly.select("city", "year", "month", "avg_aqi", F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") == 1)
        .drop("_rn")
        .orderBy(F.desc_nulls_last("avg_aqi"), F.asc("city"))
    )


def _with_previous(monthly: DataFrame, order_by=("year", "month")) -> DataFrame:
    w = Window.partitionBy("city").orderBy(*order_by)
    prev = F.lag("avg_aqi").over(w)
    return monthly.select(
        "city", "year", "month", "avg_aqi", prev.alias("prev"),
        rounded_difference(F.col("avg_aqi"), prev).alias("change"),
    )


def monthly_change(monthly: DataFrame, city: str = DEFAULT_CITY, order_by=("year", "month")) -> DataFrame:
    """Month-over-month change for one city, in calendar order across years.

    ``order_by=("month", "year")`` orders by month first, which only makes
    sense for a single year of data.
    """
    return _with_previous(monthly.where(F.col("city") == F.lit(city)), order_by).orderBy(*order_by)


def monthly_change_all(monthly: DataFrame) -> DataFrame:
    """Month-over-month change for every city at once."""
    return _with_previous(monthly)


def versus_national(annual: DataFrame, within=("year",)) -> DataFrame:
    """Label each city-year Above or Below the mean of that year's annual values.

    ``within=()`` compares against the mean over all years at once.
    """
    # A window over annual rows, of which a year has one per city.
    with_mean = annual.withColumn("nat_avg", mean_away("annual_avg_aqi", window=Window.partitionBy(*within)))
    label = F.when(F.col("annual_avg_aqi") > F.col("nat_avg"), "Above").otherwise("Below")
    return with_mean.select("city", "year", "annual_avg_aqi", "nat_avg", label.alias("vs_nat")).orderBy(
        F.desc_nulls_last("annual_avg_aqi"), F.asc("city"), F.asc("year")
    )


def _in_season(season: str) -> F.Column:
    return F.when(F.col("season") == F.lit(season), F.col("avg_aqi"))


def season_pivot(monthly: DataFrame) -> DataFrame:
    """Winter and Monsoon means side by side per city, all years pooled."""
    return (
        monthly.groupBy("city")
        .agg(
            mean_away(_in_season("Winter")).alias("winter"),
            mean_away(_in_season("Monsoon")).alias("monsoon"),
        )
        .orderBy(F.desc_nulls_last("winter"), F.asc("city"))
    )


def pivot(df: DataFrame, index, columns: str, values: str, column_values, agg: str = "mean") -> DataFrame:
    """General pivot: one row per ``index``, one column per listed value of ``columns``.

    The column values are given, so Spark does not run a separate job to
    discover them; ``agg`` is a Spark aggregate name (mean, sum, min, max,
    count, median, ...).  An empty cell is null.
    """
    index = [index] if isinstance(index, str) else list(index)
    func = getattr(F, "avg" if agg == "mean" else agg)
    return df.groupBy(*index).pivot(columns, list(column_values)).agg(func(values))


def pivot_table(monthly: DataFrame, seasons=SEASON_NAMES) -> DataFrame:
    """One column per season with the city's unrounded mean monthly AQI.

    The seasons are fixed, so this is one conditional aggregation and all
    columns exist even when a season never occurs.
    """
    cols = [exact_mean(_in_season(s)).alias(s.lower().replace("-", "_")) for s in seasons]
    return monthly.groupBy("city").agg(*cols)


def annual_quartile(annual: DataFrame, buckets: int = 4, within=("year",)) -> DataFrame:
    """Equal-count groups per year by annual mean, ascending; 1 is the cleanest.

    ``within=()`` splits all city-years together.
    """
    w = Window.partitionBy(*within).orderBy(F.asc_nulls_first("annual_avg_aqi"), F.asc("city"), F.asc("year"))
    return annual.select("city", "year", "annual_avg_aqi", F.ntile(buckets).over(w).cast("bigint").alias("quartile"))


def versus_anchor(annual: DataFrame, anchor: str = DEFAULT_CITY) -> DataFrame:
    """Percent difference of each city-year from the anchor city's value in that year."""
    year, is_anchor = Window.partitionBy("year"), F.col("city") == F.lit(anchor)
    compared = annual.select(
        "city", "year", "annual_avg_aqi",
        F.max(F.when(is_anchor, F.col("annual_avg_aqi"))).over(year).alias("_anchor"),
        F.count_if(is_anchor).over(year).alias("_anchors"),
    ).where(~is_anchor & (F.col("_anchors") > 0))
    return compared.select(
        "city", "year", "annual_avg_aqi",
        percent_difference("annual_avg_aqi", "_anchor").alias("pct_vs_anchor"),
    ).orderBy(F.asc_nulls_first("pct_vs_anchor"), F.asc("city"), F.asc("year"))


def season_summary(monthly: DataFrame) -> DataFrame:
    """Mean AQI and poor days per season over all cities and years, worst first."""
    return (
        monthly.groupBy("season")
        .agg(
            mean_away("avg_aqi").alias("season_avg"),
            F.sum("days_poor").cast("bigint").alias("poor_days"),
        )
        .orderBy(F.desc_nulls_last("season_avg"), F.asc("season"))
    )


def top_cities(annual: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most polluted city-years; ties by city, then year."""
    return (
        annual.select("city", "year", "annual_avg_aqi", "total_poor_days")
        .orderBy(F.desc_nulls_last("annual_avg_aqi"), F.asc("city"), F.asc("year"))
        .limit(k)
    )


def city_lookup(annual: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's annual figures per year; no rows if the city is absent."""
    return (
        annual.where(F.col("city") == F.lit(city))
        .select("year", "annual_avg_aqi", "total_poor_days")
        .orderBy("year")
    )


def keyed_merge(annual: DataFrame, cities: DataFrame) -> DataFrame:
    """Annual figures joined to the city list by exact name (one row per matching city id)."""
    listed = cities.select("city", "city_id", "state", "zone", "population")
    return annual.join(listed, "city").select(
        "city", "year", "annual_avg_aqi", "total_poor_days", "city_id", "state", "zone", "population"
    )


def national_monthly_average(monthly: DataFrame) -> DataFrame:
    """Mean over cities of each calendar month's mean AQI, with the city count."""
    return monthly.groupBy("year", "month").agg(
        mean_away("avg_aqi").alias("nat_avg"),
        F.count(F.lit(1)).cast("bigint").alias("cities"),
    )


def _previous_year(df: DataFrame, value: str) -> F.Column:
    w = Window.partitionBy("city").orderBy("year")
    return F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(value).over(w))


def rank_movement(ranked: DataFrame) -> DataFrame:
    """Change of each city's rank since the previous calendar year; positive is worse."""
    prev = _previous_year(ranked, "rank")
    return ranked.select(
        "city", "year", "rank", prev.cast("bigint").alias("prev_rank"),
        (prev - F.col("rank")).cast("bigint").alias("movement"),
    )


def year_over_year_change(annual: DataFrame) -> DataFrame:
    """Change of each city's annual mean against the previous calendar year."""
    prev = _previous_year(annual, "annual_avg_aqi")
    staged = annual.select("city", "year", "annual_avg_aqi", prev.alias("prev_avg"))
    return staged.select(
        "city", "year", "annual_avg_aqi", "prev_avg",
        rounded_difference("annual_avg_aqi", "prev_avg").alias("change"),
        percent_difference("annual_avg_aqi", "prev_avg").alias("pct_change"),
    )


def state_rank(annual: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank of each listed city within its state and year."""
    joined = annual.join(cities.select("city", "city_id", "state"), "city")
    w = Window.partitionBy("state", "year").orderBy(F.desc_nulls_last("annual_avg_aqi"))
    return joined.select(
        "state", "city_id", "city", "year", "annual_avg_aqi", F.rank().over(w).cast("bigint").alias("state_rank")
    )


def state_rollup(annual: DataFrame, cities: DataFrame) -> DataFrame:
    """Annual mean and poor days per year by state, by zone and overall.

    One grouping-sets aggregation: a state row leaves zone null because a
    state may span zones; a zone row leaves state null; the overall row
    leaves both null.
    """
    joined = annual.join(cities.select("city", "city_id", "state", "zone"), "city")
    grouped = joined.groupingSets(
        [["year", "state"], ["year", "zone"], ["year"]], "year", "zone", "state"
    ).agg(
        mean_away("annual_avg_aqi").alias("avg_aqi"),
        F.sum("total_poor_days").cast("bigint").alias("poor_days"),
        F.count(F.lit(1)).cast("bigint").alias("cities"),
        F.grouping("state").alias("_gs"),
        F.grouping("zone").alias("_gz"),
    )
    level = F.when(F.col("_gs") == 0, "state").when(F.col("_gz") == 0, "zone").otherwise("all")
    return grouped.select(level.alias("level"), "zone", "state", "year", "avg_aqi", "poor_days", "cities")


def city_trend(annual: DataFrame) -> DataFrame:
    """Least-squares slope of each city's annual mean against the year."""
    grouped = annual.groupBy("city").agg(
        F.count("annual_avg_aqi").cast("bigint").alias("years"),
        F.regr_slope("annual_avg_aqi", F.col("year").cast("double")).alias("_slope"),
    )
    return grouped.select("city", "years", F.when(F.col("years") >= 2, F.col("_slope")).alias("slope"))


def monthly_anomaly(monthly: DataFrame) -> DataFrame:
    """Each city-month against the city's norm for that calendar month.

    ``norm_aqi`` is the mean of the city's monthly means for the same
    calendar month over all years (rounded half to even to two places),
    ``years`` how many years it rests on, and ``anomaly`` the month's mean
    minus the norm.
    """
    same_month = Window.partitionBy("city", "month")
    with_norm = monthly.select(
        "city", "year", "month", "avg_aqi",
        mean_even("avg_aqi", window=same_month).alias("norm_aqi"),
        F.count("avg_aqi").over(same_month).cast("bigint").alias("years"),
    )
    return with_norm.select(
        "city", "year", "month", "avg_aqi", "norm_aqi", "years",
        rounded_difference("avg_aqi", "norm_aqi", 2).alias("anomaly"),
    )


def pollutant_correlation(readings: DataFrame) -> DataFrame:
    """Pearson correlation of PM2.5, PM10 and NO2 with AQI per city, from stored values.

    Each coefficient uses the rows where both values are present (NaN
    counts as missing) and is null when either side has no spread;
    ``rows`` is the number of rows with an AQI.
    """
    clean = readings.where(F.col("city").isNotNull()).select(
        "city", *[nan_to_null(c).alias(c) for c in ("aqi", "pm25", "pm10", "no2")]
    )
    return clean.groupBy("city").agg(
        F.count("aqi").cast("bigint").alias("rows"),
        *[_pearson("aqi", c).alias(f"corr_{c}") for c in ("pm25", "pm10", "no2")],
    )


def _pearson(x: str, y: str) -> F.Column:
    """Correlation over rows where both are present; null without spread (no division error)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    spread = F.stddev_samp(F.when(both, F.col(x))) * F.stddev_samp(F.when(both, F.col(y)))
    return F.try_divide(F.covar_samp(x, y), F.when(spread > 0, spread))
