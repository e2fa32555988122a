"""Classification of AQI values into bands and of months into seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AQI bands: inclusive upper bound and label, lowest first; anything above
# the last bound (and a missing value) is "Severe".
AQI_BANDS = [
    (50, "Good"),
    (100, "Satisfactory"),
    (200, "Moderate"),
    (300, "Poor"),
]
TOP_BAND = "Severe"

# A reading above this AQI counts as a poor day (Poor and Severe bands).
POOR_THRESHOLD = 200

# Seasons by calendar month; December belongs to its own calendar year.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Monsoon": (6, 7, 8),
    "Post-Monsoon": (9, 10, 11),
}
SEASON_NAMES = list(SEASONS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_category(c: Column | str, bands=AQI_BANDS, top: str = TOP_BAND) -> Column:
    """Band label for an AQI value; comparisons with null fail, so null is ``top``."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        cond = c <= F.lit(float(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top)


def season_of_month(month: Column | str, seasons=SEASONS) -> Column:
    """Season name for a month number 1-12; anything else gives null."""
    month = _col(month)
    expr = None
    for name, months in seasons.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
