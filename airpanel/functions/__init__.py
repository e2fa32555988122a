"""Column-level building blocks: exact means, rounding rules, bands and seasons."""

from airpanel.functions.bands import aqi_category, season_of_month
from airpanel.functions.numeric import (
    exact_mean,
    mean_away,
    mean_even,
    nan_to_null,
    percent_difference,
    rounded_difference,
    units,
)

__all__ = [
    "aqi_category",
    "exact_mean",
    "mean_away",
    "mean_even",
    "nan_to_null",
    "percent_difference",
    "rounded_difference",
    "season_of_month",
    "units",
]
