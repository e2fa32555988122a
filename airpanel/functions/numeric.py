"""Means and rounding of measures.

Readings carry one decimal place and monthly means two.  Every measure
entering a mean is turned into a whole number of ten-thousandths (a long),
so the sum is exact, fast and independent of partitioning and summation
order.  The mean is that exact sum as a double divided by the count, and
the two rounding rules act on it as floating-point operations:

* half to even (``mean_even``): ``rint(mean * 100) / 100``, used for
  monthly, daily and rolling means;
* half away from zero (``mean_away``): ``round(mean * 10) / 10``, used for
  annual and report figures.

Because the mean is a double, a mean whose decimal value is a tie may sit
just below it (1.015 is stored as 1.01499...), and then rounds down, as
dataframe libraries and SQL engines computing in doubles do.  Results
never carry a negative zero, so ``-0.04`` rounds to ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Digits kept after the point when a measure enters an exact sum.
MEASURE_SCALE = 4
_UNIT = float(10**MEASURE_SCALE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units(c: Column | str) -> Column:
    """A measure as a whole number of ten-thousandths; null stays null."""
    return F.round(_col(c) * F.lit(_UNIT)).cast("long")


def moment(value) -> Column:
    """A point in time without a zone, from a ``datetime`` or its ISO text, whatever zone the session is in."""
    return F.lit(value.isoformat(" ") if hasattr(value, "isoformat") else value).cast("timestamp_ntz")


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as missing: Spark orders NaN above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _no_negative_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def rint_places(x: Column, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals: ``rint(x * 10**places) / 10**places``."""
    scale = float(10**places)
    return _no_negative_zero(F.rint(x * F.lit(scale)) / F.lit(scale))


def round_places(x: Column, places: int = 1) -> Column:
    """Round a double half away from zero at ``places`` decimals: ``round(x * 10**places) / 10**places``."""
    scale = float(10**places)
    return _no_negative_zero(F.round(x * F.lit(scale), 0) / F.lit(scale))


def exact_mean(c: Column | str, window: Window | None = None) -> Column:
    """Aggregate (or window) mean of the non-null values: exact sum as a double over the count."""
    c = _col(c)
    total, count = F.sum(units(c)), F.count(c)
    if window is not None:
        total, count = total.over(window), count.over(window)
    return mean_of_units(total, count)


def mean_of_units(total: Column, count: Column) -> Column:
    """The mean behind a sum of :func:`units` and the number of values in it; null without values."""
    return F.try_divide(total.cast("double") / F.lit(_UNIT), F.when(count > 0, count))


def mean_even(c: Column | str, places: int = 2, window: Window | None = None) -> Column:
    """Mean of the non-null values rounded half to even; null if there are none."""
    return rint_places(exact_mean(c, window), places)


def mean_away(c: Column | str, places: int = 1, window: Window | None = None) -> Column:
    """Mean of the non-null values rounded half away from zero; null if there are none."""
    return round_places(exact_mean(c, window), places)


def rounded_difference(a: Column | str, b: Column | str, places: int = 1) -> Column:
    """``a - b`` rounded half away from zero; null when either side is null."""
    return round_places(_col(a) - _col(b), places)


def percent_difference(value: Column | str, base: Column | str, places: int = 1) -> Column:
    """``((value - base) / base) * 100`` rounded half away from zero.

    A zero or null base gives null instead of an error or an infinity.
    """
    value, base = _col(value), _col(base)
    ratio = F.try_divide(value - base, F.when(base != 0, base))
    return round_places(ratio * F.lit(100.0), places)
