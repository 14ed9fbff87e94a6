"""Exact ratios rounded half away from zero.

Reports print means and percentages to a fixed number of decimals. Computing them in
binary floating point misrounds values that sit on a half (61.25 can become 61.2), so
these helpers keep the ratio as integers until the final rounding: with x the
numerator scaled by 10**scale, the rounded magnitude is
``(2|x| + |d|) div (2|d|)``, and the sign is applied afterwards. Integer inputs go
through ``decimal(38,0)`` so sums of any realistic size cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: Column | str, den: Column | str, scale: int = 1, factor: int = 1) -> Column:
    """``factor * num / den`` rounded to ``scale`` decimals, halves away from zero.

    Both inputs must be integral. The result is a double (the nearest double to the
    exactly rounded decimal); it is NULL when either input is NULL or ``den`` is 0.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    x = n * F.lit(factor * 10**scale).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    magnitude = F.call_function("div", two * F.abs(x) + F.abs(d), two * F.abs(d))
    signed = F.when((x < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def exact_mean(total: Column | str, count: Column | str, scale: int = 1) -> Column:
    """Mean ``total / count`` of integers, rounded exactly."""
    return exact_ratio(total, count, scale=scale)


def exact_pct(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """Percentage ``100 * part / whole``, rounded exactly."""
    return exact_ratio(part, whole, scale=scale, factor=100)


def exact_round(value: Column | str, scale: int = 1) -> Column:
    """Round a decimal value half away from zero and return it as a double.

    Spark's ``round`` on decimals already rounds HALF_UP (away from zero) without
    going through binary floating point; the cast to double happens after it.
    """
    return F.round(_col(value), scale).cast("double")
