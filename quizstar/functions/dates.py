"""Calendar and banding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date (2024-03-07 gives 20240307)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(key)
    return F.make_date(
        F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100
    )


def cohort_label(d: Column | str) -> Column:
    """Year-month label ``yyyy-MM`` of a date; NULL stays NULL."""
    return F.date_format(_col(d), "yyyy-MM")


# Time-spent bands of the duration report: upper bounds in seconds and their labels.
TIME_BANDS = (
    (300, "1. Under 5 min"),
    (600, "2. 5-10 min"),
)
TIME_BAND_REST = "3. Over 10 min"


def time_band(seconds: Column | str) -> Column:
    """Label of the duration band; anything not below 600 s, NULL included, is the last."""
    s = _col(seconds)
    expr = F.when(s < TIME_BANDS[0][0], TIME_BANDS[0][1])
    for bound, label in TIME_BANDS[1:]:
        expr = expr.when(s < bound, label)
    return expr.otherwise(TIME_BAND_REST)
