"""Calendar generation and insert-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.functions.dates import date_key


def date_spine(df: DataFrame, col: Column | str) -> DataFrame:
    """One row per day from the earliest to the latest date of ``col``, inclusive.

    ``col`` may be a date or a timestamp; its date part counts and NULLs are ignored.
    The bounds are a single aggregate row, so the calendar size depends on the date
    range, never on the number of input rows. No dates gives no rows.
    """
    d = F.to_date(F.col(col) if isinstance(col, str) else col)
    bounds = df.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )


def insert_missing(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append source rows whose key is not in ``target``; existing rows never change."""
    if target is None:
        return source
    return target.unionByName(source.join(target.select(*keys), on=list(keys), how="left_anti"))
