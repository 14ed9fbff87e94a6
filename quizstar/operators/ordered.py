"""Running values and order statistics over one global order, without a single-task window.

Rows are range-partitioned and sorted once, and written with their partition and position.
What crosses partitions is then one row for each partition (and group), so neither the whole
table nor a large group meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizstar.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in these bits


def _in_order(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """The sorted rows with their partition ``_part`` and ascending position ``_pos``."""
    ordered = df.orderBy(*order_by).withColumn("_pos", F.monotonically_increasing_id())
    return materialize(ordered, "ordered-rows").withColumn("_part", F.shiftright("_pos", _POSITION_BITS))


def highest_before(df: DataFrame, value: str, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among all rows before this one; NULL for the first.

    ``order_by`` must tell any two rows apart, or rows that tie come in either order.
    """
    rows = _in_order(df, order_by)
    tops = rows.groupBy("_part").agg(F.max(value).alias("_top"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_part", F.max("_top").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(carried, "_part").select(
        *df.columns, F.greatest("_carried", F.max(value).over(inside)).alias(name))


def exact_percentiles(df: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``group``: ``n_rows``, ``n_values`` (not NULL) and one column for each whole percent.

    The column is the smallest value v such that at least that percentage of the group's
    values are <= v: no interpolation, NULL without values; 100 gives the largest.
    """
    rows = _in_order(df.select(group, value), [group, F.col(value).asc_nulls_last()])
    runs = rows.groupBy(group, "_part").agg(
        F.min("_pos").alias("first"), F.count("*").alias("n"), F.count(value).alias("values"))
    whole = Window.partitionBy(group)
    runs = runs.select(
        group, "first", "values", F.sum("n").over(whole).alias("n_rows"), F.sum("values").over(whole).alias("n_values"),
        (F.sum("values").over(whole.orderBy("_part")) - F.col("values")).alias("before"))
    wanted = []
    for name, percent in percents.items():
        rank = F.call_function("div", F.col("n_values") * percent + 99, F.lit(100)) - F.col("before")
        here = (rank > 0) & (rank <= F.col("values"))
        wanted.append(F.struct(F.lit(name).alias("name"), F.when(here, F.col("first") + rank - 1).alias("_pos")))
    places = runs.select(group, "n_rows", "n_values", F.inline(F.array(*wanted)))
    found = places.join(rows.select("_pos", value), "_pos", "left")
    return found.groupBy(group).agg(
        F.max("n_rows").alias("n_rows"), F.max("n_values").alias("n_values"),
        *[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])
