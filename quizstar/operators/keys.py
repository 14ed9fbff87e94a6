"""Deterministic, dense surrogate keys without a single-partition window.

A global ``row_number()`` would pull every row into one task. Instead the rows are
range-partitioned and sorted by the key order (one shuffle, as ``orderBy`` does) and
written with their partition and their position in it, which fixes both, and each
row's key is its partition's offset plus its position inside the partition.
Only one number per partition travels to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quizstar.session import checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _order(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _rows_before(sizes: Sequence[Row]) -> tuple[Column, int]:
    """Rows ahead of each partition, as an array indexed by partition number, and rows in all."""
    rows = {part: n for part, n in sizes}
    totals = list(accumulate((rows.get(p, 0) for p in range(max(rows, default=-1) + 1)), initial=0))
    return F.array(*map(F.lit, totals)).cast("array<bigint>"), totals[-1]


def surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
) -> tuple[DataFrame, int]:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order (ascending, NULLs last).

    Returns the keyed DataFrame (key first) and the number of rows keyed. Rows that
    tie on every ordering column are interchangeable and get consecutive keys.
    """
    ordered = df.orderBy(*[_order(c) for c in order_by])
    positioned = materialize(ordered.withColumn("_qs_pos", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright(F.col("_qs_pos"), _LOCAL_BITS)
    sizes = (
        positioned.groupBy(part.alias("_qs_part"))
        .agg(F.count(F.lit(1)).alias("_qs_rows"))
        .collect()
    )
    before, running = _rows_before(sizes)
    offset = F.get(before, part.cast("int"))
    local = F.col("_qs_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    key = (F.lit(start).cast("long") + offset + local).alias(key_col)
    keyed = positioned.select(key, *[F.col(c) for c in df.columns])
    return keyed, running


def competition_rank(df: DataFrame, value_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a strictly better ``value_col``.

    Ties share a rank and leave gaps (SQL ``RANK``), without a single-partition
    window: rows are counted per distinct value, the distinct values are
    range-sorted and checkpointed, and each value's rank is its partition's offset
    plus the rows of better values before it inside that partition. ``value_col``
    must not be NULL.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_qs_n"))
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    ordered = counts.orderBy(order).checkpoint(eager=True).withColumn("_qs_pos", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_qs_pos"), _LOCAL_BITS)
    sizes = ordered.groupBy(part.alias("_qs_part")).agg(F.sum("_qs_n").alias("_qs_rows")).collect()
    offset = F.get(_rows_before(sizes)[0], part.cast("int"))
    before = F.sum("_qs_n").over(
        Window.partitionBy(part).orderBy("_qs_pos").rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = ordered.select(
        value_col, (F.lit(1) + offset + F.coalesce(before, F.lit(0))).cast("int").alias(rank_col)
    )
    return df.join(ranks, value_col)
