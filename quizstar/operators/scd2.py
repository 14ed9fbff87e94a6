"""Set-based Type 2 merge: version a dimension on tracked attributes.

One full outer join of the source with the current versions classifies every member
in a single pass, replacing a per-row lookup loop:

* no current version: insert a first version effective from ``initial_date``;
* a tracked attribute differs: close the current version the day before ``run_date``
  and insert a new current version effective ``run_date``;
* otherwise (or absent from the source): leave it as it is.

Comparisons follow SQL three-valued logic by default, so a comparison involving NULL
counts as "unchanged"; ``null_safe=True`` treats NULL as a value instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.operators.keys import surrogate_keys
from quizstar.operators.scd1 import assert_unique

DEFAULT_INITIAL_DATE = dt.date(2000, 1, 1)


def _changed(tracked: Sequence[str], null_safe: bool):
    if null_safe:
        diffs = [~F.col(f"_s_{c}").eqNullSafe(F.col(f"_c_{c}")) for c in tracked]
    else:
        diffs = [F.col(f"_s_{c}") != F.col(f"_c_{c}") for c in tracked]
    return F.coalesce(reduce(lambda a, b: a | b, diffs), F.lit(False))


def one_row_per_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse identical repeated rows and fail the job on differing rows of one key.

    One aggregation per key does both: every attribute must have a single value
    (all NULL or all equal) across the key's rows, else ``raise_error`` stops the job.
    """
    attrs = [c for c in source.columns if c not in keys]
    n = F.count(F.lit(1))
    parts = []
    for c in attrs:
        parts += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    agg = source.groupBy(*keys).agg(n.alias("_rows"), *parts)
    conflict = reduce(
        lambda a, b: a | b,
        [(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
         | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_rows"))) for c in attrs],
        F.lit(False),
    )
    failure = F.when(conflict, F.raise_error(F.lit("source: a key occurs on differing rows")))
    # The check feeds the first key column, so it cannot be pruned away.
    first_key = F.coalesce(failure, F.col(keys[0])).alias(keys[0])
    return agg.select(first_key, *keys[1:], *[F.col(f"_lo_{c}").alias(c) for c in attrs])


def versions_to_open(
    current: DataFrame | None, source: DataFrame, keys: Sequence[str], tracked: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Source rows that start a version: members without a current one, or with a tracked change.

    A history that keeps only these rows per run is complete, since each version ends where
    the member's next one begins. ``source`` holds each key once.
    """
    if current is None:
        return source
    known = current.select(*keys, *[F.col(c).alias(f"_c_{c}") for c in tracked], F.lit(True).alias("_known"))
    compared = source.select("*", *[F.col(c).alias(f"_s_{c}") for c in tracked]).join(known, list(keys), "left")
    return compared.where(F.col("_known").isNull() | _changed(tracked, null_safe)).select(*source.columns)


def scd2_merge(
    dim: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    run_date: dt.date,
    initial_date: dt.date = DEFAULT_INITIAL_DATE,
    key_col: str = "course_key",
    next_key: int | None = None,
    null_safe: bool = False,
    check_current: bool = False,
    collapse_copies: bool = False,
    start_col: str = "effective_date",
    end_col: str = "end_date",
    current_col: str = "is_current",
) -> tuple[DataFrame, int]:
    """Merge one source extract into a versioned dimension.

    ``source`` holds the business ``keys`` and the attribute columns (``tracked`` plus
    any carried along). ``dim`` is the previous dimension, or None for an empty one.
    New versions are keyed ``next_key, next_key + 1, ...`` in key order (by default
    one past the largest existing key). Returns the merged dimension and the next
    free key. Raises when the source repeats a key, and with ``check_current`` also when
    a member has two current rows (the merge itself never creates such a member).

    With ``collapse_copies`` identical repeated rows of the source count once, and only
    differing rows of one key stop the job.
    """
    attrs = [c for c in source.columns if c not in keys]
    out_cols = [key_col, *keys, *attrs, start_col, end_col, current_col]
    if collapse_copies:
        source = one_row_per_key(source, keys)
    else:
        assert_unique(source, keys, "source")
    run = F.lit(run_date).cast("date")
    if dim is None:
        first = source.select(
            *keys, *attrs,
            F.lit(initial_date).cast("date").alias(start_col),
            F.lit(None).cast("date").alias(end_col),
            F.lit(True).alias(current_col),
        )
        keyed, n = surrogate_keys(first, key_col, list(keys), start=next_key or 1)
        return keyed.select(*out_cols), (next_key or 1) + n

    if next_key is None:
        top = dim.agg(F.max(key_col)).collect()[0][0]
        next_key = (top or 0) + 1
    current = dim.where(F.col(current_col))
    history = dim.where(~F.col(current_col))
    if check_current:
        assert_unique(current, keys, "current versions")

    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    c = current.select(*[F.col(x).alias(f"_c_{x}") for x in dim.columns], F.lit(True).alias("_in_c"))
    joined = c.join(s, on=[F.col(f"_s_{k}") == F.col(f"_c_{k}") for k in keys], how="full")
    in_s, in_c = F.col("_in_s").isNotNull(), F.col("_in_c").isNotNull()
    changed = in_s & in_c & _changed(tracked, null_safe)

    kept = joined.where(in_c).select(
        *[F.col(f"_c_{x}").alias(x) for x in [key_col, *keys, *attrs, start_col]],
        F.when(changed, F.date_sub(run, 1)).otherwise(F.col(f"_c_{end_col}")).alias(end_col),
        F.when(changed, F.lit(False)).otherwise(F.col(f"_c_{current_col}")).alias(current_col),
    )
    inserts = joined.where(in_s & (~in_c | changed)).select(
        *[F.col(f"_s_{x}").alias(x) for x in [*keys, *attrs]],
        F.when(in_c, run).otherwise(F.lit(initial_date).cast("date")).alias(start_col),
        F.lit(None).cast("date").alias(end_col),
        F.lit(True).alias(current_col),
    )
    keyed, n = surrogate_keys(inserts, key_col, list(keys), start=next_key)
    merged = history.select(*out_cols).unionByName(kept.select(*out_cols)).unionByName(
        keyed.select(*out_cols)
    )
    return merged, next_key + n
