"""Type 1 dimension upsert: insert new keys, overwrite matches, never delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A load's source holds the same business key more than once."""


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when any key value occurs on more than one row (a partial+final aggregate)."""
    dup = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1)
    )
    sample = dup.collect()
    if sample:
        key = {k: sample[0][k] for k in keys}
        raise DuplicateKeyError(f"{what}: key {key} occurs {sample[0]['_n']} times")


def scd1_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    check_unique: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` the Type 1 way.

    Source rows with a new key are inserted whole. For a key present on both sides the
    ``update_cols`` take the source values unconditionally, NULLs included, and every
    other column keeps the target value. Target rows missing from the source stay.
    A key repeated in the source raises :class:`DuplicateKeyError`.
    """
    if check_unique:
        assert_unique(source, keys, "source")
    if target is None:
        return source
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    cond = [F.col(f"_s_{k}") == F.col(f"_t_{k}") for k in keys]
    joined = t.join(s, on=cond, how="full")
    in_s = F.col("_in_s").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    out = []
    for c in cols:
        if c in update_cols:
            expr = F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            expr = F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}"))
        out.append(expr.alias(c))
    return joined.select(*out)
