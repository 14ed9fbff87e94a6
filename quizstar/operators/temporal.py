"""Point-in-time (as-of interval) join of facts to a versioned dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str = "effective_date",
    end: str = "end_date",
) -> DataFrame:
    """Attach each dimension version whose closed interval ``[start, end]`` holds ``at``.

    A NULL ``end`` is open-ended. The join is an equi-join on ``keys`` with the date
    range as a residual predicate, so Spark plans a hash or sort-merge join (never a
    nested loop). Facts without a matching version drop out; overlapping versions
    duplicate a fact, exactly as the interval rule says.
    """
    f = facts.alias("_f")
    d = dim.alias("_d")
    cond = [F.col(f"_f.{k}") == F.col(f"_d.{k}") for k in keys]
    cond.append(F.col(f"_f.{at}") >= F.col(f"_d.{start}"))
    cond.append(F.col(f"_d.{end}").isNull() | (F.col(f"_f.{at}") <= F.col(f"_d.{end}")))
    dim_cols = [c for c in dim.columns if c not in keys]
    return f.join(d, on=cond, how="inner").select(
        *[F.col(f"_f.{c}") for c in facts.columns], *[F.col(f"_d.{c}") for c in dim_cols]
    )
