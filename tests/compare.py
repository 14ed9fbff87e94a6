"""Helpers to compare a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = (
    "category", "skill", "instructor", "student", "course", "course_snapshot", "course_module",
    "quiz", "course_skill_tag", "enrollment", "quiz_attempt",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canon(spark_rows), canon(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"spark={len(a)} duckdb={len(b)}; only spark: {sorted(sa - sb, key=str)[:limit]}; "
            f"only duckdb: {sorted(sb - sa, key=str)[:limit]}")
