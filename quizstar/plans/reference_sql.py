"""Independent DuckDB SQL stating what several jobs return, used to test them.

Each ``sql/<job>.sql`` file holds one query over views named like the source
tables. Files that start with the warehouse marker are appended to
``sql/history_warehouse.sql``, which rebuilds the history warehouse as common table
expressions (the Type 2 replay as a recursive walk per course).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
WAREHOUSE_PREFIX = "history_warehouse"
WAREHOUSE_MARKER = "-- Reads the history warehouse"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != WAREHOUSE_PREFIX)


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith(WAREHOUSE_MARKER):
        return (SQL_DIR / f"{WAREHOUSE_PREFIX}.sql").read_text() + "\n" + body
    return body
