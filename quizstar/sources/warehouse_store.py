"""All-or-nothing publishing of warehouse runs on shared storage.

A run writes every table to ``<root>/runs/<run_id>/<table>``. Only after all tables
are written and validated does it append one row to the run log
``<root>/_published`` (a Parquet dataset); that append is the completion marker.
Readers take each table from the newest logged run that wrote it, so a run may replace a
single table, and a stopped or rejected run is never visible: its folder has no log row and
is simply ignored, and the previous run stays readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_published"
LOG_SCHEMA = "run_id string, published_at timestamp_ntz, table_name string, row_count bigint"


class LoadRejected(RuntimeError):
    """Staged tables failed validation; nothing was published."""


class LoadStopped(RuntimeError):
    """A load was stopped part-way (on request); nothing was published."""

    def __init__(self, message: str, run_id: str):
        super().__init__(message)
        self.run_id = run_id


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG}"


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def published_log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except Exception as exc:  # the log does not exist before the first publish
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_run(spark: SparkSession, root: str) -> str | None:
    """run_id of the newest completed run, or None when nothing was published."""
    log = published_log(spark, root)
    if log is None:
        return None
    row = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, tables: tuple[str, ...]) -> dict[str, DataFrame] | None:
    """Each table as the newest run that wrote it left it; None unless all were published."""
    log = published_log(spark, root)
    if log is None:
        return None
    newest = log.groupBy("table_name").agg(F.max(F.struct("published_at", "run_id")).alias("run")).select("table_name", "run.run_id")
    runs = dict(newest.collect())
    if not runs.keys() >= set(tables):
        return None
    return {t: spark.read.parquet(f"{run_path(root, runs[t])}/{t}") for t in tables}


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """``table_name`` of every table that some run has published."""
    log = published_log(spark, root)
    return spark.createDataFrame([], "table_name string") if log is None else log.select("table_name").distinct()


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
    validate: Callable[[dict[str, DataFrame]], list[str]],
    stop_after: int | None = None,
) -> DataFrame:
    """Stage ``tables`` in a fresh run folder, validate them, then log the run.

    A table may be given as a function of those written before it, such as a count of them.
    ``validate`` receives the staged tables (read back from storage) and returns the
    names of violated checks; any name rejects the run. ``stop_after`` stops the load
    after that many tables were written, as an operator's interrupt would. Returns
    (table_name, row_count) of the published run.
    """
    run_id = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    base = run_path(root, run_id)
    staged: dict[str, DataFrame] = {}
    for i, (name, df) in enumerate(tables.items()):
        if stop_after is not None and i >= stop_after:
            raise LoadStopped(f"stopped after {i} of {len(tables)} tables of run {run_id}", run_id)
        table = df(staged) if callable(df) else df
        table.write.mode("errorifexists").parquet(f"{base}/{name}")
        staged[name] = spark.read.parquet(f"{base}/{name}")
    violated = validate(staged)
    if violated:
        raise LoadRejected("load rejected, nothing published; violated checks: " + ", ".join(violated))
    counts = [(name, df.count()) for name, df in staged.items()]
    now = dt.datetime.now()
    log_rows = spark.createDataFrame([(run_id, now, n, c) for n, c in counts], LOG_SCHEMA)
    log_rows.coalesce(1).write.mode("append").parquet(_log_path(root))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def unfinished_runs(spark: SparkSession, root: str, started: list[str]) -> list[str]:
    """Of the given run ids, those without a completion row in the log."""
    log = published_log(spark, root)
    done = set() if log is None else {r[0] for r in log.select("run_id").distinct().collect()}
    return [r for r in started if r not in done]
