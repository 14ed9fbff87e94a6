"""The full warehouse load: build, validate and publish six tables all or nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.operators.scd2 import DEFAULT_INITIAL_DATE
from quizstar.plans import checks
from quizstar.plans.loads import (
    first_load_dim_course,
    load_dim_course,
    load_dim_date,
    load_dim_instructor,
    load_dim_quiz,
    load_dim_student,
    load_fact_quiz_attempt,
)
from quizstar.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from quizstar.sources.tables import SourceTables
from quizstar.sources.warehouse_store import (
    LoadStopped,
    latest_run,
    publish,
    read_published,
    unfinished_runs,
)


def build_first_load(src: SourceTables, initial_date: dt.date = DEFAULT_INITIAL_DATE) -> Warehouse:
    """The six tables of a first load into an empty warehouse."""
    dim_course = first_load_dim_course(src.course, src.category, initial_date)
    return Warehouse(
        dim_student=load_dim_student(src.student),
        dim_instructor=load_dim_instructor(src.instructor),
        dim_quiz=load_dim_quiz(src.quiz, src.course_module),
        dim_date=load_dim_date(src.quiz_attempt),
        dim_course=dim_course,
        fact_quiz_attempt=load_fact_quiz_attempt(
            src.quiz_attempt, src.quiz, src.course_module, src.course, dim_course
        ),
    )


def violated_checks(staged: dict[str, DataFrame]) -> list[str]:
    """Names of key, reference and column checks with a count above zero."""
    wh = Warehouse(**staged)
    results = (
        checks.check_primary_keys(wh)
        .unionByName(checks.check_foreign_keys(wh))
        .unionByName(checks.check_columns(wh))
    )
    bad = results.where(F.col("violations") > 0).collect()
    return [f"{r['table_name']}.{r['check_name']}={r['violations']}" for r in bad]


def warehouse_full_load(
    src: SourceTables,
    root: str,
    initial_date: dt.date = DEFAULT_INITIAL_DATE,
    stop_after: int | None = None,
) -> DataFrame:
    """Load, check and publish the warehouse under ``root``; returns row counts."""
    wh = build_first_load(src, initial_date)
    spark = wh.fact_quiz_attempt.sparkSession
    return publish(spark, root, wh.as_dict(), violated_checks, stop_after=stop_after)


def restart_after_stop(
    src: SourceTables,
    root: str,
    stops: tuple[int, ...] = (3,),
    initial_date: dt.date = DEFAULT_INITIAL_DATE,
) -> DataFrame:
    """Run the full load, stopping it part-way for each entry of ``stops``, then rerun.

    Each stopped attempt leaves an unlogged run folder that readers ignore; the final
    run goes to a fresh folder and publishes exactly what an uninterrupted load would.
    """
    spark = src.quiz_attempt.sparkSession
    before = latest_run(spark, root)
    stopped: list[str] = []
    for k in stops:
        try:
            warehouse_full_load(src, root, initial_date, stop_after=k)
        except LoadStopped as stop:
            stopped.append(stop.run_id)
        if latest_run(spark, root) != before:
            raise RuntimeError("a stopped load changed what readers see")
    if unfinished_runs(spark, root, stopped) != stopped:
        raise RuntimeError("a stopped run appears in the publish log")
    return warehouse_full_load(src, root, initial_date)


def build_next_load(src: SourceTables, prev: Warehouse, run_date: dt.date,
                    initial_date: dt.date = DEFAULT_INITIAL_DATE) -> Warehouse:
    """A later load over a published warehouse.

    Type 1 dimensions are upserted (matches overwritten, nothing deleted), the
    calendar only grows, the course dimension gets a Type 2 merge at ``run_date``,
    and the fact is rebuilt in full against the merged course versions.
    """
    top = prev.dim_course.agg(F.max("course_key")).first()[0]
    dim_course, _ = load_dim_course(
        src.course, src.category, prev.dim_course, run_date=run_date, initial_date=initial_date,
        next_key=int(top or 0) + 1,
    )
    return Warehouse(
        dim_student=load_dim_student(src.student, prev.dim_student),
        dim_instructor=load_dim_instructor(src.instructor, prev.dim_instructor),
        dim_quiz=load_dim_quiz(src.quiz, src.course_module, prev.dim_quiz),
        dim_date=load_dim_date(src.quiz_attempt, prev.dim_date),
        dim_course=dim_course,
        fact_quiz_attempt=load_fact_quiz_attempt(
            src.quiz_attempt, src.quiz, src.course_module, src.course, dim_course
        ),
    )


def warehouse_incremental_load(src: SourceTables, root: str) -> DataFrame:
    """Two published loads: one as of the earliest course extract, then today's tables.

    The first load takes the earliest extract of ``course_snapshot`` as its course
    table; the second merges the current course table into the published warehouse
    with the latest extract date as its run date. Both pass the same checks before
    publishing. Returns the row counts of the second run.
    """
    first_date, last_date = src.course_snapshot.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    early_course = src.course_snapshot.where(F.col("snapshot_date") == F.lit(first_date)).drop(
        "snapshot_date").distinct()
    early = src.__class__(**{**src.as_dict(), "course": early_course})
    spark = src.quiz_attempt.sparkSession
    publish(spark, root, build_first_load(early).as_dict(), violated_checks)
    prev = Warehouse(**read_published(spark, root, WAREHOUSE_TABLES))
    nxt = build_next_load(src, prev, run_date=last_date)
    return publish(spark, root, nxt.as_dict(), violated_checks)
