"""Keeps a published fact right as course extracts come in: late ones, and one each quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.functions.dates import date_of_key
from quizstar.operators.keys import surrogate_keys
from quizstar.operators.scd2 import DEFAULT_INITIAL_DATE
from quizstar.operators.temporal import point_in_time_join
from quizstar.plans.catalog import unique_attempts
from quizstar.plans.loads import (
    DIM_COURSE_COLUMNS,
    FACT_COLUMNS,
    FACT_KEY_ORDER,
    course_history_replay,
    fact_rows,
    load_fact_quiz_attempt,
    quiz_course_path,
    resolve_attempts,
    snapshot_dates,
)
from quizstar.session import materialize, shuffles_for
from quizstar.sources.tables import SourceTables
from quizstar.sources.warehouse_store import publish, read_published

COURSES, FACT, REFRESHES = "dim_course", "fact_quiz_attempt", "fact_refreshes"
LATE_DATE = dt.date(2023, 7, 1)


def facts_without_version(staged: dict[str, DataFrame]) -> list[str]:
    """Name of the reference check if a fact points to a course version that isn't there."""
    lost = staged[FACT].join(staged[COURSES], "course_key", "left_anti").limit(1).count()
    return [f"{FACT}.course_key"] if lost else []


def publish_course_history(src: SourceTables, root: str, without: dt.date | None = None) -> None:
    """Publish the course history and its fact, leaving out the extract that hasn't arrived yet."""
    extracts = src.course_snapshot if without is None else src.course_snapshot.where(F.col("snapshot_date") != F.lit(without))
    dim_course = course_history_replay(extracts, src.category)
    fact = load_fact_quiz_attempt(src.quiz_attempt, src.quiz, src.course_module, src.course, dim_course)
    publish(src.quiz_attempt.sparkSession, root, {COURSES: dim_course, FACT: fact}, facts_without_version)


def keep_keys(versions: DataFrame, published: DataFrame) -> DataFrame:
    """``versions`` under the keys of ``published``; those that it lacks are numbered after its last."""
    version = ["course_id", "effective_date"]
    top = published.agg(F.max("course_key")).first()[0] or 0
    matched = versions.drop("course_key").join(published.select("course_key", *version), version, "left")
    added, _ = surrogate_keys(matched.where("course_key is null").drop("course_key"), "course_key", version, start=top + 1)
    standing = matched.where("course_key is not null")
    return materialize(standing.unionByName(added).select(*DIM_COURSE_COLUMNS), "dim_course_runs")


def version_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each old version, which new one holds from ``effective_date`` to ``end_date`` of its time."""
    new = after.select("course_id", F.col("course_key").alias("new_key"), F.col("effective_date").alias("new_start"),
                       F.col("end_date").alias("new_end"))
    both = before.select("course_id", "course_key", "effective_date", "end_date").join(new, "course_id")
    # greatest and least skip NULLs, so an open end gives way to a closed one.
    return both.select(
        "course_key", "new_key", F.greatest("effective_date", "new_start").alias("effective_date"),
        F.least("end_date", "new_end").alias("end_date"),
    ).where("end_date is null or effective_date <= end_date")


def apply_late_extract(src: SourceTables, root: str) -> DataFrame:
    """Correct the history published under ``root`` by extracts that it was built without.

    Versions that still stand keep their keys. Published facts move by a table of old against
    new versions, so attempts are read from the source only for courses that no earlier extract
    named. History and fact are published together. Doing it again changes nothing.
    """
    spark = src.quiz_attempt.sparkSession
    published = read_published(spark, root, (COURSES, FACT))
    if published is None:
        raise ValueError("no course history is published there")
    before, fact = published[COURSES], published[FACT]
    after = keep_keys(course_history_replay(src.course_snapshot, src.category), before)
    moved = point_in_time_join(
        fact.withColumn("day", date_of_key("date_key")), version_moves(before, after), ["course_key"], at="day")
    moved = moved.drop("course_key").withColumnRenamed("new_key", "course_key").select(*FACT_COLUMNS)
    new_courses = after.join(before.select("course_id"), "course_id", "left_anti")
    found = resolve_attempts(src.quiz_attempt, src.quiz, src.course_module, src.course, new_courses)
    last = fact.agg(F.max("attempt_key")).first()[0] or 0
    with shuffles_for(src.quiz_attempt):
        found, _ = surrogate_keys(found, "attempt_key", list(FACT_KEY_ORDER), start=last + 1)
    with shuffles_for(fact):
        publish(spark, root, {COURSES: after, FACT: moved.unionByName(found.select(*FACT_COLUMNS))}, facts_without_version)
    return read_published(spark, root, (COURSES,))[COURSES]


def _versions_by_run(src: SourceTables) -> DataFrame:
    """The course history with the date of the extract that opened each version."""
    first = src.course_snapshot.join(src.category.select("category_id"), "category_id").groupBy("course_id").agg(
        F.min("snapshot_date").alias("first_run"))
    history = course_history_replay(src.course_snapshot, src.category)
    return materialize(history.join(first, "course_id").select(
        "course_id", "course_key", "effective_date", "end_date",
        F.greatest("effective_date", "first_run").alias("opened")), "course-versions")


def _quiz_versions(src: SourceTables, versions: DataFrame, day: dt.date) -> DataFrame:
    """Quizzes of the courses in one extract, with the course versions known after its run."""
    courses = src.course_snapshot.where(F.col("snapshot_date") == F.lit(day)).select("course_id", "instructor_id").distinct()
    known = versions.where(F.col("opened") <= F.lit(day)).select(
        "course_id", "course_key", "effective_date", F.when(F.col("end_date") < F.lit(day), F.col("end_date")).alias("end_date"))
    return quiz_course_path(src.quiz, src.course_module, courses).join(known, "course_id")


def _beside_previous(now: DataFrame, before: DataFrame) -> DataFrame:
    """Quiz versions, split where the previous refresh had another version or instructor."""
    old = before.select("quiz_id", F.struct("course_key", "instructor_id").alias("was"),
                        F.col("effective_date").alias("old_start"), F.col("end_date").alias("old_end"))
    return now.join(old, "quiz_id", "left").withColumns({
        "effective_date": F.greatest("effective_date", "old_start"), "end_date": F.least("end_date", "old_end"),
    }).where("end_date is null or effective_date <= end_date").drop("old_start", "old_end")


def fact_quarterly_refresh(src: SourceTables, attempt_delivery: DataFrame, root: str) -> DataFrame:
    """Refresh the attempt fact at every course extract; returns what each refresh changed.

    After the refresh of a date the fact holds each attempt that arrived before it once, by the
    courses of that extract and their versions known then. Its ``change`` column tells what the
    refresh did to a row: added, restated (another version or instructor) or kept. Rows are
    identified by ``attempt_id``, which outlives a refresh. Attempts without a logged arrival count
    from their own date; undated ones never do.

    Old and new version come from one join with a table of quizzes, so facts are never joined
    with facts. Fact and log are published together, and a date in the log isn't refreshed again:
    a stopped job goes on where it was.
    """
    spark = src.quiz_attempt.sparkSession
    published = read_published(spark, root, (FACT, REFRESHES))
    log = published[REFRESHES] if published else spark.createDataFrame(
        [], "snapshot_date date, added bigint, restated bigint, removed bigint, fact_rows bigint")
    last = log.orderBy(F.desc("snapshot_date")).first()
    previous, rows = (last["snapshot_date"], last["fact_rows"]) if last else (None, 0)
    due = [day for day in snapshot_dates(src.course_snapshot) if previous is None or day > previous]
    if not due:
        return log.orderBy("snapshot_date")
    versions = _versions_by_run(src)
    arrived = attempt_delivery.groupBy("attempt_id").agg(F.min("arrived_at").alias("arrived_at"))
    attempts = unique_attempts(src.quiz_attempt).join(arrived, "attempt_id", "left")
    attempts = materialize(attempts.withColumn("arrived_at", F.coalesce("arrived_at", "attempt_date")), "arrived-attempts")

    for day in due:
        now = _quiz_versions(src, versions, day)
        before = _quiz_versions(src, versions, previous or day)
        known = attempts.where(F.col("arrived_at") < F.lit(day).cast("timestamp_ntz"))
        resolved = fact_rows(known, _beside_previous(now, before), carried=("attempt_id", "arrived_at", "was"))
        there = F.col("was").isNotNull() & (F.col("arrived_at") < F.lit(previous).cast("timestamp_ntz"))
        same = F.col("was").eqNullSafe(F.struct("course_key", F.col("instructor_key").alias("instructor_id")))
        change = F.when(there & same, "kept").when(there, "restated").otherwise("added")
        fact = resolved.withColumn("change", change).drop("arrived_at", "was")

        def with_refresh(staged: dict[str, DataFrame], log=log, day=day, rows=rows) -> DataFrame:
            counts = staged[FACT].agg(
                F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "restated").alias("restated"),
                F.count("*").alias("fact_rows"))
            return log.unionByName(counts.select(
                F.lit(day).alias("snapshot_date"), "added", "restated",
                (F.lit(rows) + F.col("added") - F.col("fact_rows")).alias("removed"), "fact_rows")).coalesce(1)

        with shuffles_for(attempts):
            publish(spark, root, {FACT: fact, REFRESHES: with_refresh}, lambda staged: [])
        log = read_published(spark, root, (REFRESHES,))[REFRESHES]
        previous, rows = day, log.where(F.col("snapshot_date") == F.lit(day)).first()["fact_rows"]
    return log.orderBy("snapshot_date")
