"""Streaming jobs over the quiz-attempt feed.

The feed is a folder (or glob) of Parquet files with the ``quiz_attempt`` schema; new
files are picked up as they arrive. Every job keeps its progress and state in a
checkpoint folder, so a stopped job restarts where it left off:

* append jobs write through the Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* jobs whose results change over time write each micro-batch's output to its own
  ``batch_id=<n>`` folder (rewritten whole if the batch is replayed) and readers
  take the newest rows per key.

No watermark is set: the jobs must count rows however late they arrive, so state is
kept per key (per category, per day, per attempt_id, per group of students) for the life of
the job; a RocksDB state store keeps that state off the JVM heap at scale.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quizstar.plans.loads import PASS_MARK, resolve_attempts
from quizstar.sources.tables import SOURCE_SCHEMAS
from quizstar.session import ship_code_by_value

ship_code_by_value()

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str


def attempt_feed(spark: SparkSession, path: str, base_path: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The attempt feed as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["quiz_attempt"])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def _run_to_end(writer) -> None:
    """Process everything available now, then stop (re-runnable from the checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Rows of the newest batch that reported each key."""
    rows = spark.read.parquet(output)
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.select("*", newest.alias("_newest")).where(F.col("batch_id") == F.col("_newest")).drop(
        "_newest", "batch_id"
    )


def latest_batch(spark: SparkSession, output: str) -> DataFrame:
    """All rows of the newest batch (for complete-mode results)."""
    rows = spark.read.parquet(output)
    top = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(top, "batch_id", "left_semi").drop("batch_id")


# ---------------------------------------------------------------- jobs

def stream_fact_append(feed: DataFrame, quiz: DataFrame, course_module: DataFrame, course: DataFrame,
                       dim_course: DataFrame, paths: StreamPaths) -> DataFrame:
    """Resolve each arriving attempt to its course version and append it to the fact."""
    rows = resolve_attempts(feed, quiz, course_module, course, dim_course)
    _run_to_end(
        rows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", paths.checkpoint).option("path", paths.output)
    )
    return feed.sparkSession.read.parquet(paths.output)


def stream_category_pass_rate(feed: DataFrame, quiz: DataFrame, course_module: DataFrame, course: DataFrame,
                              dim_course: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running attempt and pass counts per historical category (checkpointed state)."""
    spark = feed.sparkSession
    use_rocksdb_state(spark)
    rows = resolve_attempts(feed, quiz, course_module, course, dim_course).join(
        dim_course.select("course_key", "category"), "course_key"
    )
    counts = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_attempts"), F.sum("pass_flag").cast("long").alias("passed_attempts")
    )
    _run_to_end(
        counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_batch_writer(paths.output))
    )
    return latest_per_key(spark, paths.output, ["category"]).orderBy("category")


def stream_daily_attempts(feed: DataFrame, paths: StreamPaths, pass_mark: int = PASS_MARK) -> DataFrame:
    """Attempts and passes per one-day window of attempt time; late rows update windows."""
    spark = feed.sparkSession
    use_rocksdb_state(spark)
    per_day = feed.where(F.col("attempt_date").isNotNull()).groupBy(F.window("attempt_date", "1 day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("score") >= pass_mark, 1).otherwise(0)).cast("long").alias("passed"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "attempts", "passed")
    _run_to_end(
        per_day.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_batch_writer(paths.output))
    )
    return latest_per_key(spark, paths.output, ["window_start"]).orderBy("window_start")


def stream_dedup_attempts(feed: DataFrame, paths: StreamPaths) -> DataFrame:
    """Emit each attempt_id once, however late a copy arrives (state keyed by attempt_id)."""
    spark = feed.sparkSession
    use_rocksdb_state(spark)
    _run_to_end(
        feed.dropDuplicates(["attempt_id"]).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", paths.checkpoint).option("path", paths.output)
    )
    return spark.read.parquet(paths.output)


SESSION_GAP_SECONDS = 30 * 60
SESSION_SCHEMA = (
    "student_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, attempts bigint, quizzes bigint"
)
_SESSION_STATE = (
    "students array<bigint>, starts array<bigint>, ends array<bigint>, attempts array<bigint>, quizzes array<array<bigint>>"
)
#: Students share this many pieces of state, as a call for each student costs more than merging the sessions.
SESSION_GROUPS = 1 << 15


def merge_sessions(sessions: list[tuple[int, int, int, set[int]]], gap_seconds: int = SESSION_GAP_SECONDS) -> list[tuple[int, int, int, set[int]]]:
    """Join sessions (start, end, attempts, quizzes; times in microseconds) at most ``gap_seconds`` apart.

    A single attempt is a session of its own, so new attempts and known sessions merge alike.
    """
    merged: list[tuple[int, int, int, set[int]]] = []
    for start, end, attempts, quizzes in sorted(sessions, key=lambda s: s[:2]):
        if merged and start - merged[-1][1] <= gap_seconds * 1_000_000:
            first, last, before, seen = merged.pop()
            start, end, attempts, quizzes = first, max(last, end), before + attempts, seen | quizzes
        merged.append((start, end, attempts, quizzes))
    return merged


def _update_sessions(key, batches, state):
    """Merge new attempts into the kept sessions of their students, and re-emit those students' sessions."""
    sessions, touched = defaultdict(list), set()
    for student, start, end, attempts, quizzes in zip(*state.get) if state.exists else ():
        sessions[student].append((start, end, attempts, set(quizzes)))
    for batch in batches:
        # One batch at a time, so that a first load is never held whole.
        new = defaultdict(list)
        for student, micros, quiz in zip(*(batch[c].tolist() for c in ("student_id", "micros", "quiz_id"))):
            new[student].append((micros, micros, 1, {quiz}))
        for student, arrived in new.items():
            sessions[student] = merge_sessions(sessions[student] + arrived)
        touched |= new.keys()
    students, starts, ends, attempts, quizzes = map(list, zip(*((s, *kept) for s in sessions for kept in sessions[s])))
    state.update((students, starts, ends, attempts, [sorted(q) for q in quizzes]))
    out = pd.DataFrame({
        "student_id": students, "session_start": pd.to_datetime(starts, unit="us"), "session_end": pd.to_datetime(ends, unit="us"),
        "attempts": attempts, "quizzes": [len(q) for q in quizzes]})
    yield out[out["student_id"].isin(touched)]


def stream_student_sessions(feed: DataFrame, paths: StreamPaths) -> DataFrame:
    """Study sessions per student (gaps over thirty minutes split them).

    Copies of an attempt are dropped by its id, which has state of its own. State holds the
    sessions so far of a group of students, not their attempts; a late attempt can join or merge
    them. Each micro-batch re-emits the sessions of the students it touched, and readers keep
    each student's newest emission.
    """
    spark = feed.sparkSession
    use_rocksdb_state(spark)
    # attempt_date has no zone, so it is counted from an instant without one.
    since = F.col("attempt_date") - F.lit("1970-01-01").cast("timestamp_ntz")
    micros = (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
    rows = feed.where(F.col("attempt_date").isNotNull()).dropDuplicates(["attempt_id"]).select(
        "student_id", "quiz_id", micros.alias("micros"), F.pmod(F.xxhash64("student_id"), F.lit(SESSION_GROUPS)).alias("students"))
    sessions = rows.groupBy("students").applyInPandasWithState(
        _update_sessions, SESSION_SCHEMA, _SESSION_STATE, "append", GroupStateTimeout.NoTimeout
    )
    _run_to_end(
        sessions.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_batch_writer(paths.output))
    )
    return latest_per_key(spark, paths.output, ["student_id"]).orderBy("student_id", "session_start")
