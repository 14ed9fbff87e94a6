"""Streaming jobs give the batch answer, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quizstar.plans import catalog, loads
from quizstar.plans.warehouse import history_warehouse
from quizstar.sources.tables import SOURCE_SCHEMAS, read_source, source_tables
from quizstar.streaming import attempts as streams
from quizstar.streaming.attempts import merge_sessions as merged


def _split_feed(spark, source: str, parts: int = 4) -> tuple[str, list[str]]:
    """Write the attempt table into ``parts`` staging files (copies may land apart)."""
    staging = tempfile.mkdtemp(prefix="feed-stage-") + "/parts"
    qa = read_source(spark, source, "quiz_attempt")
    qa.withColumn("_part", F.abs(F.xxhash64("attempt_id", F.rand(1))) % parts).write.partitionBy("_part").parquet(staging)
    return staging, [f"{staging}/_part={i}" for i in range(parts)]


def _run_in_two_steps(spark, source, job):
    """Deliver half the feed, run, deliver the rest, run again from the same checkpoint."""
    _, parts = _split_feed(spark, source)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    paths = streams.StreamPaths(checkpoint=f"{root}/ck", output=f"{root}/out")

    def deliver(part_paths, tag):
        for i, p in enumerate(part_paths):
            spark.read.schema(SOURCE_SCHEMAS["quiz_attempt"]).parquet(p).write.parquet(f"{feed_dir}/{tag}{i}")

    deliver(parts[:2], "a")
    feed = streams.attempt_feed(spark, f"{feed_dir}/*", base_path=feed_dir, max_files_per_trigger=2)
    job(feed, paths)
    deliver(parts[2:], "b")
    feed = streams.attempt_feed(spark, f"{feed_dir}/*", base_path=feed_dir, max_files_per_trigger=2)
    return job(feed, paths)


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


def test_dedup_stream_equals_batch(spark, source):
    out = _run_in_two_steps(spark, source, streams.stream_dedup_attempts)
    batch = catalog.unique_attempts(read_source(spark, source, "quiz_attempt"))
    assert out.count() == batch.count()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.select(*out.columns).collect()))


def test_daily_windows_count_late_rows(spark, source):
    out = _run_in_two_steps(spark, source, streams.stream_daily_attempts)
    qa = read_source(spark, source, "quiz_attempt").where(F.col("attempt_date").isNotNull())
    batch = qa.groupBy(F.date_trunc("day", "attempt_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("score") >= 60).alias("p"))
    got = {(r["window_start"], r["attempts"], r["passed"]) for r in out.collect()}
    want = {(r["d"], r["n"], r["p"]) for r in batch.collect()}
    assert got == want


def test_fact_append_and_category_counts_match_the_history_fact(spark, source):
    src = source_tables(spark, source)
    wh = history_warehouse(spark, source)

    def fact_job(feed, paths):
        return streams.stream_fact_append(feed, src.quiz, src.course_module, src.course, wh.dim_course, paths)

    out = _run_in_two_steps(spark, source, fact_job)
    batch = wh.fact_quiz_attempt.drop("attempt_key")
    assert sorted(map(tuple, out.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))

    def category_job(feed, paths):
        return streams.stream_category_pass_rate(feed, src.quiz, src.course_module, src.course, wh.dim_course, paths)

    counts = _run_in_two_steps(spark, source, category_job)
    expected = batch.join(wh.dim_course.select("course_key", "category"), "course_key").groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pass_flag").alias("p"))
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in expected.collect()}


def test_sessions_merge_across_batches(spark, source):
    out = _run_in_two_steps(spark, source, streams.stream_student_sessions)
    qa = catalog.unique_attempts(read_source(spark, source, "quiz_attempt")).where(F.col("attempt_date").isNotNull())
    rows = sorted((r["student_id"], r["attempt_date"], r["quiz_id"]) for r in qa.collect())
    expected = []
    for sid, ts, quiz in rows:
        last = expected[-1] if expected else None
        if last and last[0] == sid and (ts - last[2]).total_seconds() <= 30 * 60:
            last[2] = ts
            last[3] += 1
            last[4].add(quiz)
        else:
            expected.append([sid, ts, ts, 1, {quiz}])
    want = sorted((s, a, b, n, len(q)) for s, a, b, n, q in expected)
    got = sorted(tuple(r) for r in out.collect())
    assert got == want


def test_students_who_share_state_keep_their_own_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "SESSION_GROUPS", 1)
    paths = streams.StreamPaths(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))
    noon = dt.datetime(2024, 5, 1, 12)
    for batch in ([(1, 1, 7, 0), (2, 2, 7, 10), (3, 1, 8, 50)], [(4, 1, 8, 25)]):
        rows = [(i, student, quiz, noon + dt.timedelta(minutes=m), 50, 60, 1) for i, student, quiz, m in batch]
        spark.createDataFrame(rows, SOURCE_SCHEMAS["quiz_attempt"]).write.mode("append").parquet(str(tmp_path / "feed"))
        out = streams.stream_student_sessions(streams.attempt_feed(spark, str(tmp_path / "feed")), paths)
    at = [noon + dt.timedelta(minutes=m) for m in (0, 10, 50)]
    assert [tuple(r) for r in out.collect()] == [(1, at[0], at[2], 3, 2), (2, at[1], at[1], 1, 1)]
    late = spark.read.parquet(f"{paths.output}/batch_id=1")
    assert [r["student_id"] for r in late.collect()] == [1]


def test_sessions_join_at_exactly_thirty_minutes():
    minute = 60_000_000
    attempts = [(at * minute, at * minute, 1, {quiz}) for at, quiz in ((61, 6), (0, 5), (30, 5))]
    assert merged(attempts) == [(0, 30 * minute, 2, {5}), (61 * minute, 61 * minute, 1, {6})]
    # A late attempt half-way joins both.
    assert merged([*merged(attempts), (45 * minute, 45 * minute, 1, {5})]) == [(0, 61 * minute, 4, {5, 6})]


def test_session_times_have_no_zone(spark, tmp_path):
    """In New York the clock skips from 2:00 to 3:00 on this day; the attempts' own clock doesn't."""
    at = [dt.datetime(2024, 3, 10, 1, 45), dt.datetime(2024, 3, 10, 2, 10, 0, 5), dt.datetime(2024, 3, 10, 3, 30)]
    rows = [(i, 1, i, t, 50, 60, 1) for i, t in enumerate(at)]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["quiz_attempt"]).write.parquet(str(tmp_path / "feed"))
    paths = streams.StreamPaths(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = streams.stream_student_sessions(streams.attempt_feed(spark, str(tmp_path / "feed")), paths)
        assert [tuple(r) for r in out.collect()] == [(1, at[0], at[1], 2, 2), (1, at[2], at[2], 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_loads_used_by_streams_are_shared():
    assert streams.resolve_attempts is loads.resolve_attempts
