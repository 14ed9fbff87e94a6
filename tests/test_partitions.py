"""Large tables are dealt out to tasks of bounded size."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from quizstar import jobs, session
from quizstar.operators import keys
from quizstar.plans import catalog, checks, loads, refreshes, reports, student_months


@pytest.fixture
def large_feed(spark, monkeypatch):
    """Attempts that count as a large table, since a task takes 100 rows only."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    return spark.range(4000).selectExpr(
        "id as attempt_id", "id % 400 as student_id", "id % 5 as quiz_id", "timestamp_ntz'2024-05-01' as attempt_date",
        "cast(id % 100 as int) as score", "60 as time_spent_seconds", "cast(id div 400 + 1 as int) as attempt_number")


@pytest.mark.parametrize("job, keys", [
    (checks.attempt_number_gaps, "student_id, quiz_id"),
    (catalog.first_pass_attempt, "student_id, quiz_id"),
    (catalog.unique_attempts, "attempt_id"),
])
def test_attempts_are_grouped_in_small_tasks(large_feed, capsys, job, keys):
    job(large_feed).explain("extended")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert f"hashpartitioning({keys}, 40)" in plan


SHUFFLES = "spark.sql.shuffle.partitions"


@pytest.fixture
def platform(spark, large_feed):
    """Five quizzes of one course beside the attempts."""
    return SimpleNamespace(
        quiz_attempt=large_feed,
        quiz=spark.range(5).selectExpr("id as quiz_id", "1L as module_id", "100 as max_score"),
        course_module=spark.sql("select 1L as module_id, 1L as course_id, 1 as sequence"),
        course=spark.sql("select 1L as course_id, 1L as instructor_id"),
        enrollment=spark.sql("select 1L as student_id, 1L as course_id, timestamp_ntz'2024-04-01' as enrolled_at"))


def _recorded(monkeypatch, module, name):
    """The shuffle partitions in force at each call of a function that writes."""
    seen, write = [], getattr(module, name)

    def recording(*args, **kwargs):
        seen.append(int(jobs.SparkSession.active().conf.get(SHUFFLES)))
        return write(*args, **kwargs)

    monkeypatch.setattr(module, name, recording)
    return seen


def test_facts_are_joined_and_sorted_in_small_tasks(spark, platform, monkeypatch):
    seen, before = _recorded(monkeypatch, keys, "materialize"), spark.conf.get(SHUFFLES)
    versions = spark.sql("select 1L as course_id, 1L as course_key, date'2000-01-01' as effective_date, cast(null as date) as end_date")
    fact = loads.load_fact_quiz_attempt(platform.quiz_attempt, platform.quiz, platform.course_module, platform.course, versions)
    assert fact.count() == 4000
    assert seen == [40] and spark.conf.get(SHUFFLES) == before


def test_unenrolled_attempts_are_counted_in_small_tasks(platform, monkeypatch):
    seen = _recorded(monkeypatch, catalog, "materialize")
    assert [tuple(r) for r in catalog.attempts_without_enrollment(platform).collect()] == [(1, 4000, 3990)]
    assert seen == [40]


def test_distinct_students_are_estimated_in_small_tasks(platform, monkeypatch):
    seen = _recorded(monkeypatch, catalog, "materialize")
    (row,) = catalog.approx_distinct_students_per_course(platform).collect()
    assert row["course_id"] == 1 and abs(row["students_estimate"] - 400) <= 20
    assert seen == [40]


def test_student_months_are_built_in_small_tasks(spark, platform, monkeypatch, tmp_path):
    seen = [_recorded(monkeypatch, student_months, name) for name in ("materialize", "publish")]
    student = spark.range(400).selectExpr("id as student_id", "date'2024-04-01' as signup_date")
    months = student_months.load_fact_student_month(student, platform.enrollment, platform.quiz_attempt, str(tmp_path))
    assert months.count() == 800
    assert seen == [[40], [40]]


def test_score_gain_deals_facts_out_once(large_feed, capsys):
    """Means per attempt number and the steps between them need the same student's and quiz's rows."""
    fact = large_feed.withColumnsRenamed({"student_id": "student_key", "quiz_id": "quiz_key"})
    reports.attempt_score_gain(SimpleNamespace(fact_quiz_attempt=fact)).explain("simple")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"hashpartitioning\((student_key.*?)\)", plan) == ["student_key, quiz_key, 40"]


def test_late_extract_moves_facts_in_small_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    seen = _recorded(monkeypatch, refreshes, "publish")
    jobs.course_history_late_extract(spark, sf0001)
    assert seen[-1] > int(spark.conf.get(SHUFFLES))


def test_streamed_facts_are_joined_in_small_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    seen = _recorded(monkeypatch, jobs.streams, "stream_fact_append")
    jobs.stream_fact_append(spark, sf0001)
    assert seen[0] > int(spark.conf.get(SHUFFLES))


def _facts(feed):
    """The attempts as facts, each quiz in a course of its own."""
    return feed.selectExpr(
        "attempt_id as attempt_key", "student_id as student_key", "quiz_id as quiz_key", "quiz_id as course_key",
        "cast(20240501 + attempt_id % 20 as int) as date_key", "score", "100 as max_score", "attempt_number",
        "cast(score >= 60 as int) as pass_flag")


def _shuffle_keys(df, capsys):
    df.explain("simple")
    return re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", capsys.readouterr().out))


@pytest.mark.parametrize("report", [reports.score_cube, reports.category_quarter_trend])
def test_quarterly_reports_do_not_move_rows_per_day(spark, large_feed, capsys, report):
    wh = SimpleNamespace(
        fact_quiz_attempt=_facts(large_feed), dim_course=spark.range(5).selectExpr("id as course_key", "'Art' as category"),
        dim_date=spark.range(20).selectExpr("cast(20240501 + id as int) as date_key", "2024 as year", "2 as quarter"))
    moved = _shuffle_keys(report(wh), capsys)
    assert any("course_key" in keys for keys in moved) and not any("date_key" in keys for keys in moved)
