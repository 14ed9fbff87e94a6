"""Late and quarterly course extracts: published facts compared with full rebuilds."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
from decimal import Decimal

import pytest

from quizstar.plans import refreshes
from quizstar.plans.loads import course_history_replay, resolve_attempts
from quizstar.sources.tables import SOURCE_SCHEMAS, SourceTables
from quizstar.sources.warehouse_store import read_published

QUARTERS = [dt.date(2023, 1, 1), dt.date(2023, 4, 1), dt.date(2023, 7, 1), dt.date(2023, 10, 1)]
LATE = QUARTERS[2]


@pytest.fixture(scope="module")
def source(spark):
    """Small random tables: courses come and go, change price, category and instructor; course 9 is in the late extract only."""
    rng = random.Random(3)
    extracts = [
        (day, c, f"Course {c}", rng.choice([1, 2, 2, None]), rng.choice([5, 5, 6, None]), Decimal(rng.choice([10, 10, 20])))
        for day in QUARTERS for c in range(1, 9) if rng.random() < 0.8]
    extracts += [(LATE, 9, "Course 9", 1, 5, Decimal(30)), extracts[0]]
    # The late extract dates this change of price three months earlier.
    extracts += [(day, 10, "Course 10", 1, 5, Decimal(10 if day < LATE else 20)) for day in QUARTERS]
    attempts = [
        (i, rng.randrange(5), rng.randrange(1, 13), rng.choice([None, dt.datetime(1999, 5, 1)] + [
            dt.datetime(2022, 11, 1) + dt.timedelta(hours=rng.randrange(9000)) for _ in range(20)]),
         rng.choice([None, 59, 60]), i, 1) for i in range(400)]
    attempts += attempts[:30]
    rows = {
        "category": ([(1, "Art"), (2, "Maths")], "category_id long, category_name string"),
        "course": ([(c, f"Course {c}", 1, 5, Decimal(10)) for c in range(1, 11)],
                   "course_id long, title string, category_id long, instructor_id long, price decimal(6,2)"),
        "course_snapshot": (extracts, "snapshot_date date, course_id long, title string, category_id long, instructor_id long, price decimal(6,2)"),
        "course_module": ([(c, c, 1) for c in range(1, 11)], "module_id long, course_id long, sequence int"),
        "quiz": ([(q, q, 100) for q in range(1, 12)], "quiz_id long, module_id long, max_score int"),
        "quiz_attempt": (attempts, "attempt_id long, student_id long, quiz_id long, attempt_date timestamp_ntz, score int, time_spent_seconds int, attempt_number int"),
    }
    made = {name: spark.createDataFrame(*table) for name, table in rows.items()}
    return SourceTables(**{name: made.get(name) for name in SOURCE_SCHEMAS})


def versions(dim):
    return {(r["course_id"], r["effective_date"]): r.asDict() for r in dim.collect()}


def facts(df):
    names = [c for c in df.columns if c not in ("attempt_key", "attempt_id", "change")]
    return sorted(map(tuple, df.select(*sorted(names)).collect()), key=str)


def test_late_extract_gives_the_history_of_a_full_replay(spark, source, tmp_path):
    root = str(tmp_path / "warehouse")
    refreshes.publish_course_history(source, root, without=LATE)
    before = versions(read_published(spark, root, ("dim_course",))["dim_course"])
    after = versions(refreshes.apply_late_extract(source, root))
    replayed = versions(course_history_replay(source.course_snapshot, source.category))
    assert {k: v | {"course_key": 0} for k, v in after.items()} == {k: v | {"course_key": 0} for k, v in replayed.items()}
    assert all(after[k]["course_key"] == before[k]["course_key"] for k in after.keys() & before.keys())
    top = max(v["course_key"] for v in before.values())
    added = sorted(after.keys() - before.keys())
    assert {(9, dt.date(2000, 1, 1)), (10, LATE)} <= set(added)
    assert (10, QUARTERS[3]) in before.keys() - after.keys()
    assert [after[k]["course_key"] for k in added] == list(range(top + 1, top + 1 + len(added)))

    published = read_published(spark, root, ("dim_course", "fact_quiz_attempt"))
    fact = published["fact_quiz_attempt"]
    rebuilt = resolve_attempts(source.quiz_attempt, source.quiz, source.course_module, source.course, published["dim_course"])
    assert facts(fact) == facts(rebuilt)
    assert fact.select("attempt_key").distinct().count() == fact.count()

    assert versions(refreshes.apply_late_extract(source, root)) == after
    again = read_published(spark, root, ("fact_quiz_attempt",))["fact_quiz_attempt"]
    assert sorted(again.collect()) == sorted(fact.collect())


def test_without_a_late_extract_nothing_changes(spark, source, tmp_path):
    root = str(tmp_path / "warehouse")
    refreshes.publish_course_history(source, root, without=dt.date(2023, 8, 8))
    before = versions(read_published(spark, root, ("dim_course",))["dim_course"])
    assert versions(refreshes.apply_late_extract(source, root)) == before


def test_quarterly_refreshes_match_full_rebuilds(spark, source, tmp_path):
    rng = random.Random(4)
    root = str(tmp_path / "warehouse")
    dated = {r["attempt_id"]: r["attempt_date"] for r in source.quiz_attempt.collect()}
    deliveries = [(n, i, at and rng.choice([None, at, at + dt.timedelta(days=rng.randrange(200))]))
                  for n, (i, at) in enumerate([*dated.items()] * 2) if rng.random() < 0.7]
    delivery = spark.createDataFrame(deliveries, "delivery_id long, attempt_id long, arrived_at timestamp_ntz")
    arrived = {i: min([a for _, j, a in deliveries if i == j and a], default=at) for i, at in dated.items()}

    early = dataclasses.replace(source, course_snapshot=source.course_snapshot.where(f"snapshot_date < '{LATE}'"))
    assert refreshes.fact_quarterly_refresh(early, delivery, root).count() == 2
    log = refreshes.fact_quarterly_refresh(source, delivery, root)
    assert refreshes.fact_quarterly_refresh(source, delivery, root).collect() == log.collect()

    expected, previous = [], {}
    for day in QUARTERS:
        extract = source.course_snapshot.where(f"snapshot_date = '{day}'").drop("snapshot_date").distinct()
        dim = course_history_replay(source.course_snapshot.where(f"snapshot_date <= '{day}'"), source.category)
        ids = [(i,) for i, at in arrived.items() if at and at < dt.datetime(day.year, day.month, day.day)]
        attempts = source.quiz_attempt.dropDuplicates(["attempt_id"]).join(spark.createDataFrame(ids, "attempt_id long"), "attempt_id")
        rebuilt = resolve_attempts(attempts, source.quiz, source.course_module, extract, dim)
        # Each attempt of these tables took as many seconds as its id says.
        now = {r["time_spent_seconds"]: (r["course_key"], r["instructor_key"]) for r in rebuilt.collect()}
        both = now.keys() & previous.keys()
        expected.append((day, len(now.keys() - both), sum(now[i] != previous[i] for i in both), len(previous.keys() - both), len(now)))
        previous = now
    assert sorted(map(tuple, log.select("snapshot_date", "added", "restated", "removed", "fact_rows").collect())) == expected
    assert all(sum(column) for column in list(zip(*expected))[1:])
    assert facts(read_published(spark, root, ("fact_quiz_attempt",))["fact_quiz_attempt"]) == facts(rebuilt)
