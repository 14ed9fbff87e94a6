"""Late deliveries and enrollments compared with plain Python over small random tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from quizstar.operators.ordered import exact_percentiles, highest_before
from quizstar.plans import deliveries, enrollments
from quizstar.sources.warehouse_store import latest_run, publish, read_published

T = dt.datetime
ATTEMPTS = "attempt_id long, student_id long, quiz_id long, attempt_date timestamp_ntz, score int"
LOG = "delivery_id long, attempt_id long, arrived_at timestamp_ntz"


def _feed(seed, n=400):
    """Random attempts and their log, with copies, missing dates, missing arrivals and unknown attempts."""
    rng = random.Random(seed)
    attempts, log = [], []
    for i in range(n):
        at = T(2024, 1, 30) + dt.timedelta(seconds=rng.randrange(40 * 86400), microseconds=rng.choice([0, 0, 250_000]))
        at = None if rng.random() < 0.05 else T(1970, 1, 2) if rng.random() < 0.03 else at
        attempts += [(i, i % 7, i % 5, at, rng.choice([None, 59, 60, 100]))] * rng.choice([1, 1, 2])
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            late = dt.timedelta(seconds=rng.choice([-300, 60, 61, 3600, 90000, 40 * 86400]))
            arrived = None if rng.random() < 0.05 else (at or T(2024, 2, 1)).replace(microsecond=0) + late
            log.append([i, arrived])
    log += [[n + 1, T(2024, 2, 1)], [n + 2, None]]
    rng.shuffle(log)
    return attempts, [(k, *row) for k, row in enumerate(log)]


def _first_arrivals(attempts, log):
    first = {}
    for _, attempt, arrived in log:
        if arrived is not None:
            first[attempt] = min(arrived, first.get(attempt, arrived))
    return [(a[3], a[4], first.get(a[0])) for a in dict.fromkeys(attempts) if a[3] is not None]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_latency_matches_sorted_delays(spark, zone):
    attempts, log = _feed(1)
    got = deliveries.quiz_attempt_latency(spark.createDataFrame(attempts, ATTEMPTS), spark.createDataFrame(log, LOG))
    months = defaultdict(list)
    for at, _, arrived in _first_arrivals(attempts, log):
        months[f"{at:%Y-%m}"].append(None if arrived is None else (arrived - at).total_seconds())
    expected = []
    for month, delays in sorted(months.items()):
        known = sorted(d for d in delays if d is not None)
        at = [known[math.ceil(len(known) * p / 100) - 1] if known else None for p in (50, 95, 100)]
        expected.append((month, len(delays), len(delays) - len(known), *at))
    assert [tuple(r) for r in got.collect()] == expected


def test_month_close_counts_what_had_arrived(spark, zone):
    attempts, log = _feed(2)
    # An attempt of the month's last second, arriving just before and exactly at the next month.
    attempts += [(9001, 1, 1, T(2024, 2, 29, 23, 59, 59), 60), (9002, 1, 1, T(2024, 2, 29, 23, 59, 59), 60)]
    log += [(9001, 9001, T(2024, 2, 29, 23, 59, 59)), (9002, 9002, T(2024, 3, 1)), (9003, 9001, T(2024, 5, 1))]
    got = deliveries.month_close_restatement(spark.createDataFrame(attempts, ATTEMPTS), spark.createDataFrame(log, LOG))
    months = defaultdict(list)
    for at, score, arrived in _first_arrivals(attempts, log):
        if arrived is not None:
            end = T(at.year + at.month // 12, at.month % 12 + 1, 1)
            months[f"{at:%Y-%m}"].append((arrived < end, (score or 0) >= 60))

    def percent(part, whole):
        return None if not whole else math.floor(Decimal(1000 * part) / whole + Decimal("0.5")) / 10

    expected = []
    for month, rows in sorted(months.items()):
        closed = [passed for known, passed in rows if known]
        expected.append((month, len(closed), len(rows), percent(sum(closed), len(closed)),
                         percent(sum(p for _, p in rows), len(rows))))
    assert [tuple(r) for r in got.collect()] == expected


def test_lateness_matches_a_replay(spark, zone):
    attempts, log = _feed(3)
    got = deliveries.lateness_limit_loss(
        spark.createDataFrame(attempts, ATTEMPTS), spark.createDataFrame(log, LOG).repartition(5), limits=(0, 24, 720))
    dates = {a[0]: a[3] for a in attempts}
    replay = sorted((arrived, k, dates[a]) for k, a, arrived in log if arrived and dates.get(a))
    for limit, row in zip((0, 24, 720), got.collect()):
        newest, late = None, 0
        for _, _, at in replay:
            late += newest is not None and at < newest - dt.timedelta(hours=limit)
            newest = max(at, newest or at)
        assert tuple(row)[:3] == (limit, len(replay), late)
    empty = deliveries.lateness_limit_loss(spark.createDataFrame([], ATTEMPTS), spark.createDataFrame(log, LOG))
    assert [tuple(r)[1:] for r in empty.collect()] == [(0, 0, None)] * 5


def test_highest_before_crosses_partitions(spark):
    rng = random.Random(4)
    values = [rng.choice([None, rng.randrange(1000)]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "k long, v int").repartition(6)
    got = {r.k: r.top for r in highest_before(df, "v", ["k"], "top").collect()}
    assert got == {k: max((v for v in values[:k] if v is not None), default=None) for k in range(300)}


def test_percentiles_of_one_large_group(spark):
    df = spark.range(10_001).selectExpr("0 as g", "id % 5000 as v").repartition(8)
    row = exact_percentiles(df, "g", "v", {"low": 1, "mid": 50, "top": 100}).first()
    ordered = sorted(i % 5000 for i in range(10_001))
    assert tuple(row) == (0, 10_001, 10_001, *(ordered[math.ceil(10_001 * p / 100) - 1] for p in (1, 50, 100)))


COURSES = "course_id long, course_key long, category string, price decimal(6,2), effective_date date, end_date date, is_current boolean"
D = dt.date
VERSIONS = [
    (1, 1, "Art", Decimal("10.05"), D(2000, 1, 1), D(2024, 3, 31), False), (1, 3, "art ", Decimal("99.99"), D(2024, 4, 1), None, True),
    (2, 2, None, Decimal("0.10"), D(2000, 1, 1), None, True),
]
ENROLLED = [
    (1, 1, 1, T(2024, 3, 31, 23, 59, 59)), (2, 1, 1, T(2024, 4, 1)), (3, 1, 1, T(2024, 3, 1)), (4, 2, 2, T(2024, 3, 1)),
    (5, 2, None, T(2024, 3, 1)), (6, 2, 9, T(2024, 3, 1)), (7, 2, 1, T(1999, 12, 31)),
]
ENROLLMENT = "enrollment_id long, student_id long, course_id long, enrolled_at timestamp_ntz"


def test_enrollment_fact_replaces_itself_alone(spark, tmp_path):
    root, versions = str(tmp_path / "warehouse"), spark.createDataFrame(VERSIONS, COURSES)
    publish(spark, root, {"dim_course": versions}, lambda staged: [])
    loaded = enrollments.load_fact_enrollment(spark.createDataFrame(ENROLLED, ENROLLMENT), versions, root)
    expected = [(1, 1, 1, 20240331, Decimal("10.05")), (2, 1, 3, 20240401, Decimal("99.99")),
                (3, 1, 1, 20240301, Decimal("10.05")), (4, 2, 2, 20240301, Decimal("0.10"))]
    assert sorted(map(tuple, loaded.collect())) == expected
    again = enrollments.load_fact_enrollment(spark.createDataFrame(ENROLLED[:2], ENROLLMENT), versions, root)
    assert sorted(map(tuple, again.collect())) == expected[:2]
    assert sorted(map(tuple, loaded.collect())) == expected, "readers of the old fact keep it whole"
    assert read_published(spark, root, ("dim_course",))["dim_course"].count() == 3
    # Overlapping versions would give an enrollment two rows: the load is refused, the fact stays.
    before, overlapping = latest_run(spark, root), versions.union(versions)
    with pytest.raises(Exception, match="fact_enrollment.pk"):
        enrollments.load_fact_enrollment(spark.createDataFrame(ENROLLED, ENROLLMENT), overlapping, root)
    assert latest_run(spark, root) == before


def test_revenue_at_both_prices(spark):
    versions = spark.createDataFrame(VERSIONS, COURSES)
    fact = enrollments.fact_enrollment(spark.createDataFrame(ENROLLED, ENROLLMENT), versions)
    rows = [tuple(r) for r in enrollments.enrollment_revenue(fact, versions).collect()]
    assert rows == [(None, 2024, 1, 1, Decimal("0.10"), Decimal("0.10")), ("Art", 2024, 1, 2, Decimal("20.10"), Decimal("199.98")),
                    ("art ", 2024, 2, 1, Decimal("99.99"), Decimal("99.99"))]


def test_milestones_need_every_quiz(spark):
    quiz = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None)], "quiz_id long, module_id long")
    module = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "module_id long, course_id long")
    attempts = [  # student 1 finishes course 1 by first attempts at both quizzes, one before enrolling
        (1, 1, 10, T(2024, 1, 1), 0), (2, 1, 11, T(2024, 5, 1), 0), (3, 1, 11, T(2024, 6, 1), 90), (3, 1, 11, T(2024, 6, 1), 90),
        (4, 2, 10, None, 90), (5, 2, 11, T(1970, 1, 1), 90), (6, 2, 11, T(2024, 2, 1), 90), (7, 3, 12, T(2024, 2, 1), 90)]
    enrolled = [(1, 1, 1, T(2024, 3, 2)), (2, 1, 1, T(2024, 3, 1)), (3, 2, 1, T(2024, 3, 1)), (4, 1, 2, T(2024, 3, 1)),
                (5, 1, 3, T(2024, 3, 1)), (6, 1, None, T(2024, 3, 1))]
    got = enrollments.enrollment_milestones(
        spark.createDataFrame(enrolled, ENROLLMENT), spark.createDataFrame(attempts, ATTEMPTS), quiz, module)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, T(2024, 3, 1), T(2024, 1, 1), 2, 2, T(2024, 5, 1)), (1, 2, T(2024, 3, 1), None, 1, 0, None),
        (2, 1, T(2024, 3, 1), T(2024, 2, 1), 2, 1, None)]
