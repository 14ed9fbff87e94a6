"""Operator semantics on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quizstar.functions.exact import exact_pct, exact_ratio
from quizstar.operators.calendar import date_spine, insert_missing
from quizstar.operators.keys import surrogate_keys
from quizstar.operators.scd1 import DuplicateKeyError, scd1_upsert
from quizstar.operators.temporal import point_in_time_join
from quizstar.plans import checks, loads, reports
from quizstar.plans.loads import course_history_replay
from quizstar.plans.warehouse import Warehouse, history_warehouse
from quizstar.sources.tables import SOURCE_SCHEMAS

D = dt.date


def test_exact_ratio_rounds_halves_away_from_zero(spark):
    rows = [(6125, 100), (-6125, 100), (61249999, 1000000), (1, 3), (2, 3), (5, 0), (None, 4), (-1, 20)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", scale=1)).collect()]
    assert got == [61.3, -61.3, 61.2, 0.3, 0.7, None, None, -0.1]
    pct = df.select(exact_pct("n", "d", scale=2)).collect()
    assert pct[3][0] == 33.33 and pct[4][0] == 66.67


def test_surrogate_keys_match_a_global_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), rnd.choice([None, rnd.randint(0, 5)]), rnd.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, c double").repartition(7)
    keyed, n = surrogate_keys(df, "k", ["a", "b", "c"], start=10)
    assert n == 2000
    got = keyed.orderBy("k").collect()
    assert [r["k"] for r in got] == list(range(10, 2010))
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))
    assert [(r["a"], r["b"], r["c"]) for r in got] == expected


def test_scd1_overwrites_matches_keeps_missing_and_rejects_repeats(spark):
    target = spark.createDataFrame([(1, 1, "Kim", "2024-01"), (2, 2, "Lee", "2024-02")],
                                   "k long, id long, name string, cohort string")
    source = spark.createDataFrame([(1, 1, None, "2024-03"), (3, 3, "Bo", None)],
                                   "k long, id long, name string, cohort string")
    out = scd1_upsert(target, source, ["k"], ["name", "cohort"]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, 1, None, "2024-03"), (2, 2, "Lee", "2024-02"), (3, 3, "Bo", None)]
    twice = source.unionByName(source)
    with pytest.raises(DuplicateKeyError):
        scd1_upsert(target, twice, ["k"], ["name"])


def test_date_spine_covers_every_day_and_only_grows(spark):
    ts = spark.createDataFrame(
        [(dt.datetime(2024, 2, 27, 23, 0),), (None,), (dt.datetime(2024, 3, 2, 1, 0),)], "t timestamp_ntz"
    )
    cal = date_spine(ts, "t").orderBy("date_key").collect()
    assert [r["date_key"] for r in cal] == [20240227, 20240228, 20240229, 20240301, 20240302]
    assert cal[2]["quarter"] == 1 and cal[3]["month"] == 3
    empty = spark.createDataFrame([(None,)], "t timestamp_ntz")
    assert date_spine(empty, "t").count() == 0
    later = date_spine(spark.createDataFrame([(dt.datetime(2024, 3, 4),)], "t timestamp_ntz"), "t")
    grown = insert_missing(date_spine(ts, "t"), later, ["date_key"])
    assert grown.count() == 6


# A three-load course history: load 1, then two loads on the same day.
CATEGORY = [(1, "Data"), (2, "Web"), (3, None)]
COURSE_V1 = [(10, "SQL", 1, 1, Decimal("50.00")), (20, "CSS", 2, 2, Decimal("30.00")),
             (30, "Misc", 3, 3, Decimal("10.00")), (40, "SQL", 1, 4, Decimal("20.00")),
             (50, "Lost", None, 4, Decimal("5.00"))]


def _course(spark, rows):
    return spark.createDataFrame(
        rows, "course_id long, title string, category_id long, instructor_id long, price decimal(6,2)"
    )


def three_loads(spark):
    category = spark.createDataFrame(CATEGORY, "category_id long, category_name string")
    v2 = [(10, "SQL", 2, 1, Decimal("60.00")) if r[0] == 10 else (30, "Misc", 1, 3, Decimal("10.00"))
          if r[0] == 30 else r for r in COURSE_V1]
    v3 = [(10, "SQL", 2, 1, Decimal("65.00")) if r[0] == 10 else r for r in v2]
    dim, nk = loads.load_dim_course(_course(spark, COURSE_V1), category, None, run_date=D(2024, 3, 1))
    dim, nk = loads.load_dim_course(_course(spark, v2), category, dim, run_date=D(2024, 4, 1), next_key=nk)
    dim, nk = loads.load_dim_course(_course(spark, v3), category, dim, run_date=D(2024, 4, 1), next_key=nk)
    return dim, category, v3


def test_type2_history_over_three_loads(spark):
    dim, _, _ = three_loads(spark)
    got = [tuple(r) for r in dim.orderBy("course_key").collect()]
    assert got == [
        (1, 10, "SQL", "Data", Decimal("50.00"), D(2000, 1, 1), D(2024, 3, 31), False),
        (2, 20, "CSS", "Web", Decimal("30.00"), D(2000, 1, 1), None, True),
        (3, 30, "Misc", None, Decimal("10.00"), D(2000, 1, 1), None, True),
        (4, 40, "SQL", "Data", Decimal("20.00"), D(2000, 1, 1), None, True),
        (5, 10, "SQL", "Web", Decimal("60.00"), D(2024, 4, 1), D(2024, 3, 31), False),
        (6, 10, "SQL", "Web", Decimal("65.00"), D(2024, 4, 1), None, True),
    ]
    audit = {r[0]: r[1] for r in checks.audit_scd2(dim).collect()}
    assert audit == {"current_not_one": 0, "empty_interval": 1, "overlap": 0, "gap": 0}


def test_unchanged_rerun_adds_nothing(spark):
    dim, category, v3 = three_loads(spark)
    again, _ = loads.load_dim_course(_course(spark, v3), category, dim, run_date=D(2024, 5, 1), next_key=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_point_in_time_fact_and_pass_mark(spark):
    dim, _, v3 = three_loads(spark)
    quiz = spark.createDataFrame([(1000, 100, "A", 100), (2000, 200, "B", 100), (3000, 300, "C", 50),
                                  (4000, 400, "D", 100), (5000, 500, "E", 100)],
                                 "quiz_id long, module_id long, title string, max_score int")
    module = spark.createDataFrame([(100, 10, 1), (200, 20, 1), (300, 30, 2), (400, 40, 1), (500, 50, 1)],
                                   "module_id long, course_id long, sequence int")
    ts = dt.datetime
    attempts = spark.createDataFrame([
        (1, 1, 1000, ts(2024, 3, 30, 10), 59, 299, 1), (2, 1, 1000, ts(2024, 3, 31, 23, 59, 59), 60, 300, 2),
        (3, 1, 1000, ts(2024, 4, 1), 81, 599, 3), (4, 2, 2000, ts(2024, 3, 30, 12), 50, 600, 1),
        (5, 2, 2000, ts(2024, 4, 2, 12), 75, 120, 2), (6, 3, 3000, ts(2024, 4, 2, 9), 50, 900, 1),
        (7, 3, 4000, ts(2024, 3, 31, 9), 40, 450, 1), (8, 3, 5000, ts(2024, 4, 2, 10), 90, 100, 1),
        (9, 2, 1000, ts(1999, 12, 31, 23, 59, 59), 70, 100, 1), (10, 2, 1000, None, 70, 100, 1),
    ], "attempt_id long, student_id long, quiz_id long, attempt_date timestamp_ntz, score int, "
       "time_spent_seconds int, attempt_number int")
    fact = loads.load_fact_quiz_attempt(attempts, quiz, module, _course(spark, v3), dim)
    got = [(r["student_key"], r["quiz_key"], r["course_key"], r["pass_flag"]) for r in fact.orderBy("attempt_key").collect()]
    assert sorted(got) == sorted([(1, 1000, 1, 0), (1, 1000, 1, 1), (1, 1000, 6, 1), (2, 2000, 2, 0),
                                  (2, 2000, 2, 1), (3, 3000, 3, 0), (3, 4000, 4, 0)])
    keys = [r["attempt_key"] for r in fact.orderBy("attempt_key").collect()]
    assert keys == list(range(1, 8))
    dates = [r["date_key"] for r in fact.orderBy("attempt_key").collect()]
    assert dates == sorted(dates)


def test_overlap_sweep_matches_pairwise_count(spark):
    rnd = random.Random(9)
    rows = []
    key = 1
    for course in range(30):
        for _ in range(rnd.randint(1, 6)):
            start = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
            end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randint(-3, 30))
            rows.append((key, course, "t", None, Decimal("1.00"), start, end, end is None))
            key += 1
    dim = spark.createDataFrame(rows, "course_key long, course_id long, title string, category string, "
                                      "price decimal(6,2), effective_date date, end_date date, is_current boolean")
    far = D(9999, 12, 31)
    live = [r for r in rows if r[6] is None or r[6] >= r[5]]
    brute = sum(1 for a, b in itertools.combinations(live, 2)
                if a[1] == b[1] and a[5] <= (b[6] or far) and b[5] <= (a[6] or far))
    got = {r[0]: r[1] for r in checks.audit_scd2(dim).collect()}
    assert got["overlap"] == brute
    assert got["empty_interval"] == sum(1 for r in rows if r[6] is not None and r[6] < r[5])


def test_window_free_of_single_partition_in_fact_keys(spark):
    df = spark.range(1000).select((F.col("id") % 13).alias("a"), F.col("id").alias("b"))
    keyed, _ = surrogate_keys(df, "k", ["a", "b"])
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    ref = df.select(F.row_number().over(Window.orderBy("a", "b")).alias("k"), "a", "b")
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, ref.collect()))


def test_replay_source_collapses_copies_and_rejects_conflicts(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from quizstar.operators.scd2 import one_row_per_key

    copies = spark.createDataFrame([(1, "A", None), (1, "A", None), (2, "B", "x")], "id long, t string, c string")
    assert sorted(map(tuple, one_row_per_key(copies, ["id"]).collect())) == [(1, "A", None), (2, "B", "x")]
    conflict = spark.createDataFrame([(1, "A", None), (1, "A", "y")], "id long, t string, c string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        one_row_per_key(conflict, ["id"]).collect()


def test_competition_rank_matches_sql_rank(spark):
    from quizstar.operators.keys import competition_rank

    rnd = random.Random(21)
    rows = [(i, rnd.choice([1.5, 2.0, 2.0, 3.25, 7.0, 7.0, 7.0]) + rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    got = {r["id"]: r["r"] for r in competition_rank(df, "v", "r").collect()}
    values = [v for _, v in rows]
    assert got == {i: 1 + sum(1 for x in values if x > v) for i, v in rows}


def test_history_replay_counts_copies_once_and_fails_on_conflicts(spark):
    snapshot = "snapshot_date date, course_id bigint, title string, category_id bigint, instructor_id bigint, price decimal(6,2)"
    first, second = dt.date(2021, 1, 1), dt.date(2021, 4, 1)
    rows = [(first, 1, "a", 1, 1, Decimal(5)), (first, 1, "a", 1, 1, Decimal(5)), (second, 1, "a", 1, 1, Decimal(6)),
            (second, 1, "a", 1, 1, Decimal(6)), (second, 2, "b", 1, 1, Decimal(7))]
    category = spark.createDataFrame([(1, "x")], "category_id bigint, category_name string")
    history = course_history_replay(spark.createDataFrame(rows, snapshot), category)
    got = history.orderBy("course_key").select("course_key", "course_id", "price", "is_current").collect()
    assert [tuple(r) for r in got] == [(1, 1, Decimal(5), False), (2, 1, Decimal(6), True), (3, 2, Decimal(7), True)]
    rows.append((second, 2, "other title", 1, 1, Decimal(7)))
    with pytest.raises(Exception, match="differing rows"):
        course_history_replay(spark.createDataFrame(rows, snapshot), category)


def test_history_reports_follow_changed_sources(spark, sf0001, tmp_path):
    for table in SOURCE_SCHEMAS:
        pq.write_table(pq.read_table(f"{sf0001}/{table}.parquet"), tmp_path / f"{table}.parquet")
    before = history_warehouse(spark, str(tmp_path)).fact_quiz_attempt.count()
    attempts = pq.read_table(tmp_path / "quiz_attempt.parquet")
    pq.write_table(attempts.slice(0, 100), tmp_path / "quiz_attempt.parquet")
    assert history_warehouse(spark, str(tmp_path)).fact_quiz_attempt.count() <= 100 < before


def test_point_in_time_join_includes_both_ends_of_a_version(spark):
    facts = spark.createDataFrame(
        [(1, D(2024, 1, 31)), (1, D(2024, 2, 1)), (1, D(2024, 2, 29)), (1, D(2024, 3, 1)), (1, None), (2, D(2024, 2, 1))],
        "k long, day date")
    versions = spark.createDataFrame([(1, D(2024, 2, 1), D(2024, 2, 29), "a"), (1, D(2024, 3, 1), None, "b")],
                                     "k long, effective_date date, end_date date, v string")
    out = point_in_time_join(facts, versions, ["k"], at="day")
    assert sorted((r.day, r.v) for r in out.collect()) == [
        (D(2024, 2, 1), "a"), (D(2024, 2, 29), "a"), (D(2024, 3, 1), "b")]


def _small_warehouse(spark, facts):
    """A warehouse of two courses, one without a category, and the given (course, day, score, passed) rows."""
    return Warehouse(
        dim_student=None, dim_instructor=None, dim_quiz=None,
        dim_date=spark.createDataFrame([(20240101, 1), (20240401, 2)], "date_key int, quarter int"),
        dim_course=spark.createDataFrame([(1, "Art"), (2, None)], "course_key long, category string"),
        fact_quiz_attempt=spark.createDataFrame(facts, "course_key long, date_key int, score int, pass_flag int"))


def test_totals_of_no_facts_are_one_row(spark):
    wh = _small_warehouse(spark, [])
    assert [tuple(r) for r in reports.pass_rate_rollup(wh).collect()] == [("ALL CATEGORIES", 0, None, None)]
    assert [tuple(r) for r in reports.score_cube(wh).collect()] == [("ALL CATEGORIES", "ALL QUARTERS", 0, None)]


def test_totals_and_missing_categories_share_a_label(spark):
    wh = _small_warehouse(spark, [(1, 20240101, 60, 1), (1, 20240401, 61, 1), (1, 20240401, 20, 0), (2, 20240101, 40, 0)])
    assert sorted(tuple(r) for r in reports.pass_rate_rollup(wh).collect()) == [
        ("ALL CATEGORIES", 1, 0, 0.0), ("ALL CATEGORIES", 4, 2, 50.0), ("Art", 3, 2, 66.7)]
    assert sorted(tuple(r) for r in reports.score_cube(wh).collect()) == [
        ("ALL CATEGORIES", "1", 1, 40.0), ("ALL CATEGORIES", "1", 2, 50.0), ("ALL CATEGORIES", "2", 2, 40.5),
        ("ALL CATEGORIES", "ALL QUARTERS", 1, 40.0), ("ALL CATEGORIES", "ALL QUARTERS", 4, 45.3),
        ("Art", "1", 1, 60.0), ("Art", "2", 2, 40.5), ("Art", "ALL QUARTERS", 3, 47.0)]


def test_totals_read_the_fact_once(spark, sf0001):
    wh = history_warehouse(spark, sf0001)
    for report in (reports.pass_rate_rollup, reports.score_cube):
        plan = report(wh)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [attempt_key") == 1
