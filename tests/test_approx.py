"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from quizstar.plans import catalog, reports
from quizstar.plans.warehouse import history_warehouse
from quizstar.sources.tables import read_source, source_tables


def test_distinct_students_per_course_error(spark, sf001):
    src = source_tables(spark, sf001)
    est = catalog.approx_distinct_students_per_course(src)
    path = catalog.quiz_courses(src.quiz, src.course_module).join(src.course.select("course_id"), "course_id", "left_semi")
    exact = src.quiz_attempt.join(path, "quiz_id").groupBy("course_id").agg(F.countDistinct("student_id").alias("n"))
    both = est.join(exact, "course_id", "full").collect()
    assert all(r["n"] is not None and r["students_estimate"] is not None for r in both)
    errors = sorted(abs(r["students_estimate"] - r["n"]) / r["n"] for r in both)
    assert errors[-1] <= 0.10
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_score_quantiles_rank_error(spark, sf001):
    wh = history_warehouse(spark, sf001)
    approx = {r["category"]: r for r in reports.approx_score_quantiles(wh).collect()}
    facts = wh.fact_quiz_attempt.join(wh.dim_course.select("course_key", "category"), "course_key")
    hist = facts.groupBy("category", "score").agg(F.count(F.lit(1)).alias("k")).collect()
    per = {}
    for r in hist:
        per.setdefault(r["category"], []).append((r["score"], r["k"]))
    assert set(per) == set(approx)
    for cat, rows in per.items():
        n = sum(k for _, k in rows)
        assert approx[cat]["attempts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            s = approx[cat][col]
            below = sum(k for v, k in rows if v < s)
            at_or_below = sum(k for v, k in rows if v <= s)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_quizzes_threshold(spark, sf001):
    qa = read_source(spark, sf001, "quiz_attempt")
    n = qa.count()
    exact = {r["quiz_id"]: r["c"] for r in qa.groupBy("quiz_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["quiz_id"]: r["attempts_estimate"] for r in catalog.approx_heavy_quizzes(qa).collect()}
    assert {q for q, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[q] >= 0.005 * n and abs(got[q] - exact[q]) <= 0.001 * n for q in got)


def test_profile_counts_rows_and_nulls(spark, odd):
    src = source_tables(spark, odd)
    from quizstar.plans import checks

    rows = {(r["table_name"], r["column_name"]): r for r in checks.profile_tables(src).collect()}
    qa = src.quiz_attempt
    assert rows[("quiz_attempt", "attempt_date")]["null_count"] == qa.where(F.col("attempt_date").isNull()).count()
    assert rows[("quiz_attempt", "attempt_date")]["row_count"] == qa.count()
    assert rows[("quiz_attempt", "attempt_date")]["data_type"] == "timestamp_ntz"
    assert rows[("course", "price")]["data_type"] == "decimal(6,2)" and rows[("course", "price")]["is_nullable"] == "NO"
    assert len(rows) == 40


def test_check_columns_counts_damage(spark, sf0001):
    from quizstar.plans import checks

    wh = history_warehouse(spark, sf0001)
    clean = {(r[0], r[1]): r[2] for r in checks.check_columns(wh).collect()}
    assert len(clean) == 41 and not any(clean.values())
    # Made-up damage for the test: NULL scores and a 101-character student name.
    fact = wh.fact_quiz_attempt.withColumn("score", F.when(F.col("attempt_number") == 2, None).otherwise(F.col("score")))
    student = wh.dim_student.withColumn("name", F.when(F.col("student_key") == 1, F.lit("x" * 101)).otherwise(F.col("name")))
    damaged = wh.__class__(**{**wh.as_dict(), "fact_quiz_attempt": fact, "dim_student": student})
    got = {(r[0], r[1]): r[2] for r in checks.check_columns(damaged).collect()}
    assert got[("fact_quiz_attempt", "not_null:score")] == wh.fact_quiz_attempt.where("attempt_number = 2").count()
    assert got[("dim_student", "max_length:name")] == wh.dim_student.where("student_key = 1").count()
