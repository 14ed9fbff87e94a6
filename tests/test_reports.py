"""Reports and source listings on small tables with rows written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quizstar.plans import catalog, checks, dashboard, reports
from quizstar.plans.warehouse import Warehouse
from quizstar.sources.warehouse_store import LoadRejected, latest_run
from quizstar.sources.tables import source_tables

import pytest

FACT = ("student_key long, course_key long, instructor_key long, date_key int, score int, time_spent_seconds int, "
        "attempt_number int, pass_flag int")


def _warehouse(spark, facts):
    return Warehouse(
        dim_student=spark.createDataFrame([(1, "Kim"), (2, "Kim"), (3, "kim ")], "student_key long, name string"),
        dim_instructor=spark.createDataFrame(
            [(1, "Ada"), (2, "Ada"), (3, "Bo"), (4, "Cy"), (5, "Di")], "instructor_key long, name string"),
        dim_quiz=None,
        dim_date=spark.createDataFrame([(20240101, 1), (20240401, 2)], "date_key int, quarter int"),
        dim_course=spark.createDataFrame(
            [(1, "SQL", "Data"), (2, "SQL", None), (3, "CSS", "Web")], "course_key long, title string, category string"),
        fact_quiz_attempt=spark.createDataFrame(facts, FACT))


# student, course, instructor, day, score, seconds, attempt number, passed
FACTS = [
    (1, 1, 1, 20240101, 80, 299, 1, 1), (1, 1, 2, 20240101, 61, 300, 2, 1), (2, 2, 3, 20240401, 70, 599, 1, 1),
    (2, 2, 3, 20240401, 71, 600, 1, 1), (3, 3, 4, 20240401, 20, 0, 1, 0), (3, 3, 4, 20240401, 20, 90000, 3, 0),
    (3, 1, None, 20240401, 99, None, 1, 1), (1, 3, 9, 20240401, 5, 10, 1, 0), (1, 3, 5, 20240101, 20, 10, 1, 0),
]


def test_instructors_with_equal_means_share_a_rank(spark):
    # Ada (two people) and Bo both have a mean of 70.5; a missing or unknown instructor has no name.
    rows = [tuple(r) for r in reports.instructor_ranking(_warehouse(spark, FACTS)).collect()]
    assert rows == [("Ada", 2, 70.5, 1), ("Bo", 2, 70.5, 1), ("Cy", 2, 20.0, 3), ("Di", 1, 20.0, 3)]


def test_bands_part_at_five_and_ten_minutes_and_the_overall_mean_is_unweighted(spark):
    rows = [tuple(r) for r in reports.time_bucket_scores(_warehouse(spark, FACTS)).collect()]
    # Bands: (80 + 20 + 5 + 20) / 4 = 31.25, (61 + 70) / 2 = 65.5, (71 + 20 + 99) / 3 = 63.33.
    assert rows == [("1. Under 5 min", 4, 31.3, 53.4), ("2. 5-10 min", 2, 65.5, 53.4), ("3. Over 10 min", 3, 63.3, 53.4)]


def test_top_pairs_merge_namesakes_and_equal_titles(spark):
    rows = [tuple(r) for r in reports.top_student_courses(_warehouse(spark, FACTS)).collect()]
    # Two students named Kim and two courses titled SQL are one pair: (80 + 61 + 70 + 71) / 4.
    assert rows == [("kim ", "SQL", 1, 99.0), ("Kim", "SQL", 4, 70.5), ("kim ", "CSS", 2, 20.0), ("Kim", "CSS", 2, 12.5)]
    assert reports.top_student_courses(_warehouse(spark, FACTS), k=1).count() == 1


def _courses(spark):
    rows = [(3, "B", 1, 1, Decimal("5.00")), (1, "A", 1, 2, Decimal("0.10")), (2, "A", 2, 1, Decimal("7.00")),
            (4, "No category", None, 1, Decimal(1)), (5, "Lost category", 9, 1, Decimal(1)), (6, "Draft", 1, None, Decimal(1)),
            (7, "Lost instructor", 1, 9, Decimal(1))]
    return spark.createDataFrame(rows, "course_id long, title string, category_id long, instructor_id long, price decimal(6,2)")


def test_catalog_drops_courses_with_missing_or_unknown_references(spark):
    category = spark.createDataFrame([(1, "Art"), (2, None)], "category_id long, category_name string")
    instructor = spark.createDataFrame([(1, "Ada"), (2, "Ada")], "instructor_id long, name string")
    rows = [tuple(r) for r in catalog.course_catalog(_courses(spark), category, instructor).collect()]
    assert rows == [(1, "A", "Art", "Ada", Decimal("0.10")), (2, "A", None, "Ada", Decimal("7.00")),
                    (3, "B", "Art", "Ada", Decimal("5.00"))]


def test_enrollments_count_per_course_not_per_title(spark):
    day = dt.datetime(2024, 1, 1)
    enrolled = [(1, 1, 1, day), (2, 1, 1, day), (3, 2, 1, day), (4, 2, 2, day), (5, 2, None, day), (6, 2, 99, day)]
    enrollment = spark.createDataFrame(
        enrolled, "enrollment_id long, student_id long, course_id long, enrolled_at timestamp_ntz")
    rows = [tuple(r) for r in catalog.enrollment_counts(_courses(spark), enrollment).collect()]
    assert rows[:3] == [("A", 3), ("A", 1), ("B", 0)] and len(rows) == 7 and {n for _, n in rows[2:]} == {0}


def test_repeated_tags_repeat_and_unknown_ones_give_nothing(spark):
    tags = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (3, 9), (99, 1)], "course_id long, skill_id long")
    skill = spark.createDataFrame([(1, "SQL"), (2, None)], "skill_id long, skill_name string")
    rows = [tuple(r) for r in catalog.course_skills(_courses(spark), tags, skill).collect()]
    assert rows == [("A", None), ("A", "SQL"), ("A", "SQL")]


def test_summary_serves_the_five_reports(spark, tmp_path):
    wh = _warehouse(spark, FACTS)
    summary = dashboard.dashboard_summary(wh, str(tmp_path / "dashboard"))
    assert summary.agg({"attempts": "sum"}).first()[0] == len(FACTS)
    # Attempts by an unknown instructor and by none share the group without a name.
    assert summary.where("instructor_name is null").agg({"score_sum": "sum"}).first()[0] == 104
    assert dashboard.disagreements(wh, summary) == []


def test_damaged_summary_is_rejected(spark, tmp_path, monkeypatch):
    wh, root = _warehouse(spark, FACTS), str(tmp_path / "dashboard")
    dashboard.dashboard_summary(wh, root)
    before, whole = latest_run(spark, root), dashboard.summarise(wh)
    # Made-up damage for the test: the rows of one time band are lost.
    monkeypatch.setattr(dashboard, "summarise", lambda _: whole.where("time_bucket <> '2. 5-10 min'"))
    with pytest.raises(LoadRejected, match="time_bucket_scores"):
        dashboard.dashboard_summary(wh, root)
    assert latest_run(spark, root) == before


def test_patterns_leave_out_whole_names_only(spark):
    names = ["student", "dim_student", "dimension", "factory", "fact", "a_dim_b", "fact_quiz_attempt"]
    tables = spark.createDataFrame([(n,) for n in names], "table_name string")
    assert [r[0] for r in checks.list_source_tables(tables).collect()] == ["a_dim_b", "fact", "student"]
    assert [r[0] for r in checks.list_source_tables(tables, ["%t", "dim_"]).collect()] == [
        "a_dim_b", "dimension", "factory"]
    assert checks.list_source_tables(tables, []).count() == len(names)


def test_profile_leaves_out_tables_by_pattern(spark, sf0001):
    profile = checks.profile_tables(source_tables(spark, sf0001), exclude_like=["course%", "quiz_attemp_"])
    assert {r[0] for r in profile.select("table_name").distinct().collect()} == {
        "category", "skill", "instructor", "student", "quiz", "enrollment"}
