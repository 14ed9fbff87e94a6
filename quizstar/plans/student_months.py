"""A monthly snapshot fact: what every student had done by the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizstar.functions.dates import cohort_label
from quizstar.operators.scd2 import DEFAULT_INITIAL_DATE
from quizstar.plans.catalog import unique_attempts
from quizstar.plans.loads import PASS_MARK
from quizstar.session import materialize, shuffles_for
from quizstar.sources.warehouse_store import publish, read_published

FACT_STUDENT_MONTH = "fact_student_month"
_COUNTS = ("enrollments", "new_courses", "attempts", "passed")


def _month(date: str) -> Column:
    """First day of the month; NULL for no date or one before the warehouse's initial date."""
    day = F.to_date(date)
    return F.when(day >= F.lit(DEFAULT_INITIAL_DATE), F.trunc(day, "month")).alias("month")


def monthly_activity(student: DataFrame, enrollment: DataFrame, quiz_attempt: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Counts per student and month with a signup, an enrollment or an attempt.

    A course is new in the month of the student's first enrollment in it.
    """
    def counts(**present: Column) -> list[Column]:
        return [present.get(name, F.lit(0)).cast("long").alias(name) for name in _COUNTS]

    attempts = unique_attempts(quiz_attempt.select("attempt_id", "student_id", "attempt_date", "score")).select(
        "student_id", _month("attempt_date"), *counts(attempts=F.lit(1), passed=F.coalesce(F.col("score") >= pass_mark, F.lit(False))))
    enrolled = enrollment.select("student_id", "course_id", _month("enrolled_at")).where("month is not null")
    first = enrolled.where("course_id is not null").groupBy("student_id", "course_id").agg(F.min("month").alias("month"))
    rows = (
        student.select("student_id", _month("signup_date"), *counts())
        .union(attempts)
        .union(enrolled.select("student_id", "month", *counts(enrollments=F.lit(1))))
        .union(first.select("student_id", "month", *counts(new_courses=F.lit(1)))))
    per_month = rows.where("month is not null").groupBy("student_id", "month").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return per_month.join(student.select("student_id").distinct(), "student_id", "left_semi")


def fact_student_month(activity: DataFrame) -> DataFrame:
    """One row per student and month, from the student's first month to the last month of anyone.

    Running totals need a student's months only, which the calendar bounds. ``months_inactive``
    counts from the last month with an attempt and is NULL before the first.
    """
    last = activity.agg(F.max("month")).first()[0]
    spans = activity.groupBy("student_id").agg(F.min("month").alias("first"))
    months = spans.select("student_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("student_id").orderBy("month")
    filled = months.join(activity, ["student_id", "month"], "left").fillna(0, list(_COUNTS))
    active = F.max(F.when(F.col("attempts") > 0, F.col("month"))).over(so_far)
    return filled.select(
        F.col("student_id").alias("student_key"), cohort_label("month").alias("month"), "enrollments", "attempts", "passed",
        F.sum("new_courses").over(so_far).alias("courses_to_date"), F.sum("attempts").over(so_far).alias("attempts_to_date"),
        F.months_between("month", active).cast("int").alias("months_inactive"))


def load_fact_student_month(student: DataFrame, enrollment: DataFrame, quiz_attempt: DataFrame, root: str) -> DataFrame:
    """Replace the snapshot fact of the warehouse published under ``root`` and return it."""
    spark = student.sparkSession
    with shuffles_for(quiz_attempt):
        activity = materialize(monthly_activity(student, enrollment, quiz_attempt), "student-activity")
        publish(spark, root, {FACT_STUDENT_MONTH: fact_student_month(activity)}, lambda staged: [])
    return read_published(spark, root, (FACT_STUDENT_MONTH,))[FACT_STUDENT_MONTH]
