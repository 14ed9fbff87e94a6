"""Enrollments against the course history: their fact, its revenue, and progress after enrolling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizstar.functions.dates import date_key, date_of_key
from quizstar.operators.scd2 import DEFAULT_INITIAL_DATE
from quizstar.operators.temporal import point_in_time_join
from quizstar.plans.catalog import quiz_courses
from quizstar.sources.warehouse_store import publish, read_published

FACT_ENROLLMENT = "fact_enrollment"


def fact_enrollment(enrollment: DataFrame, dim_course: DataFrame) -> DataFrame:
    """One row per enrollment with the course version, and its list price, of the enrollment date.

    Enrollments without such a version drop out, among them those without a known course;
    a student's repeated enrollments in one course stay apart.
    """
    days = enrollment.select("enrollment_id", "student_id", "course_id", F.to_date("enrolled_at").alias("day"))
    versions = dim_course.select("course_id", "course_key", "price", "effective_date", "end_date")
    return point_in_time_join(days, versions, ["course_id"], at="day").select(
        "enrollment_id", F.col("student_id").alias("student_key"), "course_key", date_key("day").alias("date_key"), "price")


def repeated_enrollments(staged: dict[str, DataFrame]) -> list[str]:
    """Name of the key check if an enrollment has several rows, as overlapping versions would cause."""
    repeated = staged[FACT_ENROLLMENT].groupBy("enrollment_id").count().where("count > 1").limit(1).count()
    return [f"{FACT_ENROLLMENT}.pk"] if repeated else []


def load_fact_enrollment(enrollment: DataFrame, dim_course: DataFrame, root: str) -> DataFrame:
    """Replace the enrollment fact of the warehouse published under ``root`` and return it.

    Readers see the whole old fact until the new one is written, checked and logged; the
    warehouse's other tables stay as they are.
    """
    spark = enrollment.sparkSession
    publish(spark, root, {FACT_ENROLLMENT: fact_enrollment(enrollment, dim_course)}, repeated_enrollments)
    return published_enrollments(spark, root)


def published_enrollments(spark: SparkSession, root: str) -> DataFrame | None:
    """The enrollment fact as last published, or None."""
    tables = read_published(spark, root, (FACT_ENROLLMENT,))
    return tables and tables[FACT_ENROLLMENT]


def enrollment_revenue(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """List-price revenue per historical category and quarter, and the same enrollments at today's prices.

    The fact is first summed per course version and quarter, so both prices join a table
    that grows with the versions and not with the enrollments.
    """
    day = date_of_key("date_key")
    per_version = fact.groupBy("course_key", F.year(day).alias("year"), F.quarter(day).alias("quarter")).agg(
        F.count("*").alias("n"), F.sum("price").alias("revenue"))
    today = dim_course.where("is_current").select("course_id", F.col("price").alias("current_price"))
    priced = per_version.join(dim_course.select("course_key", "course_id", "category"), "course_key").join(today, "course_id", "left")
    at_current = F.col("current_price") * F.col("n").cast("decimal(20,0)")
    return priced.groupBy("category", "year", "quarter").agg(
        F.sum("n").alias("enrollments"), F.sum("revenue").cast("decimal(16,2)").alias("revenue"),
        F.sum(at_current).cast("decimal(16,2)").alias("revenue_at_current_price"),
    ).orderBy("category", "year", "quarter")


def enrollment_milestones(
    enrollment: DataFrame, quiz_attempt: DataFrame, quiz: DataFrame, course_module: DataFrame
) -> DataFrame:
    """Per student and course enrolled in: first enrollment, first attempt, and when no quiz was left.

    A course is completed at the latest of the first attempts at its quizzes, once there is
    one for each. Attempts before the enrollment count; undated ones and those from before
    the warehouse's initial date don't. Courses without a quiz are left out.
    """
    quizzes = quiz_courses(quiz, course_module).distinct()
    first = quiz_attempt.where(F.col("attempt_date") >= F.lit(DEFAULT_INITIAL_DATE).cast("timestamp_ntz")).groupBy(
        "student_id", "quiz_id").agg(F.min("attempt_date").alias("at"))
    reached = first.join(quizzes, "quiz_id").groupBy("student_id", "course_id").agg(
        F.min("at").alias("first_attempt_at"), F.count("*").alias("attempted"), F.max("at").alias("last_first"))
    enrolled = enrollment.groupBy("student_id", "course_id").agg(F.min("enrolled_at").alias("enrolled_at"))
    return (
        enrolled.join(quizzes.groupBy("course_id").agg(F.count("*").alias("quizzes")), "course_id")
        .join(reached, ["student_id", "course_id"], "left")
        .select("student_id", "course_id", "enrolled_at", "first_attempt_at", "quizzes",
                F.coalesce("attempted", F.lit(0)).cast("long").alias("quizzes_attempted"),
                F.when(F.col("attempted") == F.col("quizzes"), F.col("last_first")).alias("completed_at")))
