"""One published summary table that serves the dashboard's five visuals without the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.functions.dates import date_of_key, time_band
from quizstar.plans import reports
from quizstar.plans.warehouse import Warehouse
from quizstar.sources.warehouse_store import publish, read_published

SUMMARY = "dashboard_summary"


def summarise(wh: Warehouse) -> DataFrame:
    """Attempts, passes and summed scores per category, quarter, instructor, time band and attempt number.

    NULL is a value of its own in each, so every fact counts in exactly one row.
    """
    per_key = wh.fact_quiz_attempt.groupBy(
        "course_key", "instructor_key", F.quarter(date_of_key("date_key")).alias("quarter"),
        time_band("time_spent_seconds").alias("time_bucket"), "attempt_number",
    ).agg(F.count("*").alias("attempts"), F.sum("pass_flag").alias("passed"), F.sum("score").alias("score_sum"))
    return (
        per_key.join(wh.dim_course.select("course_key", "category"), "course_key")
        .join(wh.dim_instructor.select("instructor_key", F.col("name").alias("instructor_name")), "instructor_key", "left")
        .groupBy("category", "quarter", "instructor_name", "time_bucket", "attempt_number")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("attempts", "passed", "score_sum")]))


def visuals(summary: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's five reports by name, from the summary alone."""
    groups = summary.withColumnRenamed("attempts", "n")
    return {
        "pass_rate_rollup": reports.category_pass_rates(groups),
        "score_cube": reports.category_quarter_means(groups),
        "instructor_ranking": reports.ranked_names(groups.where("instructor_name is not null")),
        "time_bucket_scores": reports.band_means(groups),
        "attempt_funnel": reports.funnel_steps(groups),
    }


def disagreements(wh: Warehouse, summary: DataFrame) -> list[str]:
    """Reports that return other rows from the summary than from the fact.

    Equal rows of both sides cancel out, so each report is made only once.
    """
    wrong = []
    for name, served in visuals(summary).items():
        expected = getattr(reports, name)(wh)
        both = served.withColumn("side", F.lit(1)).union(expected.withColumn("side", F.lit(-1)))
        if not both.groupBy(*served.columns).agg(F.sum("side").alias("surplus")).where("surplus != 0").isEmpty():
            wrong.append(name)
    return wrong


def dashboard_summary(wh: Warehouse, root: str) -> DataFrame:
    """Write the summary, compare it with the five reports, publish it under ``root`` and return it.

    If any report disagrees the load is rejected, and readers keep the summary published before.
    """
    spark = wh.fact_quiz_attempt.sparkSession
    publish(spark, root, {SUMMARY: summarise(wh)}, lambda staged: disagreements(wh, staged[SUMMARY]))
    return read_published(spark, root, (SUMMARY,))[SUMMARY]
