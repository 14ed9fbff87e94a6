"""Warehouse load jobs: Type 1 dimensions, calendar, Type 2 course history, fact.

Each loader takes source DataFrames (and optionally the previous state of its table)
and returns the new table as a DataFrame with the warehouse columns. Only the jobs
that must fix keys or publish write anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizstar.functions.dates import cohort_label, date_key
from quizstar.operators.calendar import date_spine, insert_missing
from quizstar.operators.keys import surrogate_keys
from quizstar.operators.scd1 import assert_unique, scd1_upsert
from quizstar.operators.scd2 import DEFAULT_INITIAL_DATE, one_row_per_key, scd2_merge, versions_to_open
from quizstar.operators.temporal import point_in_time_join
from quizstar.session import fresh_location, materialize, shuffles_for

PASS_MARK = 60

# Order of attempt_key: the leading columns, then the remaining fact columns in table order.
FACT_KEY_ORDER = (
    "date_key", "student_key", "quiz_key", "attempt_number",
    "course_key", "instructor_key", "score", "max_score", "time_spent_seconds", "pass_flag",
)
FACT_COLUMNS = (
    "attempt_key", "student_key", "course_key", "instructor_key", "quiz_key", "date_key",
    "score", "max_score", "time_spent_seconds", "attempt_number", "pass_flag",
)
DIM_COURSE_COLUMNS = (
    "course_key", "course_id", "title", "category", "price",
    "effective_date", "end_date", "is_current",
)
COURSE_TRACKED = ("price", "title", "category")


def load_dim_student(student: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Type 1 student dimension keyed by the source id, with a ``yyyy-MM`` signup cohort."""
    src = student.select(
        F.col("student_id").alias("student_key"),
        "student_id",
        "name",
        cohort_label("signup_date").alias("signup_cohort"),
    )
    return scd1_upsert(prev, src, ["student_key"], ["name", "signup_cohort"])


def load_dim_instructor(instructor: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Type 1 instructor dimension keyed by the source id."""
    src = instructor.select(
        F.col("instructor_id").alias("instructor_key"), "instructor_id", "name"
    )
    return scd1_upsert(prev, src, ["instructor_key"], ["name"])


def load_dim_quiz(quiz: DataFrame, course_module: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Type 1 quiz dimension for quizzes attached to an existing module.

    ``module_number`` is the module's position; quizzes without a (known) module are
    left out, whether or not the module's course still exists.
    """
    src = quiz.join(course_module.select("module_id", "sequence"), "module_id", "inner").select(
        F.col("quiz_id").alias("quiz_key"),
        "quiz_id",
        F.col("title").alias("quiz_title"),
        F.col("sequence").alias("module_number"),
        "max_score",
    )
    return scd1_upsert(prev, src, ["quiz_key"], ["quiz_title", "module_number", "max_score"])


def load_dim_date(quiz_attempt: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """Calendar covering every day between the earliest and latest attempt date.

    The calendar only grows: days already present are kept as they are.
    """
    return insert_missing(prev, date_spine(quiz_attempt, "attempt_date"), ["date_key"])


def course_source(course: DataFrame, category: DataFrame) -> DataFrame:
    """Course rows with their category name; a NULL or unknown category_id drops out."""
    return course.join(
        category.select("category_id", F.col("category_name").alias("category")),
        "category_id",
        "inner",
    ).select("course_id", "title", "category", "price")


def load_dim_course(
    course: DataFrame,
    category: DataFrame,
    prev: DataFrame | None = None,
    run_date: dt.date | None = None,
    initial_date: dt.date = DEFAULT_INITIAL_DATE,
    next_key: int | None = None,
    collapse_copies: bool = False,
) -> tuple[DataFrame, int]:
    """One Type 2 load of the course dimension, versioned on price, title and category.

    Returns the dimension, written to shared storage so its keys are fixed, and the next
    free course_key.
    """
    run_date = run_date or dt.date.today()
    merged, nxt = scd2_merge(
        prev, course_source(course, category), ["course_id"], COURSE_TRACKED,
        run_date=run_date, initial_date=initial_date, key_col="course_key", next_key=next_key,
        collapse_copies=collapse_copies,
    )
    # The written table fixes the keys and starts the next run from a fresh plan.
    return materialize(merged.select(*DIM_COURSE_COLUMNS), "dim_course_runs"), nxt


def snapshot_dates(course_snapshot: DataFrame) -> list[dt.date]:
    """Distinct extract dates, ascending."""
    rows = course_snapshot.select("snapshot_date").where("snapshot_date is not null").distinct().collect()
    return sorted(r[0] for r in rows)


def course_history_replay(
    course_snapshot: DataFrame,
    category: DataFrame,
    initial_date: dt.date = DEFAULT_INITIAL_DATE,
) -> DataFrame:
    """Rebuild the full course history by replaying the Type 2 load per extract.

    Starting from an empty dimension, each distinct ``snapshot_date`` (ascending) is one
    merge; repeated identical rows count once. A run writes only the versions that it opens:
    a course's next version closes the one before. Runs are never rewritten and keys follow
    (run, course_id), so a key stays as its run fixed it.
    """
    spark = course_snapshot.sparkSession
    runs = fresh_location(spark, "course-versions")
    schema = "run_date date, course_id bigint, title string, category string, price decimal(6,2)"
    written: list[str] = []
    for d in snapshot_dates(course_snapshot):
        extract = course_snapshot.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        source = one_row_per_key(course_source(extract, category), ["course_id"])
        current = None
        if written:
            latest = F.max_by(F.struct(*COURSE_TRACKED), "run_date").alias("latest")
            current = spark.read.schema(schema).parquet(*written).groupBy("course_id").agg(latest).select("course_id", "latest.*")
        opened = versions_to_open(current, source, ["course_id"], COURSE_TRACKED)
        written.append(f"{runs}/{d}")
        opened.select(F.lit(d).alias("run_date"), "course_id", "title", "category", "price").write.parquet(written[-1])
    if not written:
        return spark.createDataFrame([], _dim_course_schema())
    keyed, _ = surrogate_keys(spark.read.schema(schema).parquet(*written), "course_key", ["run_date", "course_id"])
    course = Window.partitionBy("course_id").orderBy("run_date")
    following = F.lead("run_date").over(course)
    first = F.row_number().over(course) == 1
    return materialize(keyed.select(
        "course_key", "course_id", "title", "category", "price",
        F.when(first, F.lit(initial_date)).otherwise(F.col("run_date")).alias("effective_date"),
        F.date_sub(following, 1).alias("end_date"), following.isNull().alias("is_current"),
    ), "dim_course_runs")


def _dim_course_schema():
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("course_key", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(6, 2)),
        T.StructField("effective_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ])


def quiz_course_path(quiz: DataFrame, course_module: DataFrame, course: DataFrame) -> DataFrame:
    """quiz -> module -> course, all inner: (quiz_id, course_id, instructor_id, max_score)."""
    return (
        quiz.select("quiz_id", "module_id", "max_score")
        .join(course_module.select("module_id", "course_id"), "module_id", "inner")
        .join(course.select("course_id", "instructor_id"), "course_id", "inner")
        .select("quiz_id", "course_id", "instructor_id", "max_score")
    )


def resolve_attempts(
    quiz_attempt: DataFrame,
    quiz: DataFrame,
    course_module: DataFrame,
    course: DataFrame,
    dim_course: DataFrame,
    pass_mark: int = PASS_MARK,
) -> DataFrame:
    """Fact rows without attempt_key: each attempt joined to its course version.

    The small side (every quiz with every version of its course) is built first, so
    the large attempt table takes part in one point-in-time join only. Spark broadcasts
    that side if its bytes allow; otherwise the join shuffles and adaptive execution
    splits hot quizzes.
    """
    versions = dim_course.select("course_id", "course_key", "effective_date", "end_date")
    quiz_versions = quiz_course_path(quiz, course_module, course).join(versions, "course_id", "inner")
    return fact_rows(quiz_attempt, quiz_versions, pass_mark)


def fact_rows(
    quiz_attempt: DataFrame, quiz_versions: DataFrame, pass_mark: int = PASS_MARK, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows of attempts whose quiz has a version on their date, with ``carried`` columns of either side."""
    attempts = quiz_attempt.select(
        "student_id", "quiz_id", F.to_date("attempt_date").alias("day"),
        "score", "time_spent_seconds", "attempt_number", *[c for c in carried if c in quiz_attempt.columns],
    )
    return point_in_time_join(attempts, quiz_versions, ["quiz_id"], at="day").select(
        F.col("student_id").alias("student_key"),
        "course_key",
        F.col("instructor_id").alias("instructor_key"),
        F.col("quiz_id").alias("quiz_key"),
        date_key(F.col("day")).alias("date_key"),
        "score",
        "max_score",
        "time_spent_seconds",
        "attempt_number",
        F.when(F.col("score") >= pass_mark, 1).otherwise(0).alias("pass_flag"),
        *carried,
    )


def load_fact_quiz_attempt(
    quiz_attempt: DataFrame,
    quiz: DataFrame,
    course_module: DataFrame,
    course: DataFrame,
    dim_course: DataFrame,
    pass_mark: int = PASS_MARK,
) -> DataFrame:
    """Full rebuild of the quiz-attempt fact with keys 1..n in :data:`FACT_KEY_ORDER`."""
    rows = resolve_attempts(quiz_attempt, quiz, course_module, course, dim_course, pass_mark)
    with shuffles_for(quiz_attempt):
        keyed, _ = surrogate_keys(rows, "attempt_key", list(FACT_KEY_ORDER), start=1)
    return keyed.select(*FACT_COLUMNS)


def first_load_dim_course(
    course: DataFrame, category: DataFrame, initial_date: dt.date = DEFAULT_INITIAL_DATE
) -> DataFrame:
    """First Type 2 load into an empty course dimension (keys by ascending course_id)."""
    dim, _ = load_dim_course(course, category, None, run_date=None, initial_date=initial_date)
    return dim


__all__ = [
    "FACT_COLUMNS",
    "FACT_KEY_ORDER",
    "PASS_MARK",
    "assert_unique",
    "course_history_replay",
    "course_source",
    "fact_rows",
    "first_load_dim_course",
    "load_dim_course",
    "load_dim_date",
    "load_dim_instructor",
    "load_dim_quiz",
    "load_dim_student",
    "load_fact_quiz_attempt",
    "quiz_course_path",
    "resolve_attempts",
]
