"""Reports straight over the source extracts (no warehouse needed)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizstar.functions.dates import cohort_label
from quizstar.functions.exact import exact_pct, exact_ratio
from quizstar.session import materialize, partitions_for, ship_code_by_value, shuffles_for
from quizstar.sources.tables import SourceTables

ship_code_by_value()

def _n():
    return F.count(F.lit(1))


def course_catalog(course: DataFrame, category: DataFrame, instructor: DataFrame) -> DataFrame:
    """Courses with category and instructor names; unknown or NULL references drop out."""
    return (
        course.join(category, "category_id", "inner")
        .join(instructor.select("instructor_id", F.col("name").alias("instructor_name")), "instructor_id")
        .select(
            "course_id", F.col("title").alias("course_title"), "category_name", "instructor_name", "price"
        )
        .orderBy("course_id")
    )


def enrollment_counts(course: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Enrollments per course, zero included, largest first (courses told apart by id)."""
    per = enrollment.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        _n().alias("total_enrollments")
    )
    return (
        course.select("course_id", "title")
        .join(per, "course_id", "left")
        .select(
            F.col("title").alias("course_title"),
            F.coalesce("total_enrollments", F.lit(0)).cast("long").alias("total_enrollments"),
            "course_id",
        )
        .orderBy(F.col("total_enrollments").desc(), "course_id")
        .select("course_title", "total_enrollments")
    )


def course_skills(course: DataFrame, course_skill_tag: DataFrame, skill: DataFrame) -> DataFrame:
    """Course title and skill name pairs through the tag table; repeated tags repeat."""
    return (
        course.select("course_id", "title")
        .join(course_skill_tag, "course_id")
        .join(skill, "skill_id")
        .select(F.col("title").alias("course_title"), "skill_name")
        .orderBy("course_title", "skill_name")
    )


def quiz_courses(quiz: DataFrame, course_module: DataFrame) -> DataFrame:
    """quiz_id -> course_id through the quiz's module (course existence not checked)."""
    return quiz.select("quiz_id", "module_id").join(
        course_module.select("module_id", "course_id"), "module_id"
    ).select("quiz_id", "course_id")


def enrollment_conversion(src: SourceTables) -> DataFrame:
    """Per course, the share of enrolled students who attempted one of its quizzes."""
    enrolled = src.enrollment.where(F.col("course_id").isNotNull()).select("student_id", "course_id").distinct()
    attempted = (
        src.quiz_attempt.select("student_id", "quiz_id").distinct()
        .join(quiz_courses(src.quiz, src.course_module), "quiz_id")
        .select("student_id", "course_id").distinct()
    )
    flagged = enrolled.join(attempted.withColumn("_hit", F.lit(1)), ["student_id", "course_id"], "left")
    per = flagged.groupBy("course_id").agg(
        _n().alias("enrolled_students"), F.count("_hit").alias("converted_students")
    )
    return (
        src.course.select("course_id")
        .join(per, "course_id", "left")
        .select(
            "course_id",
            F.coalesce("enrolled_students", F.lit(0)).cast("long").alias("enrolled_students"),
            F.coalesce("converted_students", F.lit(0)).cast("long").alias("converted_students"),
            exact_pct("converted_students", "enrolled_students").alias("conversion_pct"),
        )
        .orderBy("course_id")
    )


def unique_attempts(quiz_attempt: DataFrame) -> DataFrame:
    """The attempt feed with each attempt_id once (copies are identical by contract).

    Attempts are dealt out first: few have copies, so looking for them before would only take memory.
    """
    return quiz_attempt.repartition(partitions_for(quiz_attempt), "attempt_id").dropDuplicates(["attempt_id"])


def attempts_without_enrollment(src: SourceTables) -> DataFrame:
    """Per course: attempts and those from students never enrolled in it."""
    enrolled = (
        src.enrollment.where(F.col("course_id").isNotNull())
        .select("student_id", "course_id").distinct().withColumn("_enrolled", F.lit(1))
    )
    path = quiz_courses(src.quiz, src.course_module).join(src.course.select("course_id"), "course_id", "left_semi")
    per_quiz = unique_attempts(src.quiz_attempt).groupBy("student_id", "quiz_id").agg(_n().alias("n"))
    per_pair = per_quiz.join(path, "quiz_id").groupBy("student_id", "course_id").agg(F.sum("n").alias("n"))
    per_course = (
        per_pair.join(enrolled, ["student_id", "course_id"], "left")
        .groupBy("course_id")
        .agg(
            F.sum("n").cast("long").alias("attempts"),
            F.sum(F.when(F.col("_enrolled").isNull(), F.col("n")).otherwise(0)).cast("long").alias(
                "unenrolled_attempts"
            ),
        )
    )
    with shuffles_for(src.quiz_attempt):
        return materialize(per_course, "course-attempts").orderBy("course_id")


def top_quizzes_by_attempts(quiz_attempt: DataFrame, quiz: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most attempted known quizzes and their share of all unique attempts.

    The counts per quiz are written once; their sum is the total.
    """
    per = materialize(unique_attempts(quiz_attempt).groupBy("quiz_id").agg(_n().alias("attempts")), "quiz-attempts")
    total = per.agg(F.coalesce(F.sum("attempts"), F.lit(0))).first()[0]
    shares = per.select("quiz_id", "attempts", F.lit(total).alias("total"))
    return (
        shares.join(quiz.select("quiz_id", "title"), "quiz_id")
        .orderBy(F.col("attempts").desc(), "quiz_id")
        .limit(k)
        .select(
            "quiz_id", "title", F.col("attempts").cast("long").alias("attempts"),
            exact_pct("attempts", "total", scale=2).alias("share_pct"),
        )
    )


def instructor_course_load(instructor: DataFrame, course: DataFrame, course_module: DataFrame) -> DataFrame:
    """Per instructor: courses, published courses (with a module) and mean price."""
    published = course_module.select("course_id").distinct().withColumn("_pub", F.lit(1))
    per = (
        course.select("course_id", "instructor_id", "price")
        .join(published, "course_id", "left")
        .groupBy("instructor_id")
        .agg(
            _n().alias("courses"),
            F.count("_pub").alias("published_courses"),
            F.sum((F.col("price") * 100).cast("decimal(38,0)")).alias("cents"),
        )
    )
    avg_cents = exact_ratio("cents", "courses", scale=0)
    return (
        instructor.select("instructor_id", "name")
        .join(per, "instructor_id", "left")
        .select(
            "instructor_id", "name",
            F.coalesce("courses", F.lit(0)).cast("long").alias("courses"),
            F.coalesce("published_courses", F.lit(0)).cast("long").alias("published_courses"),
            (avg_cents.cast("decimal(20,0)") / 100).cast("decimal(8,2)").alias("avg_price"),
        )
        .orderBy("instructor_id")
    )


def cohort_activity_matrix(student: DataFrame, quiz_attempt: DataFrame) -> DataFrame:
    """Share of each signup cohort active in each month since signup.

    Distinct (student, month) pairs are taken before the join to students; copies of
    an attempt cannot change a distinct count, so no separate deduplication is needed.
    """
    month = F.year("attempt_date") * 12 + F.month("attempt_date")
    active = quiz_attempt.where(F.col("attempt_date").isNotNull()).select(
        "student_id", month.alias("m")
    ).distinct()
    students = student.select(
        "student_id", cohort_label("signup_date").alias("signup_cohort"),
        (F.year("signup_date") * 12 + F.month("signup_date")).alias("sm"),
    )
    sizes = students.groupBy("signup_cohort").agg(_n().alias("cohort_size"))
    cells = (
        active.join(students, "student_id")
        .select("signup_cohort", (F.col("m") - F.col("sm")).cast("int").alias("months_since_signup"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("signup_cohort", "months_since_signup")
        .agg(_n().alias("active_students"))
    )
    return (
        cells.join(sizes, "signup_cohort")
        .select(
            "signup_cohort", "months_since_signup",
            F.col("cohort_size").cast("long").alias("cohort_size"),
            F.col("active_students").cast("long").alias("active_students"),
            exact_ratio("active_students", "cohort_size", scale=4).alias("active_share"),
        )
        .orderBy("signup_cohort", "months_since_signup")
    )


def first_pass_attempt(quiz_attempt: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Per student and quiz: first attempt, first pass and attempts the pass took.

    The feed is hash-partitioned once on (student_id, quiz_id); de-duplication by
    attempt_id, the window and the final aggregate all reuse that partitioning.
    """
    pair = ["student_id", "quiz_id"]
    rows = (
        quiz_attempt.where(F.col("attempt_date").isNotNull())
        .select("student_id", "quiz_id", "attempt_id", "attempt_date", "score")
        .repartition(partitions_for(quiz_attempt), *pair)
        .dropDuplicates(["student_id", "quiz_id", "attempt_id"])
    )
    first_pass = F.min(F.when(F.col("score") >= pass_mark, F.col("attempt_date"))).over(Window.partitionBy(*pair))
    marked = rows.select("*", first_pass.alias("fp"))
    out = marked.groupBy(*pair).agg(
        F.min("attempt_date").alias("first_attempt_at"),
        F.min("fp").alias("first_pass_at"),
        F.sum(F.when(F.col("attempt_date") <= F.col("fp"), 1).otherwise(0)).alias("upto"),
    )
    return out.select(
        *pair, "first_attempt_at", "first_pass_at",
        F.when(F.col("first_pass_at").isNotNull(), F.col("upto")).cast("long").alias("attempts_to_pass"),
        F.datediff(F.to_date("first_pass_at"), F.to_date("first_attempt_at")).cast("int").alias("days_to_pass"),
    ).orderBy(*pair)


def module_dropoff(src: SourceTables) -> DataFrame:
    """Per course and module position: distinct students reaching it, relative to the first."""
    modules = src.course_module.where(F.col("sequence").isNotNull()).join(
        src.course.select("course_id"), "course_id", "left_semi"
    )
    quiz_pos = src.quiz.select("quiz_id", "module_id").join(
        modules.select("module_id", "course_id", "sequence"), "module_id"
    ).select("quiz_id", "course_id", "sequence").distinct()
    reached = (
        src.quiz_attempt.select("student_id", "quiz_id").distinct()
        .join(quiz_pos, "quiz_id")
        .select("course_id", "sequence", "student_id").distinct()
        .groupBy("course_id", "sequence").agg(_n().alias("students"))
    )
    first = F.first("students").over(Window.partitionBy("course_id").orderBy("sequence"))
    return reached.select(
        "course_id", F.col("sequence").cast("int").alias("sequence"),
        F.col("students").cast("long").alias("students"),
        exact_pct(F.col("students"), first).alias("pct_of_first"),
    ).orderBy("course_id", "sequence")


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_students_per_course(src: SourceTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct students per course from mergeable HyperLogLog++ sketches."""
    path = quiz_courses(src.quiz, src.course_module).join(src.course.select("course_id"), "course_id", "left_semi")
    estimates = (
        src.quiz_attempt.select("student_id", "quiz_id")
        .join(path, "quiz_id")
        .groupBy("course_id")
        .agg(F.approx_count_distinct("student_id", rsd).cast("double").alias("students_estimate"))
    )
    with shuffles_for(src.quiz_attempt):
        return materialize(estimates, "course-students").orderBy("course_id")


# A quiz is heavy when it draws at least this many percent of all attempt rows.
HEAVY_SHARE_PCT = 1


def approx_heavy_quizzes(quiz_attempt: DataFrame, share_pct: int = HEAVY_SHARE_PCT) -> DataFrame:
    """Quizzes drawing at least ``share_pct`` percent of all attempt rows, with counts.

    Counting per quiz is a map-side combined aggregate, so even a quiz holding a
    third of the feed costs one partial count per task; the counts are exact, which
    is within any error bound.
    """
    total = quiz_attempt.count()
    per = quiz_attempt.groupBy("quiz_id").agg(_n().alias("n"))
    return (
        per.select("quiz_id", "n", F.lit(total).alias("total"))
        .where(F.col("n") * 100 >= F.col("total") * share_pct)
        .select("quiz_id", F.col("n").cast("double").alias("attempts_estimate"))
        .orderBy(F.col("attempts_estimate").desc(), "quiz_id")
    )


def snapshot_change_counts(course_snapshot: DataFrame) -> DataFrame:
    """Per extract after the first: courses present, new, returned, changed and missing."""
    rows = course_snapshot.select(
        "snapshot_date", "course_id", "title", "category_id", "instructor_id", "price"
    ).distinct()
    dates = rows.select("snapshot_date").distinct()
    idx = dates.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("idx"))
    r = rows.join(idx, "snapshot_date")
    w = Window.partitionBy("course_id").orderBy("idx")
    attrs = ["title", "category_id", "instructor_id", "price"]
    same = None
    for c in attrs:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    marked = r.select(
        "idx",
        F.lag("idx").over(w).alias("prev_idx"),
        F.lead("idx").over(w).alias("next_idx"),
        same.alias("same"),
    )
    here = marked.groupBy("idx").agg(
        _n().alias("courses"),
        F.sum(F.when(F.col("prev_idx").isNull(), 1).otherwise(0)).alias("new_courses"),
        F.sum(F.when(F.col("prev_idx") < F.col("idx") - 1, 1).otherwise(0)).alias("returned_courses"),
        F.sum(F.when((F.col("prev_idx") == F.col("idx") - 1) & ~F.col("same"), 1).otherwise(0)).alias(
            "changed_courses"
        ),
    )
    gone = (
        marked.where(F.col("next_idx").isNull() | (F.col("next_idx") > F.col("idx") + 1))
        .groupBy((F.col("idx") + 1).alias("idx"))
        .agg(_n().alias("missing_courses"))
    )
    return (
        idx.where(F.col("idx") > 1)
        .join(here, "idx", "left")
        .join(gone, "idx", "left")
        .select(
            "snapshot_date",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
              ("courses", "new_courses", "returned_courses", "changed_courses", "missing_courses")],
        )
        .orderBy("snapshot_date")
    )


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFC, trimmed, inner white space collapsed to one space, full Unicode lower case."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).split()).lower()

    return names.map(one)


def student_name_clusters(student: DataFrame) -> DataFrame:
    """Normalised names shared by at least two student ids, with their spellings."""
    named = student.where(F.col("name").isNotNull()).select(
        "student_id", "name", normalise_name("name").alias("norm_name")
    )
    return (
        named.groupBy("norm_name")
        .agg(F.countDistinct("student_id").alias("students"), F.countDistinct("name").alias("spellings"))
        .where(F.col("students") >= 2)
        .orderBy("norm_name")
    )
