"""Runnable jobs: each takes a SparkSession and a source folder and returns a DataFrame.

These wire the source extracts, the history warehouse and the plans together. Jobs
that load or publish tables write to fresh locations under the session's shared work
folder; reports read the history warehouse, which is built once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quizstar.plans import catalog, checks, dashboard, deliveries, enrollments, full_load, loads, models, refreshes, reports, student_months
from quizstar.plans.warehouse import history_root, history_warehouse
from quizstar.session import fresh_location, shuffles_for
from quizstar.streaming import attempts as streams
from quizstar.sources.tables import read_source, source_tables, stored_tables
from quizstar.sources.warehouse_store import published_tables


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


# ---------------------------------------------------------------- loads

def load_dim_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 student dimension keyed by the source id, with a ``yyyy-MM`` signup cohort."""
    return loads.load_dim_student(_src(spark, source_dir, "student"))


def load_dim_instructor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 instructor dimension keyed by the source id."""
    return loads.load_dim_instructor(_src(spark, source_dir, "instructor"))


def load_dim_quiz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 quiz dimension for quizzes attached to an existing module."""
    return loads.load_dim_quiz(_src(spark, source_dir, "quiz"), _src(spark, source_dir, "course_module"))


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering every day between the earliest and latest attempt date."""
    return loads.load_dim_date(_src(spark, source_dir, "quiz_attempt"))


def load_dim_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """First Type 2 load into an empty course dimension (keys by ascending course_id)."""
    return loads.first_load_dim_course(_src(spark, source_dir, "course"), _src(spark, source_dir, "category"))


def load_fact_quiz_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full fact rebuild against a first load of the course dimension (keys 1..n in fact order)."""
    src = source_tables(spark, source_dir)
    dim_course = loads.first_load_dim_course(src.course, src.category)
    return loads.load_fact_quiz_attempt(src.quiz_attempt, src.quiz, src.course_module, src.course, dim_course)


def course_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the full course history by replaying the Type 2 load per extract."""
    return loads.course_history_replay(
        _src(spark, source_dir, "course_snapshot"), _src(spark, source_dir, "category")
    )


def historical_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact against the replayed course history and write it in full."""
    src = source_tables(spark, source_dir)
    dim_course = loads.course_history_replay(src.course_snapshot, src.category)
    fact = loads.load_fact_quiz_attempt(src.quiz_attempt, src.quiz, src.course_module, src.course, dim_course)
    location = fresh_location(spark, "fact_quiz_attempt")
    fact.write.parquet(location)
    return spark.read.parquet(location)


# ---------------------------------------------------------------- warehouse reports

def pass_rate_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate per historical category plus a grand total (ROLLUP), sorted by label."""
    return reports.pass_rate_rollup(history_warehouse(spark, source_dir))


def score_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score over every grouping of historical category and quarter (CUBE)."""
    return reports.score_cube(history_warehouse(spark, source_dir))


def instructor_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instructor display names ranked by mean score, best first; ties share a rank."""
    return reports.instructor_ranking(history_warehouse(spark, source_dir))


def time_bucket_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score per time-spent band beside the unweighted mean of the band means."""
    return reports.time_bucket_scores(history_warehouse(spark, source_dir))


def attempt_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt rows per attempt number as a share of the lowest attempt number's count."""
    return reports.attempt_funnel(history_warehouse(spark, source_dir))


def fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five fact rows with the smallest attempt_key (top-k, no full sort)."""
    return reports.fact_preview(history_warehouse(spark, source_dir))


def top_student_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten (student name, course title) pairs by rounded mean score."""
    return reports.top_student_courses(history_warehouse(spark, source_dir))


def course_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every course version by course_id and start date, without key and category."""
    return reports.course_history(history_warehouse(spark, source_dir).dim_course)


def daily_attempt_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts and passes for every calendar day, zero on days without attempts."""
    return reports.daily_attempt_calendar(history_warehouse(spark, source_dir))


def weekly_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct students and attempts per Monday-based calendar week."""
    return reports.weekly_active_students(history_warehouse(spark, source_dir))


def instructor_rank_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instructors ranked by mean score within each calendar quarter (ties share)."""
    return reports.instructor_rank_by_quarter(history_warehouse(spark, source_dir))


def skill_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts and pass rate per skill through the courses tagged with it."""
    return reports.skill_pass_rate(
        history_warehouse(spark, source_dir),
        _src(spark, source_dir, "course_skill_tag"),
        _src(spark, source_dir, "skill"),
        _src(spark, source_dir, "course"),
    )


def score_percentiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank score quartiles and 90th percentile per historical category."""
    return reports.score_percentiles_by_category(history_warehouse(spark, source_dir))


def category_quarter_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate per category and quarter with the change from the previous quarter."""
    return reports.category_quarter_trend(history_warehouse(spark, source_dir))


def pass_rate_by_course_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts and pass rate for each course version that has facts."""
    return reports.pass_rate_by_course_version(history_warehouse(spark, source_dir))


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts and pass rate in the 90 days before and after each price change."""
    return reports.price_change_effect(history_warehouse(spark, source_dir))


def category_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded move of a course from one category to another across versions."""
    return reports.category_moves(history_warehouse(spark, source_dir).dim_course)


def pass_rate_by_cohort_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate by signup cohort and category, with cohort subtotals and a grand total."""
    return reports.pass_rate_by_cohort_category(history_warehouse(spark, source_dir))


def quiz_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per quiz: attempts, pass rate, mean score and mean score as a share of the maximum."""
    return reports.quiz_difficulty(history_warehouse(spark, source_dir))


def attempt_score_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score change from attempt number n - 1 to n at the same quiz."""
    return reports.attempt_score_gain(history_warehouse(spark, source_dir))


def student_course_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student and course: quizzes attempted and passed, attempts, best share of max."""
    return reports.student_course_progress(history_warehouse(spark, source_dir))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per category from mergeable sketches."""
    return reports.approx_score_quantiles(history_warehouse(spark, source_dir))


# ---------------------------------------------------------------- source reports

def course_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses with category and instructor names; unknown or NULL references drop out."""
    return catalog.course_catalog(
        _src(spark, source_dir, "course"), _src(spark, source_dir, "category"), _src(spark, source_dir, "instructor")
    )


def enrollment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments per course, zero included, largest first (courses told apart by id)."""
    return catalog.enrollment_counts(_src(spark, source_dir, "course"), _src(spark, source_dir, "enrollment"))


def course_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course title and skill name pairs through the tag table; repeated tags repeat."""
    return catalog.course_skills(
        _src(spark, source_dir, "course"), _src(spark, source_dir, "course_skill_tag"), _src(spark, source_dir, "skill")
    )


def enrollment_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, the share of enrolled students who attempted one of its quizzes."""
    return catalog.enrollment_conversion(source_tables(spark, source_dir))


def attempts_without_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course: attempts and those from students never enrolled in it."""
    return catalog.attempts_without_enrollment(source_tables(spark, source_dir))


def top_quizzes_by_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most attempted known quizzes and their share of all unique attempts."""
    return catalog.top_quizzes_by_attempts(_src(spark, source_dir, "quiz_attempt"), _src(spark, source_dir, "quiz"))


def instructor_course_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per instructor: courses, published courses (with a module) and mean price."""
    return catalog.instructor_course_load(
        _src(spark, source_dir, "instructor"), _src(spark, source_dir, "course"), _src(spark, source_dir, "course_module")
    )


def cohort_activity_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup cohort active in each month since signup."""
    return catalog.cohort_activity_matrix(_src(spark, source_dir, "student"), _src(spark, source_dir, "quiz_attempt"))


def first_pass_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student and quiz: first attempt, first pass and attempts the pass took."""
    return catalog.first_pass_attempt(_src(spark, source_dir, "quiz_attempt"))


def module_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and module position: distinct students reaching it, relative to the first."""
    return catalog.module_dropoff(source_tables(spark, source_dir))


def approx_distinct_students_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct students per course from mergeable HyperLogLog++ sketches."""
    return catalog.approx_distinct_students_per_course(source_tables(spark, source_dir))


def approx_heavy_quizzes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quizzes drawing at least one percent of all attempt rows, with counts."""
    return catalog.approx_heavy_quizzes(_src(spark, source_dir, "quiz_attempt"))


def snapshot_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract after the first: courses present, new, returned, changed and missing."""
    return catalog.snapshot_change_counts(_src(spark, source_dir, "course_snapshot"))


def student_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised names shared by at least two student ids, with their spellings."""
    return catalog.student_name_clusters(_src(spark, source_dir, "student"))


# ---------------------------------------------------------------- checks

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL keys plus (k - 1) for every key value found on k > 1 rows, per table."""
    return checks.check_primary_keys(history_warehouse(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension key is NULL or has no parent row, per dimension."""
    return checks.check_foreign_keys(history_warehouse(spark, source_dir))


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in required columns, over-long strings and unrepresentable prices."""
    return checks.check_columns(history_warehouse(spark, source_dir))


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source column: declared type, nullability, row count and NULL count."""
    return checks.profile_tables(source_tables(spark, source_dir))


def reconcile_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every source attempt row by what the fact load does with it."""
    return checks.reconcile_fact(source_tables(spark, source_dir), history_warehouse(spark, source_dir).dim_course)


def audit_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.audit_scd2(history_warehouse(spark, source_dir).dim_course)


def source_orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source relation: child rows, NULL references and references to no parent."""
    return checks.source_orphan_check(source_tables(spark, source_dir))


def duplicate_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """attempt_ids delivered more than once and their number of copies."""
    return checks.duplicate_attempts(_src(spark, source_dir, "quiz_attempt"))


def dedup_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the attempt feed with each attempt once and return the written table."""
    location = fresh_location(spark, "quiz_attempt_unique")
    catalog.unique_attempts(_src(spark, source_dir, "quiz_attempt")).write.parquet(location)
    return spark.read.parquet(location)


def attempt_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """(student, quiz) pairs whose unique attempts are not numbered exactly 1..n."""
    return checks.attempt_number_gaps(_src(spark, source_dir, "quiz_attempt"))


def attempt_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify unique attempts: missing date, before the initial date or signup, unknown student."""
    return checks.attempt_date_anomalies(_src(spark, source_dir, "quiz_attempt"), _src(spark, source_dir, "student"))


# ---------------------------------------------------------------- publishing loads

def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a first full load under a fresh warehouse root; returns row counts."""
    return full_load.warehouse_full_load(source_tables(spark, source_dir), fresh_location(spark, "warehouse"))


def warehouse_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a full load after three of six tables, then restart it to completion."""
    return full_load.restart_after_stop(source_tables(spark, source_dir), fresh_location(spark, "warehouse"))


# ---------------------------------------------------------------- models

def quiz_ability_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalised Rasch model of first-attempt passes: ability t(s), difficulty b(q)."""
    return models.quiz_ability_difficulty(history_warehouse(spark, source_dir))


def pass_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a 2025 attempt passes, from a model fitted on earlier facts."""
    return models.pass_predictor(history_warehouse(spark, source_dir), fresh_location(spark, "models/pass_predictor"))


def retry_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a failed attempt is retried within thirty days."""
    return models.retry_predictor(history_warehouse(spark, source_dir), fresh_location(spark, "models/retry_predictor"))


def course_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five courses per student, none already enrolled, from implicit-feedback ALS."""
    src = source_tables(spark, source_dir)
    return models.course_recommendations(src.enrollment, src.quiz_attempt, src.quiz, src.course_module, src.course)


def student_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement segments from each student's attempt activity, scores and pacing."""
    return models.student_segments(_src(spark, source_dir, "student"), _src(spark, source_dir, "quiz_attempt"))


# ---------------------------------------------------------------- streaming

def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    base = source_dir.rstrip("/")
    return streams.attempt_feed(spark, f"{base}/quiz_attempt.parque[t]", base_path=base)


def _paths(spark: SparkSession, name: str) -> streams.StreamPaths:
    root = fresh_location(spark, f"streams/{name}")
    return streams.StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def _static_path(spark: SparkSession, source_dir: str):
    src = source_tables(spark, source_dir)
    return src.quiz, src.course_module, src.course, history_warehouse(spark, source_dir).dim_course


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each arriving attempt to its course version and append it to the fact."""
    tables = _static_path(spark, source_dir)
    with shuffles_for(_src(spark, source_dir, "quiz_attempt")):
        return streams.stream_fact_append(_feed(spark, source_dir), *tables, _paths(spark, "fact_append"))


def stream_category_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running attempt and pass counts per historical category (checkpointed state)."""
    return streams.stream_category_pass_rate(_feed(spark, source_dir), *_static_path(spark, source_dir),
                                             _paths(spark, "category_pass_rate"))


def stream_daily_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts and passes per one-day window of attempt time; late rows update windows."""
    return streams.stream_daily_attempts(_feed(spark, source_dir), _paths(spark, "daily_attempts"))


def stream_dedup_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emit each attempt_id once, however late a copy arrives (state keyed by attempt_id)."""
    return streams.stream_dedup_attempts(_feed(spark, source_dir), _paths(spark, "dedup_attempts"))


def stream_student_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study sessions per student (gaps over thirty minutes split them)."""
    return streams.stream_student_sessions(_feed(spark, source_dir), _paths(spark, "student_sessions"))


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first load as of the earliest course extract, then a second load over it."""
    return full_load.warehouse_incremental_load(source_tables(spark, source_dir), fresh_location(spark, "warehouse"))


def course_history_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How course versions evolve, per current category."""
    return reports.course_history_stats(history_warehouse(spark, source_dir).dim_course)


# ---------------------------------------------------------------- deliveries, enrollments, dashboard

def _feed_and_log(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return _src(spark, source_dir, "quiz_attempt"), _src(spark, source_dir, "attempt_delivery")


def quiz_attempt_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay between taking an attempt and its arrival, per month."""
    return deliveries.quiz_attempt_latency(*_feed_and_log(spark, source_dir))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's attempts and pass rate as known at its end, beside the final figures."""
    return deliveries.month_close_restatement(*_feed_and_log(spark, source_dir))


def lateness_limit_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that a stream would drop under each lateness limit."""
    return deliveries.lateness_limit_loss(*_feed_and_log(spark, source_dir))


def load_fact_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the enrollment fact of the history warehouse: one row per enrollment at its date's price."""
    dim_course = history_warehouse(spark, source_dir).dim_course
    return enrollments.load_fact_enrollment(_src(spark, source_dir, "enrollment"), dim_course, history_root(spark, source_dir))


def enrollment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per historical category and quarter, beside the same enrollments at today's prices."""
    dim_course = history_warehouse(spark, source_dir).dim_course
    fact = enrollments.published_enrollments(spark, history_root(spark, source_dir))
    return enrollments.enrollment_revenue(fact or load_fact_enrollment(spark, source_dir), dim_course)


def enrollment_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each enrolled student first attempted a course's quizzes and had attempted all of them."""
    names = ("enrollment", "quiz_attempt", "quiz", "course_module")
    return enrollments.enrollment_milestones(*[_src(spark, source_dir, name) for name in names])


def dashboard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the table behind the dashboard's five visuals, checked against their reports."""
    return dashboard.dashboard_summary(history_warehouse(spark, source_dir), history_root(spark, source_dir) + "/dashboard")


def list_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names of the source tables, listed apart from the warehouse published beside them."""
    warehouse = published_tables(spark, history_root(spark, source_dir))
    return checks.list_source_tables(stored_tables(spark, source_dir).union(warehouse))


def load_fact_student_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the monthly snapshot fact: one row per student and month, quiet months included."""
    names = ("student", "enrollment", "quiz_attempt")
    return student_months.load_fact_student_month(*[_src(spark, source_dir, name) for name in names], history_root(spark, source_dir))


# ---------------------------------------------------------------- refreshes as course extracts arrive

def course_history_late_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the course history without one extract, then correct it and its facts once that arrives."""
    src, root = source_tables(spark, source_dir), fresh_location(spark, "warehouse")
    refreshes.publish_course_history(src, root, without=refreshes.LATE_DATE)
    return refreshes.apply_late_extract(src, root)


def fact_quarterly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the attempt fact at each course extract: rows added, restated and removed each time."""
    delivery = _src(spark, source_dir, "attempt_delivery")
    return refreshes.fact_quarterly_refresh(source_tables(spark, source_dir), delivery, fresh_location(spark, "warehouse"))
