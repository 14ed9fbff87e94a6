"""Reports over the history warehouse.

Every report first aggregates the fact on the dimension keys it needs (a partial,
map-side aggregate) and only then joins dimension attributes, so the large fact is
never shuffled row by row and a hot course or quiz becomes one pre-aggregated row per
task. Means and percentages are exact ratios rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizstar.functions.dates import date_of_key, time_band
from quizstar.functions.exact import exact_mean, exact_pct, exact_ratio, exact_round
from quizstar.operators.keys import competition_rank
from quizstar.plans.warehouse import Warehouse
from quizstar.session import partitions_for

ALL_CATEGORIES = "ALL CATEGORIES"
ALL_QUARTERS = "ALL QUARTERS"

def _n():
    return F.count(F.lit(1))


def _wide(c):
    return F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)")


def unrounded_mean(total: str, count: str):
    """``total / count`` as a decimal with 18 fractional digits (for ranking and sums)."""
    return _wide(total) / _wide(count)


def _by_course(fact: DataFrame, *extra: str) -> DataFrame:
    return fact.groupBy("course_key", *extra).agg(
        _n().alias("n"), F.sum("pass_flag").alias("passed"), F.sum("score").alias("score_sum")
    )


def _dated(wh: Warehouse, *parts: str) -> DataFrame:
    """Facts with parts of their date; grouped by quarter they leave far fewer rows to move than by day."""
    return wh.fact_quiz_attempt.join(F.broadcast(wh.dim_date.select("date_key", *parts)), "date_key")


def _or_total_of_nothing(groups: DataFrame) -> DataFrame:
    """The grouped rows or, without any, one row of NULLs that stands for the grand total.

    Only for reports with few groups: an aggregate over all of them always returns a row,
    so the fact need not be read again to see whether it is empty.
    """
    row = F.struct(*groups.columns)
    none = F.array(F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in groups.schema)))
    gathered = groups.agg(F.collect_list(row).alias("rows"))
    return gathered.select(F.inline(F.when(F.size("rows") > 0, F.col("rows")).otherwise(none)))


def pass_rate_rollup(wh: Warehouse) -> DataFrame:
    """Pass rate per historical category plus a grand total (ROLLUP), sorted by label.

    The NULL category and the grand total are both labelled ``ALL CATEGORIES``. With
    no facts the only row is the total with zero attempts.
    """
    per_course = _by_course(wh.fact_quiz_attempt).join(
        wh.dim_course.select("course_key", "category"), "course_key"
    )
    return category_pass_rates(per_course)


def category_pass_rates(groups: DataFrame) -> DataFrame:
    """Pass rate per category and in total, from groups with ``category``, ``n`` and ``passed``."""
    rolled = groups.rollup("category").agg(
        F.sum("n").alias("total_attempts"), F.sum("passed").alias("passed_attempts")
    )
    out = _or_total_of_nothing(rolled).select(
        F.coalesce("category", F.lit(ALL_CATEGORIES)).alias("category"),
        F.coalesce("total_attempts", F.lit(0)).cast("long").alias("total_attempts"),
        F.col("passed_attempts").cast("long").alias("passed_attempts"),
        exact_pct("passed_attempts", "total_attempts").alias("pass_rate_pct"),
    )
    return out.orderBy("category")


def score_cube(wh: Warehouse) -> DataFrame:
    """Mean score over every grouping of historical category and quarter (CUBE)."""
    per = _by_course(_dated(wh, "quarter"), "quarter").join(wh.dim_course.select("course_key", "category"), "course_key")
    return category_quarter_means(per)


def category_quarter_means(groups: DataFrame) -> DataFrame:
    """Mean scores of the cube, from groups with ``category``, ``quarter``, ``n`` and ``score_sum``."""
    cubed = groups.cube("category", "quarter").agg(
        F.sum("n").alias("attempts"), F.sum("score_sum").alias("score_sum")
    )
    out = _or_total_of_nothing(cubed).select(
        F.coalesce("category", F.lit(ALL_CATEGORIES)).alias("category"),
        F.coalesce(F.col("quarter").cast("string"), F.lit(ALL_QUARTERS)).alias("quarter"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        exact_mean("score_sum", "attempts").alias("avg_score"),
    )
    return out.orderBy("category", "quarter")


def instructor_ranking(wh: Warehouse) -> DataFrame:
    """Instructor display names ranked by mean score, best first; ties share a rank.

    Namesakes merge. The rank is computed without a single-partition window.
    """
    per = (
        wh.fact_quiz_attempt.groupBy("instructor_key")
        .agg(_n().alias("n"), F.sum("score").alias("score_sum"))
        .join(wh.dim_instructor.select("instructor_key", F.col("name").alias("instructor_name")), "instructor_key")
    )
    return ranked_names(per)


def ranked_names(groups: DataFrame) -> DataFrame:
    """Names by mean score, from groups with ``instructor_name`` (never NULL), ``n`` and ``score_sum``."""
    per = groups.groupBy("instructor_name").agg(F.sum("n").alias("total_attempts"), F.sum("score_sum").alias("s"))
    ranked = competition_rank(
        per.withColumn("_mean", unrounded_mean("s", "total_attempts")), "_mean", "score_rank"
    )
    return ranked.select(
        "instructor_name",
        F.col("total_attempts").cast("long").alias("total_attempts"),
        exact_mean("s", "total_attempts").alias("avg_score"),
        F.col("score_rank").cast("int").alias("score_rank"),
    ).orderBy("score_rank", "instructor_name")


def time_bucket_scores(wh: Warehouse) -> DataFrame:
    """Mean score per time-spent band beside the unweighted mean of the band means."""
    bands = wh.fact_quiz_attempt.groupBy(time_band("time_spent_seconds").alias("time_bucket")).agg(
        _n().alias("n"), F.sum("score").alias("score_sum")
    )
    return band_means(bands)


def band_means(groups: DataFrame) -> DataFrame:
    """Mean scores of duration bands, from groups with ``time_bucket``, ``n`` and ``score_sum``."""
    bands = groups.groupBy("time_bucket").agg(F.sum("n").alias("attempts"), F.sum("score_sum").alias("s"))
    mean = unrounded_mean("s", "attempts")
    overall = F.sum(mean).over(Window.partitionBy()) / F.count(F.lit(1)).over(Window.partitionBy())
    return bands.select(
        "time_bucket",
        F.col("attempts").cast("long").alias("attempts"),
        exact_mean("s", "attempts").alias("avg_score_in_bucket"),
        exact_round(overall, 1).alias("avg_score_overall"),
    ).orderBy("time_bucket")


def attempt_funnel(wh: Warehouse) -> DataFrame:
    """Attempt rows per attempt number as a share of the lowest attempt number's count."""
    return funnel_steps(wh.fact_quiz_attempt.groupBy("attempt_number").agg(_n().alias("n")))


def funnel_steps(groups: DataFrame) -> DataFrame:
    """The funnel from groups with ``attempt_number`` and ``n``."""
    steps = groups.groupBy("attempt_number").agg(F.sum("n").alias("n"))
    first = F.first("n").over(Window.orderBy("attempt_number"))
    return steps.select(
        F.col("attempt_number").cast("int").alias("attempt_number"),
        F.col("n").cast("long").alias("attempts_at_this_number"),
        exact_pct(F.col("n"), first).alias("pct_of_first_attempts"),
    ).orderBy("attempt_number")


def fact_preview(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the smallest attempt_key (top-k, no full sort)."""
    return wh.fact_quiz_attempt.orderBy("attempt_key").limit(n)


def top_student_courses(wh: Warehouse, k: int = 10) -> DataFrame:
    """Top ``k`` (student name, course title) pairs by rounded mean score."""
    per = (
        wh.fact_quiz_attempt.groupBy("student_key", "course_key")
        .agg(_n().alias("n"), F.sum("score").alias("s"))
        .join(wh.dim_student.select("student_key", F.col("name").alias("student_name")), "student_key")
        .join(wh.dim_course.select("course_key", F.col("title").alias("course_title")), "course_key")
        .groupBy("student_name", "course_title")
        .agg(F.sum("n").alias("attempts"), F.sum("s").alias("s"))
        .select(
            "student_name", "course_title",
            F.col("attempts").cast("long").alias("attempts"),
            exact_mean("s", "attempts").alias("avg_score"),
        )
    )
    return per.orderBy(
        F.col("avg_score").desc_nulls_last(), F.col("student_name").asc_nulls_last(),
        F.col("course_title").asc_nulls_last(),
    ).limit(k)


def course_history(dim_course: DataFrame) -> DataFrame:
    """Every course version by course_id and start date, without key and category."""
    return dim_course.orderBy("course_id", "effective_date", "course_key").select(
        "course_id", "title", "price", "effective_date", "end_date", "is_current"
    )


def daily_attempt_calendar(wh: Warehouse) -> DataFrame:
    """Attempts and passes for every calendar day, zero on days without attempts."""
    per_day = wh.fact_quiz_attempt.groupBy("date_key").agg(
        _n().alias("attempts"), F.sum("pass_flag").alias("passed")
    )
    return (
        wh.dim_date.select("date_key", "full_date")
        .join(per_day, "date_key", "left")
        .select(
            "date_key", "full_date",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
        )
        .orderBy("date_key")
    )


def weekly_active_students(wh: Warehouse) -> DataFrame:
    """Distinct students and attempts per Monday-based calendar week."""
    week = F.date_trunc("week", date_of_key("date_key")).cast("date")
    per = wh.fact_quiz_attempt.groupBy(week.alias("week_start"), "student_key").agg(_n().alias("n"))
    return per.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_students"), F.sum("n").cast("long").alias("attempts")
    ).orderBy("week_start")


def instructor_rank_by_quarter(wh: Warehouse) -> DataFrame:
    """Instructors ranked by mean score within each calendar quarter (ties share)."""
    per = (
        wh.fact_quiz_attempt.groupBy("date_key", "instructor_key")
        .agg(_n().alias("n"), F.sum("score").alias("s"))
        .join(wh.dim_date.select("date_key", "year", "quarter"), "date_key")
        .groupBy("year", "quarter", "instructor_key")
        .agg(F.sum("n").alias("attempts"), F.sum("s").alias("s"))
        .join(wh.dim_instructor.select("instructor_key", F.col("name").alias("instructor_name")),
              "instructor_key")
    )
    w = Window.partitionBy("year", "quarter").orderBy(unrounded_mean("s", "attempts").desc())
    return per.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "instructor_key", "instructor_name",
        F.col("attempts").cast("long").alias("attempts"),
        exact_mean("s", "attempts").alias("avg_score"),
        F.rank().over(w).cast("int").alias("score_rank"),
    ).orderBy("year", "quarter", "score_rank", "instructor_key")


def _fact_by_course_id(wh: Warehouse, *extra: str) -> DataFrame:
    return (
        _by_course(wh.fact_quiz_attempt, *extra)
        .join(wh.dim_course.select("course_key", "course_id"), "course_key")
        .groupBy("course_id", *extra)
        .agg(F.sum("n").alias("n"), F.sum("passed").alias("passed"), F.sum("score_sum").alias("score_sum"))
    )


def skill_pass_rate(
    wh: Warehouse, course_skill_tag: DataFrame, skill: DataFrame, course: DataFrame
) -> DataFrame:
    """Attempts and pass rate per skill through the courses tagged with it.

    Repeated tag pairs count once; a fact counts once per distinct skill of its course.
    """
    tags = course_skill_tag.select("course_id", "skill_id").distinct()
    per_course = _fact_by_course_id(wh)
    known = tags.join(course.select("course_id"), "course_id", "left_semi")
    courses = known.groupBy("skill_id").agg(F.count(F.lit(1)).alias("courses"))
    stats = tags.join(per_course, "course_id").groupBy("skill_id").agg(
        F.sum("n").alias("attempts"), F.sum("passed").alias("passed")
    )
    return (
        skill.select("skill_id", "skill_name")
        .join(courses, "skill_id", "left")
        .join(stats, "skill_id", "left")
        .select(
            "skill_id", "skill_name",
            F.coalesce("courses", F.lit(0)).cast("long").alias("courses"),
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            exact_pct("passed", "attempts").alias("pass_rate_pct"),
        )
        .orderBy("skill_id")
    )


# Nearest-rank percentiles reported per category, in percent.
SCORE_PERCENTILES = (25, 50, 75, 90)


def score_percentiles_by_category(wh: Warehouse) -> DataFrame:
    """Exact nearest-rank score quartiles and 90th percentile per historical category.

    Facts are reduced to a histogram (category, score, count) first; the cumulative
    counts then decide each percentile with integer comparisons only.
    """
    hist = (
        wh.fact_quiz_attempt.groupBy("course_key", "score").agg(_n().alias("n"))
        .join(wh.dim_course.select("course_key", "category"), "course_key")
        .groupBy("category", "score").agg(F.sum("n").alias("n"))
    )
    w_cum = Window.partitionBy("category").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "category", "score",
        F.sum("n").over(w_cum).alias("cum"),
        F.sum("n").over(Window.partitionBy("category")).alias("total"),
    )
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * q, F.col("score"))).cast("int").alias(f"p{q}")
        for q in SCORE_PERCENTILES
    ]
    return cum.groupBy("category").agg(F.max("total").cast("long").alias("attempts"), *aggs).orderBy(
        "category"
    )


def _d38(c: str):
    return F.col(c).cast("decimal(38,0)")


def category_quarter_trend(wh: Warehouse) -> DataFrame:
    """Pass rate per category and quarter with the change from the previous quarter."""
    per = (
        _by_course(_dated(wh, "year", "quarter"), "year", "quarter")
        .join(wh.dim_course.select("course_key", "category"), "course_key")
        .groupBy("category", "year", "quarter")
        .agg(F.sum("n").alias("attempts"), F.sum("passed").alias("passed"))
        .withColumn("qidx", F.col("year") * 4 + F.col("quarter") - 1)
    )
    w = Window.partitionBy("category").orderBy("qidx")
    prev_ok = F.lag("qidx").over(w) == F.col("qidx") - 1
    prev_n = F.when(prev_ok, F.lag("attempts").over(w))
    prev_p = F.when(prev_ok, F.lag("passed").over(w))
    with_prev = per.select("*", prev_n.alias("pn"), prev_p.alias("pp"))
    change = exact_ratio(
        _d38("passed") * _d38("pn") - _d38("pp") * _d38("attempts"),
        _d38("attempts") * _d38("pn"),
        factor=100,
    )
    return with_prev.select(
        "category",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("attempts").cast("long").alias("attempts"),
        exact_pct("passed", "attempts").alias("pass_rate_pct"),
        F.when(F.col("pn").isNotNull(), change).alias("change_pts"),
    ).orderBy("category", "year", "quarter")


def pass_rate_by_course_version(wh: Warehouse) -> DataFrame:
    """Attempts and pass rate for each course version that has facts."""
    per = _by_course(wh.fact_quiz_attempt)
    return (
        wh.dim_course.select("course_key", "course_id", "title", "category", "price", "effective_date")
        .join(per, "course_key")
        .select(
            "course_key", "course_id", "title", "category", "price", "effective_date",
            F.col("n").cast("long").alias("attempts"),
            F.col("passed").cast("long").alias("passed"),
            exact_pct("passed", "n").alias("pass_rate_pct"),
        )
        .orderBy("course_key")
    )


PRICE_WINDOW_DAYS = 90


def _version_order():
    return Window.partitionBy("course_id").orderBy("effective_date", "course_key")


def price_change_effect(wh: Warehouse, days: int = PRICE_WINDOW_DAYS) -> DataFrame:
    """Attempts and pass rate in the ``days`` before and after each price change.

    Facts are reduced to daily counts per course before the range join, so a busy
    course contributes at most one row per day.
    """
    w = _version_order()
    changes = (
        wh.dim_course.select(
            "course_id", "course_key", "effective_date", "price",
            F.lag("price").over(w).alias("old_price"),
            F.lag("course_key").over(w).alias("prev_key"),
        )
        .where(F.col("prev_key").isNotNull() & (F.col("price") != F.col("old_price")))
        .select("course_id", F.col("effective_date").alias("change_date"), "old_price",
                F.col("price").alias("new_price"))
    )
    daily = _fact_by_course_id(wh, "date_key").select(
        "course_id", date_of_key("date_key").alias("d"), "n", "passed"
    )
    c, dly = changes.alias("c"), daily.alias("y")
    cond = [
        F.col("c.course_id") == F.col("y.course_id"),
        F.col("y.d") >= F.date_sub(F.col("c.change_date"), days),
        F.col("y.d") <= F.date_add(F.col("c.change_date"), days - 1),
    ]
    before = F.col("y.d") < F.col("c.change_date")
    windows = c.join(dly, cond, "left").groupBy("c.course_id", "c.change_date", "c.old_price", "c.new_price").agg(
        F.sum(F.when(before, F.col("y.n"))).alias("nb"),
        F.sum(F.when(before, F.col("y.passed"))).alias("pb"),
        F.sum(F.when(~before, F.col("y.n"))).alias("na"),
        F.sum(F.when(~before, F.col("y.passed"))).alias("pa"),
    )
    return windows.select(
        "course_id", "change_date", "old_price", "new_price",
        F.coalesce("nb", F.lit(0)).cast("long").alias("attempts_before"),
        F.coalesce("na", F.lit(0)).cast("long").alias("attempts_after"),
        exact_pct("pb", "nb").alias("pass_rate_before"),
        exact_pct("pa", "na").alias("pass_rate_after"),
    ).orderBy("course_id", "change_date")


def category_moves(dim_course: DataFrame) -> DataFrame:
    """Every recorded move of a course from one category to another across versions."""
    w = _version_order()
    v = dim_course.select(
        "course_id", "effective_date", "category",
        F.lag("category").over(w).alias("old_category"),
        F.lag("course_key").over(w).alias("prev_key"),
    )
    return v.where(F.col("prev_key").isNotNull() & ~F.col("category").eqNullSafe(F.col("old_category"))).select(
        "course_id", F.col("effective_date").alias("change_date"), "old_category",
        F.col("category").alias("new_category"),
    ).orderBy("course_id", "change_date")


def pass_rate_by_cohort_category(wh: Warehouse) -> DataFrame:
    """Pass rate by signup cohort and category, with cohort subtotals and a grand total."""
    per = (
        wh.fact_quiz_attempt.groupBy("student_key", "course_key")
        .agg(_n().alias("n"), F.sum("pass_flag").alias("passed"))
        .join(wh.dim_student.select("student_key", "signup_cohort"), "student_key")
        .join(wh.dim_course.select("course_key", "category"), "course_key")
    )
    rolled = per.rollup("signup_cohort", "category").agg(
        F.sum("n").alias("attempts"), F.sum("passed").alias("passed"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "cohort").otherwise("total")
    return rolled.select(
        level.alias("level"), "signup_cohort", "category",
        F.col("attempts").cast("long").alias("attempts"),
        F.col("passed").cast("long").alias("passed"),
        exact_pct("passed", "attempts").alias("pass_rate_pct"),
    ).orderBy("gid", "signup_cohort", "category")


def quiz_difficulty(wh: Warehouse) -> DataFrame:
    """Per quiz: attempts, pass rate, mean score and mean score as a share of the maximum."""
    per = wh.fact_quiz_attempt.groupBy("quiz_key").agg(
        _n().alias("n"), F.sum("pass_flag").alias("passed"), F.sum("score").alias("s"),
        F.sum("max_score").alias("m"),
    )
    return (
        wh.dim_quiz.select("quiz_key", "quiz_id", "quiz_title", "max_score")
        .join(per, "quiz_key")
        .select(
            "quiz_id", "quiz_title", "max_score",
            F.col("n").cast("long").alias("attempts"),
            exact_pct("passed", "n").alias("pass_rate_pct"),
            exact_mean("s", "n").alias("avg_score"),
            exact_pct("s", "m").alias("avg_pct_of_max"),
        )
        .orderBy("quiz_id")
    )


def attempt_score_gain(wh: Warehouse) -> DataFrame:
    """Mean score change from attempt number n - 1 to n at the same quiz.

    Facts are dealt out by student and quiz once, which serves both the means and the order.
    """
    scores = wh.fact_quiz_attempt.select("student_key", "quiz_key", "attempt_number", "score")
    values = scores.repartition(partitions_for(scores), "student_key", "quiz_key").groupBy("student_key", "quiz_key", "attempt_number").agg(
        unrounded_mean(F.sum("score"), F.count(F.lit(1))).alias("v")
    )
    w = Window.partitionBy("student_key", "quiz_key").orderBy("attempt_number")
    pairs = values.select(
        "attempt_number",
        (F.col("v") - F.lag("v").over(w)).alias("gain"),
        (F.lag("attempt_number").over(w) == F.col("attempt_number") - 1).alias("adjacent"),
    ).where(F.col("adjacent") & (F.col("attempt_number") >= 2))
    per = pairs.groupBy("attempt_number").agg(
        _n().alias("pairs"), F.sum("gain").alias("g"), F.sum(F.when(F.col("gain") > 0, 1).otherwise(0)).alias("up")
    )
    return per.select(
        F.col("attempt_number").cast("int").alias("attempt_number"),
        F.col("pairs").cast("long").alias("pairs"),
        exact_round(F.col("g") / F.col("pairs"), 1).alias("avg_gain"),
        exact_pct("up", "pairs").alias("improved_pct"),
    ).orderBy("attempt_number")


def student_course_progress(wh: Warehouse) -> DataFrame:
    """Per student and course: quizzes attempted and passed, attempts, best share of max."""
    pct = F.when(
        F.col("max_score") > 0,
        F.col("score").cast("decimal(20,0)") * 100 / F.col("max_score").cast("decimal(20,0)"),
    )
    per_quiz = (
        wh.fact_quiz_attempt.groupBy("student_key", "course_key", "quiz_key")
        .agg(_n().alias("n"), F.max("pass_flag").alias("passed"), F.max(pct).alias("best"))
        .join(wh.dim_course.select("course_key", "course_id"), "course_key")
        .groupBy("student_key", "course_id", "quiz_key")
        .agg(F.sum("n").alias("n"), F.max("passed").alias("passed"), F.max("best").alias("best"))
    )
    return per_quiz.groupBy("student_key", "course_id").agg(
        F.count(F.lit(1)).alias("quizzes_attempted"),
        F.sum(F.when(F.col("passed") == 1, 1).otherwise(0)).cast("long").alias("quizzes_passed"),
        F.sum("n").cast("long").alias("attempts"),
        exact_round(F.max("best"), 1).alias("best_pct_of_max"),
    ).orderBy("student_key", "course_id")


# Rank accuracy of the approximate percentiles: 1 / accuracy of the group size.
APPROX_PERCENTILE_ACCURACY = 10_000


def approx_score_quantiles(wh: Warehouse, accuracy: int = APPROX_PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per category from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile summary per group on the map side,
    so no group is ever gathered whole; the rank error is at most n / ``accuracy``.
    """
    facts = wh.fact_quiz_attempt.select("course_key", "score").join(
        wh.dim_course.select("course_key", "category"), "course_key"
    )
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    agg = facts.groupBy("category").agg(_n().alias("attempts"), q.alias("q"))
    return agg.select(
        "category", F.col("attempts").cast("long").alias("attempts"),
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
    ).orderBy("category")


def course_history_stats(dim_course: DataFrame) -> DataFrame:
    """How course versions evolve, per current category.

    Each course counts under the category of its current version (NULL as its own
    group). Columns: courses; versions of those courses; repriced_courses, those with
    at least one version priced differently from the version before it, and their
    share; avg_closed_version_days, the exact mean length in days (both ends counted)
    of versions that were closed with a non-empty interval, NULL if there are none.
    """
    w = _version_order()
    per_course = (
        dim_course.select(
            "course_id", "price", "is_current", "category", "effective_date", "end_date",
            F.lag("price").over(w).alias("prev_price"), F.lag("course_key").over(w).alias("prev_key"),
        )
        .groupBy("course_id")
        .agg(
            F.max(F.when(F.col("is_current"), F.struct(F.col("category").alias("c"))))["c"].alias("category"),
            F.count(F.lit(1)).alias("versions"),
            F.max(F.when(F.col("prev_key").isNotNull() & (F.col("price") != F.col("prev_price")), 1).otherwise(0))
            .alias("repriced"),
            F.sum(F.when(F.col("end_date") >= F.col("effective_date"),
                         F.datediff("end_date", "effective_date") + 1)).alias("closed_days"),
            F.count_if(F.col("end_date") >= F.col("effective_date")).alias("closed"),
        )
    )
    return per_course.groupBy("category").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("versions").alias("versions"),
        F.sum("repriced").alias("repriced_courses"), F.sum("closed_days").alias("days"),
        F.sum("closed").alias("closed"),
    ).select(
        "category",
        F.col("courses").cast("long").alias("courses"),
        F.col("versions").cast("long").alias("versions"),
        F.col("repriced_courses").cast("long").alias("repriced_courses"),
        exact_pct("repriced_courses", "courses").alias("repriced_pct"),
        exact_mean("days", "closed").alias("avg_closed_version_days"),
    ).orderBy("category")
