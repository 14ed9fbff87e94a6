"""How late the attempt feed delivers, and what that does to monthly figures and streams.

``attempt_date`` is the student's device clock, ``arrived_at`` the receiver's. Neither has
a time zone, and nothing here depends on the session's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizstar.functions.dates import cohort_label
from quizstar.functions.exact import exact_pct
from quizstar.operators.ordered import exact_percentiles, highest_before
from quizstar.plans.catalog import unique_attempts
from quizstar.plans.loads import PASS_MARK
from quizstar.session import partitions_for

#: Lateness limits, in hours, among which a stream's operator chooses.
LATENESS_LIMITS = (1, 24, 168, 720, 2160)


def attempt_arrivals(quiz_attempt: DataFrame, attempt_delivery: DataFrame) -> DataFrame:
    """Every dated attempt once, with the first of its arrivals; NULL if none is logged."""
    attempts = unique_attempts(quiz_attempt.select("attempt_id", "attempt_date", "score")).where("attempt_date is not null")
    arrivals = attempt_delivery.where("arrived_at is not null").repartition(partitions_for(attempt_delivery), "attempt_id")
    first = arrivals.groupBy("attempt_id").agg(F.min("arrived_at").alias("arrived_at"))
    return attempts.join(first, "attempt_id", "left")


def quiz_attempt_latency(quiz_attempt: DataFrame, attempt_delivery: DataFrame) -> DataFrame:
    """Delay between attempt and first arrival per month: exact median, 95th percentile and maximum.

    A delay is negative where the clocks disagree. Months hold millions of different delays,
    so they are ranked in one distributed sort and never gathered.
    """
    delay = (F.col("arrived_at") - F.col("attempt_date")).cast("interval second").cast("decimal(18,6)")
    delays = attempt_arrivals(quiz_attempt, attempt_delivery).select(
        cohort_label(F.to_date("attempt_date")).alias("month"), delay.alias("delay"))
    percents = {"p50_delay_s": 50, "p95_delay_s": 95, "max_delay_s": 100}
    return exact_percentiles(delays, "month", "delay", percents).select(
        "month", F.col("n_rows").alias("attempts"), (F.col("n_rows") - F.col("n_values")).alias("no_arrival"),
        *[F.col(name).cast("double").alias(name) for name in percents]).orderBy("month")


def month_close_restatement(quiz_attempt: DataFrame, attempt_delivery: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Attempts and pass rate of each month as known at its end, beside the final figures.

    An attempt was known if its first copy arrived before the next month began; attempts
    without an arrival count in neither.
    """
    day = F.to_date("attempt_date")
    next_month = F.add_months(F.trunc(day, "month"), 1).cast("timestamp_ntz")
    known, passed = F.col("arrived_at") < next_month, F.col("score") >= pass_mark
    counts = (
        attempt_arrivals(quiz_attempt, attempt_delivery).where("arrived_at is not null")
        .groupBy(cohort_label(day).alias("month"))
        .agg(F.count_if(known).alias("closed_attempts"), F.count("*").alias("final_attempts"),
             F.count_if(known & passed).alias("closed_passed"), F.count_if(passed).alias("final_passed")))
    return counts.select(
        "month", "closed_attempts", "final_attempts",
        exact_pct("closed_passed", "closed_attempts").alias("closed_pass_pct"),
        exact_pct("final_passed", "final_attempts").alias("final_pass_pct")).orderBy("month")


def lateness_limit_loss(
    quiz_attempt: DataFrame, attempt_delivery: DataFrame, limits: tuple[int, ...] = LATENESS_LIMITS
) -> DataFrame:
    """Deliveries that a stream would drop under each lateness limit, replayed in arrival order.

    A delivery is late if its attempt is older than the newest attempt before it by more than
    the limit. That maximum is carried from one range of arrivals to the next.
    """
    attempts = unique_attempts(quiz_attempt.select("attempt_id", "attempt_date")).where("attempt_date is not null")
    arrivals = attempt_delivery.where("arrived_at is not null").join(attempts, "attempt_id")
    replay = highest_before(
        arrivals.select("arrived_at", "delivery_id", "attempt_date"), "attempt_date", ["arrived_at", "delivery_id"], "newest")
    late = [F.count_if(F.col("attempt_date") < F.col("newest") - F.make_dt_interval(hours=F.lit(h))) for h in limits]
    counts = replay.agg(
        F.count("*").alias("deliveries"),
        F.array(*[F.struct(F.lit(h).alias("limit_hours"), n.alias("late_deliveries")) for h, n in zip(limits, late)]).alias("by_limit"))
    return counts.select("deliveries", F.inline("by_limit")).select(
        "limit_hours", "deliveries", "late_deliveries",
        exact_pct("late_deliveries", "deliveries", scale=2).alias("late_pct")).orderBy("limit_hours")
