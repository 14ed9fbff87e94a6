"""Data checks: keys, references, column rules, profiles and load reconciliation.

Parquet enforces no primary key, foreign key or NOT NULL, so these jobs do. Each
check returns counts (zeros included) and never collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizstar.plans.catalog import unique_attempts
from quizstar.plans.warehouse import Warehouse
from quizstar.session import partitions_for
from quizstar.sources.tables import SOURCE_NOT_NULL, SOURCE_SCHEMAS, SourceTables

def _n():
    return F.count(F.lit(1))

PRIMARY_KEYS = {
    "dim_student": "student_key",
    "dim_instructor": "instructor_key",
    "dim_quiz": "quiz_key",
    "dim_course": "course_key",
    "dim_date": "date_key",
    "fact_quiz_attempt": "attempt_key",
}

# Name patterns of the warehouse's tables in a database that also holds the source tables.
WAREHOUSE_PATTERNS = ("dim_%", "fact_%")

# Fact column -> dimension it references (the dimension's key has the same name).
FOREIGN_KEYS = {
    "student_key": "dim_student",
    "course_key": "dim_course",
    "instructor_key": "dim_instructor",
    "quiz_key": "dim_quiz",
    "date_key": "dim_date",
}

# Warehouse columns allowed to hold NULL; every other column is required.
NULLABLE = {("dim_quiz", "module_number"), ("dim_course", "category"), ("dim_course", "end_date")}

# Character limits of the warehouse's bounded text columns.
MAX_LENGTH = {
    ("dim_student", "name"): 100,
    ("dim_student", "signup_cohort"): 7,
    ("dim_instructor", "name"): 100,
    ("dim_quiz", "quiz_title"): 200,
    ("dim_course", "title"): 200,
    ("dim_course", "category"): 100,
}

CHECK_SCHEMA = "table_name string, check_name string, violations bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _unpivot(agg_row: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Turn one aggregate row with a column per check into (table, check, count) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("long").alias("v"))
                      for n in names])
    return agg_row.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), F.col("p.check_name").alias("check_name"),
        F.coalesce(F.col("p.v"), F.lit(0)).alias("violations"),
    )


def check_primary_keys(wh: Warehouse) -> DataFrame:
    """NULL keys plus (k - 1) for every key value found on k > 1 rows, per table."""
    frames = []
    tables = wh.as_dict()
    for table, key in PRIMARY_KEYS.items():
        per = tables[table].groupBy(key).agg(_n().alias("k"))
        agg = per.agg(
            F.sum(F.when(F.col(key).isNull(), F.col("k")).when(F.col("k") > 1, F.col("k") - 1).otherwise(0))
            .alias("primary_key")
        )
        frames.append(_unpivot(agg, table, ["primary_key"]))
    return _union(frames).orderBy("table_name")


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose dimension key is NULL or has no parent row, per dimension."""
    tables = wh.as_dict()
    fact = wh.fact_quiz_attempt
    frames = []
    for col, dim in FOREIGN_KEYS.items():
        parents = tables[dim].select(F.col(PRIMARY_KEYS[dim]).alias(col)).distinct().withColumn("_p", F.lit(1))
        per = fact.groupBy(col).agg(_n().alias("k")).join(parents, col, "left")
        agg = per.agg(F.sum(F.when(F.col("_p").isNull(), F.col("k")).otherwise(0)).alias(f"fk_{dim}"))
        frames.append(_unpivot(agg, "fact_quiz_attempt", [f"fk_{dim}"]))
    return _union(frames)


def column_rules(table: str, df: DataFrame) -> tuple[list[Column], list[str]]:
    """Aggregate expressions and check names for one warehouse table's column rules."""
    exprs, names = [], []
    for c in df.columns:
        if (table, c) not in NULLABLE:
            names.append(f"not_null:{c}")
            exprs.append(F.count_if(F.col(c).isNull()).alias(names[-1]))
    for (t, c), limit in MAX_LENGTH.items():
        if t == table:
            names.append(f"max_length:{c}")
            exprs.append(F.count_if(F.char_length(c) > limit).alias(names[-1]))
    if table == "dim_course":
        price = F.col("price").cast("decimal(38,10)")
        bad = (F.abs(price) >= 10000) | (price != F.round(price, 2))
        names.append("price_range")
        exprs.append(F.count_if(F.col("price").isNotNull() & bad).alias(names[-1]))
    return exprs, names


def check_columns(wh: Warehouse) -> DataFrame:
    """NULLs in required columns, over-long strings and unrepresentable prices."""
    frames = []
    for table, df in wh.as_dict().items():
        exprs, names = column_rules(table, df)
        frames.append(_unpivot(df.agg(*exprs), table, names))
    return _union(frames)


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def matches_none(name: Column, patterns: Sequence[str]) -> Column:
    """True where ``name`` matches none of the LIKE patterns, each of which must match it whole."""
    return reduce(lambda kept, pattern: kept & ~name.like(pattern), patterns, F.lit(True))


def list_source_tables(catalog: DataFrame, exclude_like: Sequence[str] = WAREHOUSE_PATTERNS) -> DataFrame:
    """Names in a catalog (``table_name``) that holds source and warehouse tables, without the latter.

    In a pattern ``%`` stands for any text and ``_`` for any single character, so the default
    patterns also leave out a table named ``dimension``. Tables without rows are listed.
    """
    return catalog.where(matches_none(F.col("table_name"), exclude_like)).select("table_name").distinct().orderBy("table_name")


def profile_tables(src: SourceTables, exclude_like: Sequence[str] = ()) -> DataFrame:
    """Per source column: declared type, nullability, row count and NULL count.

    Tables whose names match a pattern of ``exclude_like`` are left out before any is read.
    """
    spark = src.category.sparkSession
    names = spark.createDataFrame([(t,) for t in SOURCE_SCHEMAS], "table_name string")
    wanted = {r[0] for r in list_source_tables(names, exclude_like).collect()} if exclude_like else set(SOURCE_SCHEMAS)
    frames = []
    for table, df in src.as_dict().items():
        if table not in wanted:
            continue
        schema = SOURCE_SCHEMAS[table]
        cols = [f.name for f in schema.fields]
        agg = df.agg(_n().alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        entries = F.array(*[
            F.struct(
                F.lit(i + 1).alias("ordinal_position"), F.lit(f.name).alias("column_name"),
                F.lit(_type_name(f.dataType)).alias("data_type"),
                F.lit("NO" if f.name in SOURCE_NOT_NULL[table] else "YES").alias("is_nullable"),
                F.col(f.name).cast("long").alias("null_count"),
            )
            for i, f in enumerate(schema.fields)
        ])
        frames.append(agg.select(F.col("_rows").cast("long").alias("row_count"), F.explode(entries).alias("e")).select(
            F.lit(table).alias("table_name"), "e.ordinal_position", "e.column_name", "e.data_type",
            "e.is_nullable", "row_count", "e.null_count",
        ))
    return _union(frames).orderBy("table_name", "ordinal_position")


# Outcomes of the fact load for one source attempt, in the order they are tested.
RECONCILE_OUTCOMES = (
    "dropped_no_quiz", "dropped_no_module", "dropped_no_course", "dropped_no_version", "duplicated", "loaded",
)


def reconcile_fact(src: SourceTables, dim_course: DataFrame) -> DataFrame:
    """Classify every source attempt row by what the fact load does with it.

    Attempts are first counted per (quiz_id, date); the quiz path and the number of
    course versions valid on that date are resolved once per such pair.
    """
    per = src.quiz_attempt.groupBy("quiz_id", F.to_date("attempt_date").alias("d")).agg(_n().alias("k"))
    path = (
        src.quiz.select("quiz_id", "module_id")
        .join(src.course_module.select("module_id", "course_id", F.lit(1).alias("_m")), "module_id", "left")
        .join(src.course.select("course_id", F.lit(1).alias("_c")), "course_id", "left")
        .select("quiz_id", "course_id", "_m", "_c", F.lit(1).alias("_q"))
    )
    with_path = per.join(path, "quiz_id", "left")
    v = dim_course.select("course_id", "effective_date", "end_date")
    a, b = with_path.alias("a"), v.alias("b")
    cond = [
        F.col("a.course_id") == F.col("b.course_id"),
        F.col("a._c").isNotNull(),
        F.col("a.d") >= F.col("b.effective_date"),
        F.col("b.end_date").isNull() | (F.col("a.d") <= F.col("b.end_date")),
    ]
    matched = a.join(b, cond, "left").groupBy("a.quiz_id", "a.d", "a.k", "a._q", "a._m", "a._c").agg(
        F.count("b.effective_date").alias("versions")
    )
    outcome = (
        F.when(F.col("_q").isNull(), "dropped_no_quiz")
        .when(F.col("_m").isNull(), "dropped_no_module")
        .when(F.col("_c").isNull(), "dropped_no_course")
        .when(F.col("versions") == 0, "dropped_no_version")
        .when(F.col("versions") > 1, "duplicated")
        .otherwise("loaded")
    )
    counts = matched.groupBy(outcome.alias("outcome")).agg(F.sum("k").alias("attempts"))
    spark = src.quiz_attempt.sparkSession
    labels = spark.createDataFrame([(o, i) for i, o in enumerate(RECONCILE_OUTCOMES)], "outcome string, pos int")
    return labels.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "pos"
    ).orderBy("pos").drop("pos")


def audit_scd2(dim: DataFrame, key: str = "course_id", surrogate: str = "course_key") -> DataFrame:
    """Members without exactly one current row, empty intervals, overlaps and gaps.

    Overlapping pairs are counted with a sweep instead of a self-join: ordering a
    member's non-empty versions by start, version i overlaps every earlier version
    except those that ended before it started, so the pair count is the sum of
    (position - 1 - versions ended before its start).
    """
    current = dim.groupBy(key).agg(F.count_if(F.col("is_current")).alias("c")).agg(
        F.count_if(F.col("c") != 1).alias("v")
    ).select(F.lit("current_not_one").alias("check_name"), "v")
    empty = dim.agg(F.count_if(F.col("end_date") < F.col("effective_date")).alias("v")).select(
        F.lit("empty_interval").alias("check_name"), "v"
    )
    live = dim.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("effective_date")))
    starts = live.select(key, F.col("effective_date").alias("t"), F.lit(0).alias("kind"), F.col(surrogate).alias("s"))
    ends = live.where(F.col("end_date").isNotNull()).select(
        key, F.col("end_date").alias("t"), F.lit(1).alias("kind"), F.col(surrogate).alias("s")
    )
    sweep_w = Window.partitionBy(key).orderBy("t", "kind", "s").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).select(
        "kind",
        F.coalesce(F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(sweep_w), F.lit(0)).alias("started"),
        F.coalesce(F.sum(F.col("kind")).over(sweep_w), F.lit(0)).alias("ended"),
    )
    overlap = events.where(F.col("kind") == 0).agg(F.sum(F.col("started") - F.col("ended")).alias("v")).select(
        F.lit("overlap").alias("check_name"), "v"
    )
    w = Window.partitionBy(key).orderBy("effective_date", surrogate)
    gaps = live.select(
        "effective_date", F.lag("end_date").over(w).alias("prev_end")
    ).agg(F.count_if(F.col("effective_date") > F.date_add(F.col("prev_end"), 1)).alias("v")).select(
        F.lit("gap").alias("check_name"), "v"
    )
    return _union([current, empty, overlap, gaps]).select(
        "check_name", F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations")
    )


# Every reference among the source tables: (child table, column, parent table, column).
SOURCE_RELATIONS = (
    ("course", "category_id", "category", "category_id"),
    ("course", "instructor_id", "instructor", "instructor_id"),
    ("course_snapshot", "category_id", "category", "category_id"),
    ("course_snapshot", "instructor_id", "instructor", "instructor_id"),
    ("course_module", "course_id", "course", "course_id"),
    ("quiz", "module_id", "course_module", "module_id"),
    ("course_skill_tag", "course_id", "course", "course_id"),
    ("course_skill_tag", "skill_id", "skill", "skill_id"),
    ("enrollment", "student_id", "student", "student_id"),
    ("enrollment", "course_id", "course", "course_id"),
    ("quiz_attempt", "student_id", "student", "student_id"),
    ("quiz_attempt", "quiz_id", "quiz", "quiz_id"),
)


def source_orphan_check(src: SourceTables) -> DataFrame:
    """Per source relation: child rows, NULL references and references to no parent."""
    tables = src.as_dict()
    frames = []
    for child, ccol, parent, pcol in SOURCE_RELATIONS:
        refs = tables[child].groupBy(F.col(ccol).alias("_ref")).agg(_n().alias("k"))
        parents = tables[parent].select(F.col(pcol).alias("_ref")).distinct().withColumn("_p", F.lit(1))
        agg = refs.join(parents, "_ref", "left").agg(
            F.sum("k").alias("child_rows"),
            F.sum(F.when(F.col("_ref").isNull(), F.col("k")).otherwise(0)).alias("null_refs"),
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_p").isNull(), F.col("k")).otherwise(0)).alias(
                "orphan_rows"
            ),
        )
        frames.append(agg.select(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("child_rows", "null_refs", "orphan_rows")],
        ))
    return _union(frames)


def duplicate_attempts(quiz_attempt: DataFrame) -> DataFrame:
    """attempt_ids delivered more than once and their number of copies."""
    return (
        quiz_attempt.groupBy("attempt_id").agg(_n().alias("copies"))
        .where(F.col("copies") > 1)
        .select("attempt_id", F.col("copies").cast("long").alias("copies"))
        .orderBy("attempt_id")
    )


def attempt_number_gaps(quiz_attempt: DataFrame) -> DataFrame:
    """(student, quiz) pairs whose unique attempts are not numbered exactly 1..n."""
    pair = ["student_id", "quiz_id"]
    rows = (
        quiz_attempt.select("student_id", "quiz_id", "attempt_id", "attempt_number")
        .repartition(partitions_for(quiz_attempt), *pair)
        .dropDuplicates(["student_id", "quiz_id", "attempt_id"])
    )
    per = rows.groupBy(*pair).agg(
        _n().alias("attempts"), F.min("attempt_number").alias("min_number"),
        F.max("attempt_number").alias("max_number"),
        F.countDistinct("attempt_number").alias("distinct_numbers"),
    )
    ok = (F.col("min_number") == 1) & (F.col("max_number") == F.col("attempts")) & (
        F.col("distinct_numbers") == F.col("attempts")
    )
    return per.where(~ok).select(
        *pair, F.col("attempts").cast("long").alias("attempts"),
        F.col("min_number").cast("int").alias("min_number"), F.col("max_number").cast("int").alias("max_number"),
        F.col("distinct_numbers").cast("long").alias("distinct_numbers"),
    ).orderBy(*pair)


# Date classes of an attempt, in the order they are tested.
DATE_ANOMALIES = ("null_date", "before_initial_date", "before_signup", "unknown_student", "ok")


def attempt_date_anomalies(quiz_attempt: DataFrame, student: DataFrame, initial_date: str = "2000-01-01") -> DataFrame:
    """Classify unique attempts: missing date, before the initial date or signup, unknown student."""
    per = unique_attempts(quiz_attempt).groupBy("student_id", F.to_date("attempt_date").alias("d")).agg(
        _n().alias("k")
    )
    joined = per.join(student.select("student_id", "signup_date", F.lit(1).alias("_s")), "student_id", "left")
    cls = (
        F.when(F.col("d").isNull(), "null_date")
        .when(F.col("d") < F.lit(initial_date).cast("date"), "before_initial_date")
        .when(F.col("d") < F.col("signup_date"), "before_signup")
        .when(F.col("_s").isNull(), "unknown_student")
        .otherwise("ok")
    )
    counts = joined.groupBy(cls.alias("anomaly")).agg(F.sum("k").alias("attempts"))
    spark = quiz_attempt.sparkSession
    labels = spark.createDataFrame([(a, i) for i, a in enumerate(DATE_ANOMALIES)], "anomaly string, pos int")
    return labels.join(counts, "anomaly", "left").select(
        "anomaly", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "pos"
    ).orderBy("pos").drop("pos")
