"""The history warehouse: five dimensions and the fact built from the source extracts.

``build_history_warehouse`` assembles the star schema with the course dimension
replayed over every quarterly extract, so each attempt carries the course version that
was valid on its date. ``history_warehouse`` publishes that star schema on shared
storage once per set of source files and hands out DataFrames reading it, so reports
never rebuild the load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizstar.operators.scd2 import DEFAULT_INITIAL_DATE
from quizstar.plans.loads import (
    course_history_replay,
    load_dim_date,
    load_dim_instructor,
    load_dim_quiz,
    load_dim_student,
    load_fact_quiz_attempt,
)
from quizstar.session import work_root
from quizstar.sources.tables import SOURCE_SCHEMAS, SourceTables, source_tables
from quizstar.sources.warehouse_store import publish, read_published

WAREHOUSE_TABLES = (
    "dim_student", "dim_instructor", "dim_quiz", "dim_date", "dim_course", "fact_quiz_attempt",
)


@dataclass(frozen=True)
class Warehouse:
    """The six star-schema tables."""

    dim_student: DataFrame
    dim_instructor: DataFrame
    dim_quiz: DataFrame
    dim_date: DataFrame
    dim_course: DataFrame
    fact_quiz_attempt: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def build_history_warehouse(
    src: SourceTables, initial_date: dt.date = DEFAULT_INITIAL_DATE
) -> Warehouse:
    """Star schema with the course history replayed over all extracts."""
    dim_course = course_history_replay(src.course_snapshot, src.category, initial_date)
    return Warehouse(
        dim_student=load_dim_student(src.student),
        dim_instructor=load_dim_instructor(src.instructor),
        dim_quiz=load_dim_quiz(src.quiz, src.course_module),
        dim_date=load_dim_date(src.quiz_attempt),
        dim_course=dim_course,
        fact_quiz_attempt=load_fact_quiz_attempt(
            src.quiz_attempt, src.quiz, src.course_module, src.course, dim_course
        ),
    )


def write_warehouse(wh: Warehouse, location: str) -> Warehouse:
    """Write every table as Parquet under ``location`` and return readers of them."""
    spark = wh.fact_quiz_attempt.sparkSession
    for name, df in wh.as_dict().items():
        df.write.mode("errorifexists").parquet(f"{location}/{name}")
    return read_warehouse(spark, location)


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    return Warehouse(**{n: spark.read.parquet(f"{location}/{n}") for n in WAREHOUSE_TABLES})


def _code_fingerprint() -> str:
    """Hash of this package's Python sources, so a changed pipeline never reuses a build."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha256()
    for root, _, files in sorted(os.walk(package)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(root, f), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Identity of a source folder's table files (path, size, modification time) and of the
    code that builds the warehouse.

    Spark lists the files, so any storage that it reads works; contents are not read.
    """
    tables = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in sorted(SOURCE_SCHEMAS)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    listed = files.select("path", "length", F.unix_micros("modificationTime").alias("changed")).collect()
    parts = [_code_fingerprint(), *sorted(f"{f.path}:{f.length}:{f.changed}" for f in listed)]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def history_root(spark: SparkSession, source_dir: str) -> str:
    """Where the history warehouse of these source files is published."""
    return f"{work_root(spark)}/history-warehouse/{source_fingerprint(spark, source_dir)}"


_BUILT: dict[tuple[int, str], Warehouse] = {}


def history_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The history warehouse of ``source_dir``, built once and then read back.

    The build is published under the shared work folder, keyed by the source files'
    fingerprint, with the run log as its completion marker; later sessions over the
    same unchanged files read it instead of rebuilding. A build that stopped midway
    has no log row and is ignored.
    """
    root = history_root(spark, source_dir)
    cache_key = (id(spark), root)
    if cache_key in _BUILT:
        return _BUILT[cache_key]
    published = read_published(spark, root, WAREHOUSE_TABLES)
    if published is None:
        built = build_history_warehouse(source_tables(spark, source_dir))
        publish(spark, root, built.as_dict(), lambda staged: [])
        published = read_published(spark, root, WAREHOUSE_TABLES)
    wh = Warehouse(**published)
    _BUILT[cache_key] = wh
    return wh
