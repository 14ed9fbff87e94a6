"""Declared schemas of the platform's source extracts and a validating reader.

Each table is one Parquet dataset named after the table inside a source folder.
Reads use the declared schema so that a file whose columns have other types fails
before any job writes a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_PRICE = T.DecimalType(6, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Column names and types of every source table, in file column order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "category": _schema(("category_id", _B), ("category_name", _S)),
    "skill": _schema(("skill_id", _B), ("skill_name", _S)),
    "instructor": _schema(("instructor_id", _B), ("name", _S)),
    "student": _schema(("student_id", _B), ("name", _S), ("signup_date", T.DateType())),
    "course": _schema(
        ("course_id", _B), ("title", _S), ("category_id", _B), ("instructor_id", _B),
        ("price", _PRICE),
    ),
    "course_snapshot": _schema(
        ("snapshot_date", T.DateType()), ("course_id", _B), ("title", _S),
        ("category_id", _B), ("instructor_id", _B), ("price", _PRICE),
    ),
    "course_module": _schema(("module_id", _B), ("course_id", _B), ("sequence", _I)),
    "quiz": _schema(("quiz_id", _B), ("module_id", _B), ("title", _S), ("max_score", _I)),
    "course_skill_tag": _schema(("course_id", _B), ("skill_id", _B)),
    "enrollment": _schema(
        ("enrollment_id", _B), ("student_id", _B), ("course_id", _B),
        ("enrolled_at", T.TimestampNTZType()),
    ),
    "quiz_attempt": _schema(
        ("attempt_id", _B), ("student_id", _B), ("quiz_id", _B),
        ("attempt_date", T.TimestampNTZType()), ("score", _I),
        ("time_spent_seconds", _I), ("attempt_number", _I),
    ),
}

# The receiving side's log of the attempt feed, kept apart from the platform's own tables.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "attempt_delivery": _schema(("delivery_id", _B), ("attempt_id", _B), ("arrived_at", T.TimestampNTZType())),
}

# Columns each extract guarantees to be filled; everything else may hold NULL.
SOURCE_NOT_NULL: dict[str, frozenset[str]] = {
    "category": frozenset({"category_id"}),
    "skill": frozenset({"skill_id"}),
    "instructor": frozenset({"instructor_id", "name"}),
    "student": frozenset({"student_id", "name", "signup_date"}),
    "course": frozenset({"course_id", "title", "price"}),
    "course_snapshot": frozenset({"snapshot_date", "course_id", "title", "price"}),
    "course_module": frozenset({"module_id", "course_id"}),
    "quiz": frozenset({"quiz_id"}),
    "course_skill_tag": frozenset({"course_id", "skill_id"}),
    "enrollment": frozenset({"enrollment_id", "student_id", "enrolled_at"}),
    "quiz_attempt": frozenset(
        {"attempt_id", "student_id", "quiz_id", "score", "time_spent_seconds", "attempt_number"}
    ),
}


class SourceSchemaError(ValueError):
    """A source file's columns do not have the declared types."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table and check its file schema against the declaration.

    The check compares the Parquet footer schema (no data is scanned); the returned
    DataFrame is read with the declared schema so scans prune and push filters.
    """
    declared = (SOURCE_SCHEMAS | FEED_SCHEMAS)[name]
    path = table_path(source_dir, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (found[f.name].simpleString() if f.name in found else "no such column")
        for f in declared.fields
        if found.get(f.name) != f.dataType
    ]
    if wrong:
        raise SourceSchemaError(f"{name}: " + "; ".join(wrong))
    return spark.read.schema(declared).parquet(path)


def stored_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """``table_name`` of every declared source table found in the folder, with or without rows.

    Spark lists the files, so any storage that it reads works; contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(source_dir, "*"))
    name = F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1)
    return files.select(name.alias("table_name")).distinct().where(F.col("table_name").isin(*SOURCE_SCHEMAS, *FEED_SCHEMAS))


@dataclass(frozen=True)
class SourceTables:
    """The platform's source extracts as DataFrames."""

    category: DataFrame
    skill: DataFrame
    instructor: DataFrame
    student: DataFrame
    course: DataFrame
    course_snapshot: DataFrame
    course_module: DataFrame
    quiz: DataFrame
    course_skill_tag: DataFrame
    enrollment: DataFrame
    quiz_attempt: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}


def source_tables(spark: SparkSession, source_dir: str) -> SourceTables:
    """All eleven source extracts of one folder, each schema-checked."""
    return SourceTables(**{name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})
