"""All-or-nothing publishing: checks gate the load, stops leave nothing visible."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quizstar.plans import full_load
from quizstar.plans.warehouse import WAREHOUSE_TABLES
from quizstar.sources.tables import SourceSchemaError, read_source, source_tables
from quizstar.sources.warehouse_store import LoadRejected, LoadStopped, latest_run, read_published


def _root():
    return tempfile.mkdtemp(prefix="wh-") + "/warehouse"


def test_full_load_publishes_six_tables(spark, sf0001):
    root = _root()
    counts = {r[0]: r[1] for r in full_load.warehouse_full_load(source_tables(spark, sf0001), root).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    published = read_published(spark, root, WAREHOUSE_TABLES)
    assert {t: df.count() for t, df in published.items()} == counts


def test_violations_block_publishing_and_keep_the_previous_run(spark, sf0001):
    root = _root()
    src = source_tables(spark, sf0001)
    full_load.warehouse_full_load(src, root)
    before = latest_run(spark, root)
    # Made-up damage for the test: an attempt by a student who does not exist.
    ghost = src.quiz_attempt.limit(1).withColumn("student_id", F.lit(-99).cast("long"))
    dirty = src.__class__(**{**src.as_dict(), "quiz_attempt": src.quiz_attempt.unionByName(ghost)})
    with pytest.raises(LoadRejected, match="fk_dim_student"):
        full_load.warehouse_full_load(dirty, root)
    assert latest_run(spark, root) == before


def test_stopped_loads_stay_invisible_and_restart_completes(spark, sf0001):
    root = _root()
    src = source_tables(spark, sf0001)
    with pytest.raises(LoadStopped):
        full_load.warehouse_full_load(src, root, stop_after=2)
    assert read_published(spark, root, WAREHOUSE_TABLES) is None
    counts = full_load.restart_after_stop(src, root, stops=(1, 4))
    reference = full_load.warehouse_full_load(src, _root())
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, reference.collect()))
    published = read_published(spark, root, WAREHOUSE_TABLES)
    fresh = full_load.build_first_load(src).as_dict()
    for table in WAREHOUSE_TABLES:
        assert sorted(map(tuple, published[table].collect())) == sorted(map(tuple, fresh[table].collect()))


def test_wrong_column_type_fails_before_writing(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([("1", "x")], "category_id string, category_name string").write.parquet(
        f"{folder}/category.parquet"
    )
    with pytest.raises(SourceSchemaError):
        read_source(spark, folder, "category")


def test_incremental_load_matches_a_two_extract_replay(spark, sf0001):
    from quizstar.plans import loads

    src = source_tables(spark, sf0001)
    root = _root()
    counts = {r[0]: r[1] for r in full_load.warehouse_incremental_load(src, root).collect()}
    published = read_published(spark, root, WAREHOUSE_TABLES)
    first, last = src.course_snapshot.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    two = src.course_snapshot.where(F.col("snapshot_date").isin(first, last))
    replay = loads.course_history_replay(two, src.category)
    assert sorted(map(tuple, published["dim_course"].collect())) == sorted(map(tuple, replay.collect()))
    assert counts["dim_student"] == src.student.count()
    assert {t: df.count() for t, df in published.items()} == counts
