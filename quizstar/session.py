"""Session-level helpers: shared checkpoint folder and fresh run locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the SparkContext uses it.

    The folder comes from the session (``spark.checkpoint.dir`` or one already set on
    the context). Only a local-mode session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for checkpoints and runs"
            )
        configured = tempfile.mkdtemp(prefix="quizstar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Shared folder for warehouse runs and job state, beside the checkpoints.

    ``spark.quizstar.work.dir`` overrides it; the default is a ``quizstar`` folder
    under the configured ``spark.checkpoint.dir`` (stable across sessions, on storage
    every executor can reach), or under the context's scratch checkpoint folder.
    """
    configured = spark.conf.get("spark.quizstar.work.dir", None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/quizstar"
    return checkpoint_dir(spark) + "/quizstar"


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, never used folder name for one run of a job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return a reader of it.

    Unlike ``checkpoint()``, which keeps the originating logical plan attached, the
    re-read table starts a new plan. Iterative jobs that feed a state back into the
    next step twice (history and current rows, or two parameter blocks) need this,
    or each step's plan would double in size.
    """
    spark = df.sparkSession
    location = fresh_location(spark, kind)
    df.write.parquet(location)
    return spark.read.parquet(location)


#: Rows that one task groups or sorts at a time in the widest steps over the attempt feed.
ROWS_PER_TASK = 500_000


def partitions_for(df: DataFrame) -> int:
    """How many partitions to deal ``df`` out to, so that a task's share doesn't grow with the table.

    Left to itself Spark sizes partitions by their compressed bytes, which says little about
    the memory that their rows take once a task groups them. Small tables use every core.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


@contextmanager
def shuffles_for(table: DataFrame) -> Iterator[None]:
    """Inside the block, jobs shuffle into enough partitions for the rows of ``table``.

    A fixed number of partitions would make every sort and every group's task grow with the
    table until it spills. Adaptive execution joins partitions that turn out small, and finds a
    key that stands out only among small ones. Lazy results must be written inside the block.
    """
    spark, setting = table.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), partitions_for(table))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def ship_code_by_value() -> None:
    """Send this package's Python functions to tasks by value.

    Pandas UDFs and stateful stream functions defined here then work on executors
    where the package is not installed (e.g. a notebook session or local runs).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["quizstar"])
