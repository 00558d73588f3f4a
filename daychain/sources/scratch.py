"""Store intermediate tables in a shared scratch directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory configured for intermediate data.

    The setting is required on a cluster. A local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='daychain-')}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/daychain/{name}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back to truncate the lineage.

    Parquet is used instead of ``checkpoint()`` because it allows column pruning downstream and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS matches"))
    )
    return materialized_df, observation.get["matches"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed.

    This leaves no files behind, which suits steps that run in every streaming micro-batch.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
