"""Materialize the intermediate results of a long job without accumulating shuffle files."""

from pyspark.sql import DataFrame

from daychain.session import settings
from daychain.sources.scratch import materialize_and_count

# Without this, Spark keeps shuffle files on executor disks until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back."""
    return store_and_count(df)[0]


def store_and_count(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows that match ``condition``."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_count(df, condition)
