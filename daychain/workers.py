"""Configure the import path and Arrow batch size for Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_PARENT_DIR = str(Path(__file__).resolve().parents[1])

# Several copies of each batch are held outside the JVM heap. Spark's default limit is 64 MiB.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 1024 * 1024


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory on the driver to the workers' ``PYTHONPATH``.

    This is sufficient in local mode, regardless of the working directory. On a cluster, install
    the package or ship it with ``--py-files`` as usual; the extra path entry is harmless.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_PARENT_DIR not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT_DIR])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the bytes per Arrow batch sent to Python workers, unless a limit is already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))
