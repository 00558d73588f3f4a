"""Approximate queries that trade a little accuracy for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from daychain.operators import estimates
from daychain.sources.parquet import write_parquet
from daychain.sources.scratch import new_scratch_path
from daychain.sources.tables import load_table


def approx_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct histories per country and channel, with totals from stored sketches."""
    sketches = estimates.history_sketches(
        load_table(spark, data_dir, "archive_lineage")
    )
    return estimates.history_counts(
        write_parquet(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_startup_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate startup time percentiles per version, channel and OS."""
    return estimates.startup_percentiles(load_table(spark, data_dir, "archive_days"))


def approx_heavy_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter fingerprints (at least 0.1% of day rows) as a cheap check for skew."""
    return estimates.heavy_fingerprints(
        load_table(spark, data_dir, "archive_days"), share=0.001
    )


def approx_linked_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other reports share a day with each report, without listing all pairs."""
    return estimates.linked_report_counts(load_table(spark, data_dir, "archive_days"))
