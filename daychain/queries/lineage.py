"""Queries for histories, their heads and their forks."""

from pyspark.sql import DataFrame, SparkSession

from daychain.operators import lineage
from daychain.operators.cleanup import head_payloads
from daychain.plans import lineage as lineage_plans
from daychain.queries.parameters import (
    FULL_EXPORT_DAY,
    FULL_EXPORT_LOOKBACK,
    FULL_EXPORT_RANGE,
)
from daychain.sources.parquet import write_parquet
from daychain.sources.scratch import new_scratch_path
from daychain.sources.tables import load_table, table_path


def lineage_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store, extract the history chains, and keep the head of every history."""
    heads = lineage_plans.lineage_workflow(
        load_table(spark, data_dir, "report_cells"),
        *FULL_EXPORT_RANGE,
        start_date=FULL_EXPORT_DAY,
        as_of=FULL_EXPORT_DAY,
        output=new_scratch_path(spark, "lineage"),
    )
    return heads.drop("head_rank")


def head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete report of every stored history."""
    source = table_path(data_dir, "archive_lineage")
    return lineage_plans.find_heads(
        spark, source, new_scratch_path(spark, "heads")
    ).drop("head_rank")


def forked_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep up to three heads per history, preserving forks and dropping older copies."""
    source = table_path(data_dir, "archive_lineage")
    return lineage_plans.find_heads(spark, source, new_scratch_path(spark, "heads"), 3)


def fetch_head_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one full report per history in the raw export, with the copies it represents."""
    heads = head_payloads(
        load_table(spark, data_dir, "raw_reports"), FULL_EXPORT_LOOKBACK
    )
    return write_parquet(heads, new_scratch_path(spark, "head-payloads"))


def map_reports_to_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report to the most complete report that extends its history."""
    return lineage.map_to_heads(load_table(spark, data_dir, "archive_lineage"))


def history_fork_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points where copies of the same history diverge."""
    return lineage.fork_points(load_table(spark, data_dir, "archive_lineage"))


def version_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application version transitions by tracking histories across report ids."""
    return lineage.version_transitions(load_table(spark, data_dir, "archive_lineage"))


def clean_platform_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per OS, channel and version before and after cleanup, with subtotals."""
    return lineage.platform_rollup(load_table(spark, data_dir, "archive_lineage"))


def sample_one_per_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one report per history, uniformly and deterministically."""
    lineage_df = load_table(spark, data_dir, "archive_lineage")
    return lineage.sample_one_per_history(
        lineage_df, ["this_code", "ndays_with_session_data"]
    )


def sample_whole_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of histories, with all their reports, to test cleanup rules."""
    lineage_df = load_table(spark, data_dir, "archive_lineage")
    columns = ["checksum_all", "this_code", "ndays_with_session_data"]
    return lineage.sample_histories(lineage_df, columns, fraction=0.1)
