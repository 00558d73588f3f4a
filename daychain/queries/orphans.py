"""Queries for orphans: reports superseded by a higher-ranked report on at least one day."""

from pyspark.sql import DataFrame, SparkSession

from daychain.operators import cleanup, clients, orphans, regressions
from daychain.operators.skew import shuffle_tasks
from daychain.plans import all_days
from daychain.queries.parameters import (
    FULL_EXPORT_LOOKBACK,
    FULL_EXPORT_RANGE,
    NEW_BATCH_DAY,
)
from daychain.sources.scratch import new_scratch_path
from daychain.sources.tables import load_table, table_path


def all_days_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store, fingerprint every active day, and list the orphans."""
    cells = load_table(spark, data_dir, "report_cells")
    return all_days.all_days_workflow(
        cells, *FULL_EXPORT_RANGE, new_scratch_path(spark, "all-days")
    )


def orphan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored report that is superseded on at least one shared day."""
    source = table_path(data_dir, "archive_days")
    return all_days.find_orphans(spark, source, new_scratch_path(spark, "orphans"))


def bucketed_orphan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the day table by fingerprint, and list its orphans without shuffling it again."""
    days_path = new_scratch_path(spark, "days")
    all_days.bucket_days(
        spark, table_path(data_dir, "archive_days"), days_path, shuffle_tasks(spark)
    )
    return all_days.find_orphans(spark, days_path, new_scratch_path(spark, "orphans"))


def delivered_orphan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new day rows to a bucketed table of historical rows, and list orphans across both."""
    source = table_path(data_dir, "archive_days")
    days_path = new_scratch_path(spark, "days")
    is_new = f"thisping >= '{NEW_BATCH_DAY}'"
    for delivery, predicate in enumerate([f"({is_new}) IS NOT TRUE", is_new]):
        all_days.deliver_days(
            spark, source, days_path, delivery, shuffle_tasks(spark), where=predicate
        )
    return all_days.find_orphans(spark, days_path, new_scratch_path(spark, "orphans"))


def purge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw export without its orphans."""
    reports = load_table(spark, data_dir, "raw_reports")
    return all_days.purge_orphans(reports, new_scratch_path(spark, "purged"))


def superseded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's superseded days with the superseding report, to audit the orphan list."""
    return orphans.superseded_days(load_table(spark, data_dir, "archive_days"))


def orphan_lost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what superseded each orphan and how many of its days a purge of orphans would lose."""
    return orphans.lost_days(load_table(spark, data_dir, "archive_days"))


def orphan_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orphan rates by version, channel and OS."""
    return orphans.orphan_rates(load_table(spark, data_dir, "archive_days"))


def startup_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect startup time regressions between consecutive builds, excluding orphans."""
    return regressions.startup_regressions(load_table(spark, data_dir, "archive_days"))


def compare_cleanup_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the three cleanup methods on the raw export."""
    reports = load_table(spark, data_dir, "raw_reports")
    return cleanup.compare_methods(reports, FULL_EXPORT_LOOKBACK)


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into clients by shared days, and identify each client's top-ranked report."""
    return clients.client_clusters(load_table(spark, data_dir, "archive_days"))


def final_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each report's chain of superseding reports to its final successor."""
    return clients.final_successors(load_table(spark, data_dir, "archive_days"))


def successor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each superseded report's days with its successor's: equal, subset or divergent."""
    return clients.successor_overlap(load_table(spark, data_dir, "archive_days"))


def non_overlapping_keepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked reports with no overlapping days.

    A report superseded only by dropped reports is retained.
    """
    return clients.select_non_overlapping_reports(
        load_table(spark, data_dir, "archive_days")
    )
