"""Queries for day fingerprints and the reports that share them."""

from pyspark.sql import DataFrame, SparkSession

from daychain.operators import fingerprints
from daychain.sources.tables import load_table


def day_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each active day in the raw export and count the reports that contain it."""
    return fingerprints.count_reports_per_day(
        load_table(spark, data_dir, "raw_reports")
    )


def best_report_per_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked report for each fingerprint that occurs more than once."""
    return fingerprints.best_reports(load_table(spark, data_dir, "archive_days"))


def enumerate_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reports in each fingerprint group from best to worst, regardless of group size."""
    return fingerprints.rank_reports_per_fingerprint(
        load_table(spark, data_dir, "archive_days")
    )


def shared_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day rows shared by multiple reports, with the report count for each."""
    return fingerprints.shared_days(load_table(spark, data_dir, "archive_days"))


def unlinked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that share no active day with any other report."""
    return fingerprints.unlinked_reports(load_table(spark, data_dir, "archive_days"))


def fingerprint_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the number of reports per fingerprint."""
    return fingerprints.group_histogram(load_table(spark, data_dir, "archive_days"))


def hot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most widely shared fingerprints, to detect cloned images and false matches."""
    return fingerprints.hot_fingerprints(
        load_table(spark, data_dir, "archive_days"), limit=100
    )
