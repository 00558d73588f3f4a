"""Queries for daily activity in the raw export."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daychain.operators import activity
from daychain.plans.lineage import match_runs
from daychain.plans.reports import crash_report, export_sessions, search_report
from daychain.queries.parameters import (
    FULL_EXPORT_DAY,
    FULL_EXPORT_LOOKBACK,
    TEXT_EXPORT_DAY,
)
from daychain.sources.parquet import write_parquet
from daychain.sources.scratch import new_scratch_path
from daychain.sources.tables import load_table


def activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's window days and anchor, using the text export's start date."""
    lookback = replace(FULL_EXPORT_LOOKBACK, start_date=TEXT_EXPORT_DAY)
    return activity.activity_windows(
        load_table(spark, data_dir, "raw_reports"), lookback
    )


def lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts of anchored reports and histories across lookback lengths."""
    reports = load_table(spark, data_dir, "raw_reports")
    return activity.compare_lookbacks(
        reports, FULL_EXPORT_LOOKBACK, lengths=[30, 60, 90, 180]
    )


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active client and session counts per day, counting duplicate days once."""
    reports = load_table(spark, data_dir, "raw_reports")
    return activity.daily_active_clients(reports, FULL_EXPORT_DAY)


def merge_client_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one merged record per history, preserving the days from all its copies."""
    reports = load_table(spark, data_dir, "raw_reports")
    merged = activity.merge_histories(reports, FULL_EXPORT_LOOKBACK)
    return write_parquet(merged, new_scratch_path(spark, "histories"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of the cleaned histories, in cohorts by first active week."""
    reports = load_table(spark, data_dir, "raw_reports")
    return activity.retention_cohorts(reports, FULL_EXPORT_LOOKBACK)


def match_histories_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the histories as of the text export to those as of the full export."""
    reports = load_table(spark, data_dir, "raw_reports")
    output = new_scratch_path(spark, "matches")
    return match_runs(
        reports, TEXT_EXPORT_DAY, FULL_EXPORT_DAY, FULL_EXPORT_DAY, output
    )


def export_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per browser session, counting duplicate days once."""
    reports = load_table(spark, data_dir, "raw_reports")
    return export_sessions(
        reports, FULL_EXPORT_DAY, new_scratch_path(spark, "sessions")
    )


def weekly_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per usage hour by week, channel and OS from the cleaned histories."""
    reports = load_table(spark, data_dir, "raw_reports")
    return crash_report(
        reports, FULL_EXPORT_DAY, FULL_EXPORT_DAY, new_scratch_path(spark, "crashes")
    )


def search_engine_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search engine's share by month and country from the cleaned histories."""
    reports = load_table(spark, data_dir, "raw_reports")
    return search_report(
        reports, FULL_EXPORT_DAY, FULL_EXPORT_DAY, new_scratch_path(spark, "searches")
    )
