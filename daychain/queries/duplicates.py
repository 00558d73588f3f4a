"""Queries that deduplicate resubmitted reports or evaluate deduplication rules."""

from pyspark.sql import DataFrame, SparkSession

from daychain import schemas
from daychain.operators import duplicates
from daychain.operators.duplicates import NEWEST_FIRST, RESUBMISSION_KEYS
from daychain.operators.extraction import dedup_metadata
from daychain.operators.lineage import compare_grouping_rules
from daychain.plans import dedup
from daychain.queries.parameters import (
    TEXT_EXPORT_DAY,
    TEXT_EXPORT_LOOKBACK,
    TEXT_EXPORT_RANGE,
)
from daychain.sources.scratch import materialize, new_scratch_path
from daychain.sources.tables import load_table
from daychain.sources.text import split_lines


def export_dedup_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line of the text export with its extracted fields, including invalid lines."""
    return dedup.write_metadata(
        _line_metadata(spark, data_dir), new_scratch_path(spark, "dedup")
    )


def duplicate_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the size of each duplicate group in the text export, in descending order."""
    sizes = materialize(duplicates.group_sizes(_line_metadata(spark, data_dir)))
    dedup.write_group_sizes(sizes, new_scratch_path(spark, "dedup"))
    return sizes


def dedup_keep_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by anchor checksum only, keeping the latest report in each group."""
    latest = duplicates.survivors(
        _line_metadata(spark, data_dir), ["checksum"], NEWEST_FIRST
    )
    return latest.selectExpr(
        "checksum", "id", "this_code", "ndays", "val", "cnt - 1 AS removed"
    )


def dedup_custom_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each stored history to reports at least a week apart, using a Python selector."""
    lineage = load_table(spark, data_dir, "archive_lineage")
    return duplicates.downsample_histories(lineage, min_gap_days=7)


def dedup_keep_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reports on each stored history's Pareto frontier of date and length."""
    return duplicates.pareto_frontier_reports(
        load_table(spark, data_dir, "archive_lineage")
    )


def grouping_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what each of five grouping rules would keep and remove."""
    return compare_grouping_rules(load_table(spark, data_dir, "archive_lineage"))


def dedup_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two weeks of the store and return the deduplicated reports with their group sizes."""
    scratch_dir = new_scratch_path(spark, "dedup")
    deduplicated, _ = dedup.dedup_workflow(
        load_table(spark, data_dir, "report_cells"),
        *TEXT_EXPORT_RANGE,
        start_date=TEXT_EXPORT_DAY,
        as_of=TEXT_EXPORT_DAY,
        export=f"{scratch_dir}/raw",
        output=f"{scratch_dir}/clean",
    )
    return deduplicated.select(*RESUBMISSION_KEYS, "chosen_date", "cnt", "id", "val")


def _line_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = split_lines(load_table(spark, data_dir, "export_lines"), schemas.REPORTS)
    return dedup_metadata(reports, TEXT_EXPORT_LOOKBACK)
