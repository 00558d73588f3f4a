"""Queries that export and reload the upload store and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from daychain import schemas
from daychain.functions.dates import DAY_MS, midnight_ms
from daychain.operators import snapshots
from daychain.plans import exports, handover
from daychain.queries.parameters import (
    FULL_EXPORT_RANGE,
    MAX_DAYS_LATE,
    MAX_FILE_BYTES,
    NEW_BATCH_DAY,
    SLICE_DAYS,
    SLICE_START,
    TEXT_EXPORT_RANGE,
)
from daychain.sources.scratch import new_scratch_path
from daychain.sources.store import flag_cells, read_store
from daychain.sources.tables import load_table, table_path
from daychain.sources.text import read_typed_text, write_typed_text


def snapshot_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw upload for each id within a two-week range."""
    return snapshots.newest_cells(
        load_table(spark, data_dir, "report_cells"), *TEXT_EXPORT_RANGE
    )


def export_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two weeks of the store as compressed text for the deduplication job."""
    cells = load_table(spark, data_dir, "report_cells")
    return exports.export_text(
        cells, *TEXT_EXPORT_RANGE, new_scratch_path(spark, "text-export")
    )


def export_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as SequenceFiles for the lineage and all-days jobs."""
    cells = load_table(spark, data_dir, "report_cells")
    return exports.export_sequence_files(
        cells, *FULL_EXPORT_RANGE, new_scratch_path(spark, "export")
    )


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole store in time slices over two runs, the second resuming from the first."""
    cells = load_table(spark, data_dir, "report_cells")
    output = new_scratch_path(spark, "backfill")
    exports.backfill(cells, SLICE_START, SLICE_DAYS, output, max_slices=3)
    exports.backfill(cells, SLICE_START, SLICE_DAYS, output)
    return exports.read_backfill(spark, output)


def partition_report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the store by day, export two weeks to size-capped files, and flag exported rows."""
    cells = load_table(spark, data_dir, "report_cells")
    scratch_dir = new_scratch_path(spark, "store")
    output_paths = f"{scratch_dir}/cells", f"{scratch_dir}/export"
    return exports.store_workflow(
        cells, *TEXT_EXPORT_RANGE, MAX_FILE_BYTES, *output_paths
    )


def append_late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an overlapping delivery to pick up late-arriving uploads, and flag the added rows."""
    cells = load_table(spark, data_dir, "report_cells")
    store_path = new_scratch_path(spark, "store")
    cutoff_ms = midnight_ms(NEW_BATCH_DAY)
    exports.partition_store(snapshots.cells_between(cells, None, cutoff_ms), store_path)
    delivery = snapshots.cells_between(cells, cutoff_ms - MAX_DAYS_LATE * DAY_MS, None)
    added = exports.append_uploads(delivery, store_path)
    return flag_cells(read_store(spark, store_path), added, "added")


def reload_text_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lineage table as text and read it back using its schema sidecar file."""
    output = new_scratch_path(spark, "typed-text")
    write_typed_text(load_table(spark, data_dir, "archive_lineage"), output)
    return read_typed_text(spark, output)


def reload_nested_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the warehouse table through text, preserving its nested add-on arrays."""
    output = new_scratch_path(spark, "nested-text")
    write_typed_text(load_table(spark, data_dir, "archive_wide"), output)
    return read_typed_text(spark, output)


def reload_exact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all uploads through text, preserving every payload exactly."""
    source = table_path(data_dir, "report_cells")
    text_path = new_scratch_path(spark, "exact-text")
    handover.table_to_text(spark, source, schemas.CELLS, text_path, codec="snappy")
    return handover.text_to_table(
        spark, text_path, new_scratch_path(spark, "cells")
    ).rows


def overwrite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval during which each upload was the current payload for its id."""
    return snapshots.overwrite_history(load_table(spark, data_dir, "report_cells"))
