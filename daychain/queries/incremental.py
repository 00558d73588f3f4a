"""Incremental queries that store a result for historical data, then merge in the new batch."""

from pyspark.sql import DataFrame, SparkSession

from daychain.functions.dates import midnight_ms
from daychain.plans.incremental import ForkedHeads, Heads, Orphans, Snapshot
from daychain.queries.parameters import NEW_BATCH_DAY
from daychain.sources.scratch import new_scratch_path
from daychain.sources.tables import load_table


def upsert_report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new uploads into a stored snapshot of the latest payload per id."""
    snapshot = Snapshot(spark, new_scratch_path(spark, "snapshot"))
    cells = load_table(spark, data_dir, "report_cells")
    return _merge_old_then_new(
        snapshot, cells, "ts_ms", str(midnight_ms(NEW_BATCH_DAY))
    )


def merge_new_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new lineage rows into the stored heads without reprocessing historical rows."""
    heads = Heads(spark, new_scratch_path(spark, "heads"))
    lineage = load_table(spark, data_dir, "archive_lineage")
    merged = _merge_old_then_new(heads, lineage, "this_code", f"{NEW_BATCH_DAY:%Y%m%d}")
    return merged.select(
        "checksum",
        "id",
        "checksum_all",
        "ndays_with_session_data",
        "previous_id",
        "change",
    )


def merge_forked_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new rows into the stored heads, including forks, and return up to three per history."""
    heads = ForkedHeads(spark, new_scratch_path(spark, "heads"))
    lineage = load_table(spark, data_dir, "archive_lineage")
    return _merge_old_then_new(heads, lineage, "this_code", f"{NEW_BATCH_DAY:%Y%m%d}")


def merge_new_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored orphans with new day rows, showing which reports they supersede."""
    orphans = Orphans(spark, new_scratch_path(spark, "orphans"))
    days = load_table(spark, data_dir, "archive_days")
    return _merge_old_then_new(orphans, days, "thisping", f"'{NEW_BATCH_DAY}'")


def _merge_old_then_new(
    target: Snapshot | Heads | ForkedHeads | Orphans,
    df: DataFrame,
    column: str,
    cutoff_sql: str,
) -> DataFrame:
    target.merge(0, df.filter(f"{column} IS NULL OR {column} < {cutoff_sql}"))
    target.merge(1, df.filter(f"{column} >= {cutoff_sql}"))
    return target.read()
