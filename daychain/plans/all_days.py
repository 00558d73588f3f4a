"""Compute a checksum for each active day in an export, and list or remove superseded reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daychain import schemas
from daychain.concurrency import run_concurrently
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.cleanup import classify_for_purge, remove_orphans
from daychain.operators.counters import total_counters
from daychain.operators.extraction import day_metadata, day_rows
from daychain.operators.orphans import orphan_reports, orphans_within_buckets
from daychain.plans.exports import export_sequence_files, read_export
from daychain.plans.lineage import EXPORT_SUFFIX
from daychain.plans.results import Extracted, report_counters
from daychain.sources.buckets import (
    add_delivery,
    has_deliveries,
    is_bucketed,
    read_bucketed,
    read_deliveries,
    write_bucketed,
)
from daychain.sources.parquet import (
    DEFAULT_WRITE_OPTIONS,
    METADATA_WRITE_OPTIONS,
    Storage,
    read_parquet,
    write_parquet,
)
from daychain.sources.scratch import materialize
from daychain.sources.stages import run_stage
from daychain.sources.text import write_text

TABLE_SUFFIX = ".days"
ORPHANS_SUFFIX = "-orphans"
REMOVED_SUFFIX = "-removed"


def export_day_hashes(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: str = "sequence",
    buckets: int | None = None,
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> Extracted:
    """Convert the SequenceFiles or text at ``source`` to Parquet with one row per active day.

    If ``buckets`` is set, the table is bucketed by ``checksum``.
    """
    reports = read_export(spark, source, source_format)
    metadata = materialize(day_metadata(reports, layout=layout, carry=["counters"]))
    if buckets is None:
        days = write_parquet(day_rows(metadata), output, storage)
    else:
        days = write_bucketed(
            day_rows(metadata), output, "checksum", buckets, storage
        ).rows
    return report_counters(days, total_counters(metadata), output)


def bucket_days(
    spark: SparkSession,
    source: str,
    output: str,
    buckets: int,
    *,
    storage: Storage = METADATA_WRITE_OPTIONS,
    by_position: bool = False,
) -> DataFrame:
    """Copy the day table at ``source``, bucketing by ``checksum`` and storing hot keys separately.

    Shuffling once here lets downstream jobs group by ``checksum`` without a shuffle.
    If :func:`deliver_days` wrote the table, only completed deliveries are read.
    """
    if has_deliveries(spark, source):
        days = read_deliveries(spark, source).rows
    else:
        days = read_parquet(spark, source, schemas.DAYS, by_position=by_position)
    return write_bucketed(days, output, "checksum", buckets, storage).rows


def deliver_days(
    spark: SparkSession,
    source: str,
    output: str,
    delivery: int,
    buckets: int,
    *,
    where: str = "true",
    storage: Storage = METADATA_WRITE_OPTIONS,
    by_position: bool = False,
) -> None:
    """Append the day rows at ``source`` to a bucketed table as a numbered delivery.

    Only rows matching the ``where`` predicate are shuffled and written. Running
    :func:`find_orphans` on ``output`` evaluates all deliveries together. Safe to retry if
    interrupted.
    """
    days = read_parquet(spark, source, schemas.DAYS, by_position=by_position)
    add_delivery(days.filter(where), output, delivery, "checksum", buckets, storage)


def find_orphans(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    codec: str = "none",
    by_position: bool = False,
) -> DataFrame:
    """Write the orphans in the day table at ``source`` as text, using its bucketing if available.

    Unlike the text output, the returned DataFrame distinguishes nulls from empty strings.
    """
    orphans = materialize(_stored_orphans(spark, source, by_position))
    write_text(orphans, output, codec=codec)
    return orphans


def all_days_workflow(
    cells: DataFrame,
    min_ms: int,
    max_ms: int,
    output: str,
    *,
    buckets: int | None = None,
    codec: str = "none",
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write ``<output>.seq``, ``<output>.days`` and ``<output>-orphans``, and return the orphans.

    The lineage workflow produces the same export, so the two share it when ``output`` is the same.
    """
    spark = cells.sparkSession
    export_path = output + EXPORT_SUFFIX
    export_stage = run_stage(
        spark,
        [export_path],
        partial(export_sequence_files, cells, min_ms, max_ms, export_path),
        parameters={"min_ms": min_ms, "max_ms": max_ms},
    )
    options = {"buckets": buckets, "codec": codec, "storage": storage, "layout": layout}
    return orphans_of_export(
        spark, export_path, output, after=export_stage.token, **options
    )


def orphans_of_export(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: str = "sequence",
    after: str | None = None,
    buckets: int | None = None,
    codec: str = "none",
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run :func:`export_day_hashes` and :func:`find_orphans`, skipping completed stages on restart.

    ``after`` is the token of the upstream stage that produced ``source``, if any.
    """
    table_path = output + TABLE_SUFFIX
    orphans_path = output + ORPHANS_SUFFIX
    options = {"source_format": source_format, "buckets": buckets, "storage": storage}
    extract_stage = run_stage(
        spark,
        [table_path],
        partial(export_day_hashes, spark, source, table_path, layout=layout, **options),
        parameters={"layout": layout},
        after=after or source,
    )
    write_orphans = partial(find_orphans, spark, table_path, orphans_path, codec=codec)
    find_stage = run_stage(
        spark, [orphans_path], write_orphans, after=extract_stage.token
    )
    return (
        _stored_orphans(spark, table_path)
        if find_stage.result is None
        else find_stage.result
    )


def purge_orphans(
    reports: DataFrame,
    output: str,
    *,
    storage: Storage = DEFAULT_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Remove orphans from ``reports``, write the rest as Parquet, and return the written table.

    The removed ids are written to ``<output>-removed``.
    """
    classified = materialize(classify_for_purge(reports, layout))
    orphan_ids = classified.filter("reason = 'orphan'").select("id")
    retained_reports, _ = run_concurrently(
        reports.sparkSession,
        partial(write_parquet, remove_orphans(reports, classified), output, storage),
        partial(write_parquet, orphan_ids, output + REMOVED_SUFFIX, storage),
    )
    return retained_reports


def _stored_orphans(
    spark: SparkSession, source: str, by_position: bool = False
) -> DataFrame:
    if has_deliveries(spark, source):
        return orphans_within_buckets(*read_deliveries(spark, source))
    if is_bucketed(spark, source):
        return orphans_within_buckets(*read_bucketed(spark, source))
    return orphan_reports(
        read_parquet(spark, source, schemas.DAYS, by_position=by_position)
    )
