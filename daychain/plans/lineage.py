"""Extract history chains from an export, and select the head records of each history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daychain import schemas
from daychain.functions.dates import Lookback
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.activity import match_histories
from daychain.operators.counters import total_counters
from daychain.operators.extraction import lineage_metadata
from daychain.operators.lineage import head_records
from daychain.plans.exports import export_sequence_files, read_export
from daychain.plans.results import Extracted, report_counters
from daychain.sources.parquet import (
    METADATA_WRITE_OPTIONS,
    Storage,
    read_parquet,
    write_parquet,
)
from daychain.sources.scratch import materialize
from daychain.sources.stages import run_stage
from daychain.sources.text import write_typed_text

EXPORT_SUFFIX = ".seq"
TABLE_SUFFIX = ".meta"
HEADS_SUFFIX = "-heads"


def export_lineage(
    spark: SparkSession,
    source: str,
    start_date: date,
    as_of: date,
    output: str,
    *,
    source_format: str = "sequence",
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> Extracted:
    """Build the lineage table ``<output>.meta`` from the SequenceFiles or text at ``source``."""
    table_path = output + TABLE_SUFFIX
    reports = read_export(spark, source, source_format)
    lookback = Lookback(start_date, as_of)
    lineage = materialize(
        lineage_metadata(reports, lookback, layout=layout, carry=["counters"])
    )
    output_df = write_parquet(lineage.drop("counters"), table_path, storage)
    return report_counters(output_df, total_counters(lineage), table_path)


def find_heads(
    spark: SparkSession,
    source: str,
    output: str,
    max_rec_per_group: int = 1,
    *,
    codec: str = "none",
    by_position: bool = False,
) -> DataFrame:
    """Write the heads of the lineage table at ``source`` as text with a schema sidecar file.

    Unlike the text output, the returned DataFrame includes ``head_rank`` and distinguishes nulls
    from empty strings.
    """
    lineage = read_parquet(spark, source, schemas.LINEAGE, by_position=by_position)
    heads = materialize(head_records(lineage, max_rec_per_group))
    write_typed_text(heads.drop("head_rank"), output, codec=codec)
    return heads


def lineage_workflow(
    cells: DataFrame,
    min_ms: int,
    max_ms: int,
    start_date: date,
    as_of: date,
    output: str,
    max_rec_per_group: int = 1,
    *,
    codec: str = "none",
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write ``<output>.seq``, ``<output>.meta`` and ``<output>-heads``, and return the heads."""
    spark = cells.sparkSession
    export_path = output + EXPORT_SUFFIX
    export_stage = run_stage(
        spark,
        [export_path],
        partial(export_sequence_files, cells, min_ms, max_ms, export_path),
        parameters={"min_ms": min_ms, "max_ms": max_ms},
    )
    options = {
        "after": export_stage.token,
        "codec": codec,
        "storage": storage,
        "layout": layout,
    }
    return heads_of_export(
        spark, export_path, start_date, as_of, output, max_rec_per_group, **options
    )


def heads_of_export(
    spark: SparkSession,
    source: str,
    start_date: date,
    as_of: date,
    output: str,
    max_rec_per_group: int = 1,
    *,
    source_format: str = "sequence",
    after: str | None = None,
    codec: str = "none",
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run :func:`export_lineage` and :func:`find_heads`, skipping completed stages on restart.

    ``after`` is the token of the upstream stage that produced ``source``, if any.
    """
    table_path = output + TABLE_SUFFIX
    heads_path = output + HEADS_SUFFIX
    options = {"source_format": source_format, "storage": storage, "layout": layout}
    extract_stage = run_stage(
        spark,
        [table_path],
        partial(export_lineage, spark, source, start_date, as_of, output, **options),
        parameters={"start_date": start_date, "as_of": as_of, "layout": layout},
        after=after or source,
    )
    find_stage = run_stage(
        spark,
        [heads_path],
        partial(
            find_heads, spark, table_path, heads_path, max_rec_per_group, codec=codec
        ),
        parameters={"max_rec_per_group": max_rec_per_group},
        after=extract_stage.token,
    )
    if find_stage.result is not None:
        return find_stage.result
    return head_records(
        read_parquet(spark, table_path, schemas.LINEAGE), max_rec_per_group
    )


def match_runs(
    reports: DataFrame,
    old_start_date: date,
    start_date: date,
    as_of: date,
    output: str,
    *,
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write a table that maps the history keys of an earlier run to those of a later one."""
    old_lookback = Lookback(old_start_date, as_of)
    new_lookback = Lookback(start_date, as_of)
    return write_parquet(
        match_histories(reports, old_lookback, new_lookback, layout), output, storage
    )
