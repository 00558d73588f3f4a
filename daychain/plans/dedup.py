"""Deduplicate resubmitted reports in a text export."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daychain import schemas
from daychain.concurrency import run_concurrently
from daychain.functions.dates import Lookback
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.counters import total_counters
from daychain.operators.duplicates import (
    RANDOM_ORDER,
    IS_CANDIDATE,
    RESUBMISSION_KEYS,
    Selection,
    dedup_candidates,
    group_sizes,
)
from daychain.operators.extraction import dedup_metadata
from daychain.operators.groups import Rule, best_per_group, select_per_group
from daychain.operators.skew import HotKeys, find_hot_keys
from daychain.plans.exports import export_text
from daychain.plans.results import Extracted, report_counters
from daychain.sources.scratch import materialize
from daychain.sources.stages import run_stage
from daychain.sources.text import read_text, read_typed_text, write_typed_text

COUNTS_SUFFIX = "-counts"
METADATA_SUFFIX = "-wmeta"

# Lines written by this job have the extracted fields between the id and the payload. These start
# with the valid and version columns, a prefix that no parseable payload can have.
_EXTRACTED_FIELDS_PATTERN = (
    rf"^(true|false)\t\d+\t([^\t]*\t){{{len(schemas.DEDUP) - 4}}}"
)


class DedupResult(NamedTuple):
    """The outputs of :func:`dedup_workflow`. Both include the group size as ``cnt``."""

    survivors: DataFrame
    group_sizes: DataFrame


def remove_duplicates(
    spark: SparkSession,
    source: str,
    start_date: date,
    as_of: date,
    output: str,
    *,
    keys: Sequence[str] = RESUBMISSION_KEYS,
    order: Sequence[str] = RANDOM_ORDER,
    select: Rule | Selection | None = None,
    codec: str = "snappy",
    max_file_bytes: int | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> Extracted:
    """Deduplicate the reports in the text files at ``source``.

    Writes the retained reports to ``output`` and the group sizes to ``<output>-counts``. Reports
    that are invalid or have no anchor are dropped. ``max_file_bytes`` limits the amount of text in
    each file of retained reports.

    By default, one report per group is kept and returned with its group size as ``cnt``. ``keys``
    and ``order`` override the grouping keys and sort order, using the columns of
    :data:`daychain.schemas.DEDUP`. For custom logic, set ``select`` to a :class:`Selection` or to a
    function that receives each group's rows sorted by ``order`` and yields any number of them.
    """
    if callable(select):
        select = Selection(select, order)
    extra_columns = ["counters", *(select.derived if select else ())]
    reports = read_reports(spark, source)
    lookback = Lookback(start_date, as_of)
    metadata = dedup_metadata(reports, lookback, layout=layout, carry=extra_columns)
    deduped, sizes, counters = (
        _keep_selected(metadata, keys, select)
        if select
        else _keep_first(metadata, keys, order)
    )
    run_concurrently(
        spark,
        partial(write_reports, deduped.drop("cnt"), output, codec, max_file_bytes),
        partial(write_group_sizes, sizes, output, codec),
    )
    return report_counters(deduped, counters, output)


def export_dedup_metadata(
    spark: SparkSession,
    source: str,
    start_date: date,
    as_of: date,
    output: str,
    *,
    codec: str = "snappy",
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write the deduplication metadata for each line of ``source`` to ``<output>-wmeta``.

    Unlike the text output, the returned DataFrame distinguishes nulls from empty strings.
    """
    reports = read_reports(spark, source)
    lookback = Lookback(start_date, as_of)
    return write_metadata(
        dedup_metadata(reports, lookback, layout=layout), output, codec
    )


def read_reports(spark: SparkSession, source: str) -> DataFrame:
    """Read ``id`` and ``val`` from text exports, previous outputs of this job, or a mix of both."""
    lines = read_text(spark, source, schemas.REPORTS)
    payload = F.regexp_replace("val", _EXTRACTED_FIELDS_PATTERN, "")
    has_fields = F.col("val").startswith("true\t") | F.col("val").startswith("false\t")
    return lines.withColumn("val", F.when(has_fields, payload).otherwise(F.col("val")))


def write_reports(
    rows: DataFrame,
    output: str,
    codec: str = "snappy",
    max_file_bytes: int | None = None,
) -> None:
    """Write reports and their extracted fields as text, with the payload as the last column."""
    write_typed_text(
        rows, output, codec=codec, payload_last=True, max_file_bytes=max_file_bytes
    )


def write_metadata(
    metadata: DataFrame, output: str, codec: str = "snappy"
) -> DataFrame:
    """Write all reports and their extracted fields to ``<output>-wmeta``, and return them."""
    materialized = materialize(metadata)
    write_reports(materialized, output + METADATA_SUFFIX, codec)
    return materialized


def write_group_sizes(sizes: DataFrame, output: str, codec: str = "snappy") -> None:
    """Write the group sizes to ``<output>-counts`` as text, sorted by ``cnt`` descending."""
    # Most groups have one row, so also sort by the keys to spread these ties across tasks.
    sorted_sizes = sizes.orderBy(F.expr("-cnt"), *sizes.drop("cnt").columns)
    write_typed_text(sorted_sizes, output + COUNTS_SUFFIX, codec=codec)


def dedup_workflow(
    cells: DataFrame,
    min_ms: int,
    max_ms: int,
    start_date: date,
    as_of: date,
    export: str,
    output: str,
    *,
    keys: Sequence[str] = RESUBMISSION_KEYS,
    order: Sequence[str] = RANDOM_ORDER,
    select: Rule | Selection | None = None,
    codec: str = "snappy",
    max_file_bytes: int | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DedupResult:
    """Export a time range as text to ``export``, then deduplicate it into ``output``.

    To try different rules, rerun with the same ``export`` and a new ``output``.
    """
    spark = cells.sparkSession
    export_stage = run_stage(
        spark,
        [export],
        partial(
            export_text, cells, min_ms, max_ms, export, max_file_bytes=max_file_bytes
        ),
        parameters={"min_ms": min_ms, "max_ms": max_ms},
    )
    selection = Selection(select, order) if callable(select) else select
    rules = {
        "keys": list(keys),
        "order": list(order),
        "select": selection,
        "layout": layout,
    }
    options = {"codec": codec, "max_file_bytes": max_file_bytes}
    dedup_stage = run_stage(
        spark,
        [output, output + COUNTS_SUFFIX],
        partial(
            remove_duplicates,
            spark,
            export,
            start_date,
            as_of,
            output,
            **options,
            **rules,
        ),
        parameters={"start_date": start_date, "as_of": as_of, **rules},
        after=export_stage.token,
    )
    sizes = read_typed_text(spark, output + COUNTS_SUFFIX)
    deduped = (
        read_typed_text(spark, output)
        if dedup_stage.result is None
        else dedup_stage.result.rows
    )
    if "cnt" not in deduped.columns:
        join_condition = F.expr(
            " AND ".join(f"kept.{key} <=> sizes.{key}" for key in keys)
        )
        deduped = (
            deduped.alias("kept")
            .join(sizes.alias("sizes"), join_condition)
            .select("kept.*", "cnt")
        )
    return DedupResult(deduped, sizes)


def _keep_first(
    metadata: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the first report in each group, along with the group sizes and counters."""
    # Group dropped reports separately so the same parse and shuffle also produce the counters.
    flagged = metadata.selectExpr("*", f"{IS_CANDIDATE} AS is_candidate")
    groups = materialize(
        best_per_group(
            flagged, [*keys, "is_candidate", "counters"], order, size_as="cnt"
        )
    )
    deduped = dedup_candidates(groups).selectExpr(*schemas.DEDUP.names, "cnt")
    return deduped, deduped.select(*keys, "cnt"), total_counters(groups, "cnt")


def _keep_selected(
    metadata: DataFrame, keys: Sequence[str], selection: Selection
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the reports selected by a custom rule, along with the group sizes and counters."""
    parsed = materialize(metadata)
    candidates = dedup_candidates(parsed).drop("counters")
    hot_keys = (
        find_hot_keys(candidates, keys) if selection.for_hot_groups else HotKeys(keys)
    )
    deduped = select_per_group(
        candidates.filter(f"NOT ({hot_keys.is_hot})"),
        keys,
        selection.order,
        selection.rule,
        one_per=None,
        combinable=selection.combinable,
    )
    if hot_keys.pieces:
        hot_key_rows = candidates.filter(hot_keys.is_hot)
        deduped = deduped.unionByName(
            selection.for_hot_groups(hot_key_rows, keys, selection.order)
        )
    deduped = materialize(deduped.selectExpr(*schemas.DEDUP.names))
    return deduped, group_sizes(parsed, keys), total_counters(parsed)
