"""Find the heads and orphans of a text export without intermediate SequenceFiles."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daychain.concurrency import run_concurrently
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.plans.all_days import orphans_of_export
from daychain.plans.lineage import heads_of_export
from daychain.sources.parquet import METADATA_WRITE_OPTIONS, Storage


class HeadsAndOrphans(NamedTuple):
    """The output DataFrames of :func:`text_workflow`."""

    heads: DataFrame
    orphans: DataFrame

    def roles(self) -> DataFrame:
        """Union heads and orphans with a ``role`` column; ``checksum`` is null for orphans."""
        report_cols = ["id", "ndays_with_session_data"]
        orphans = self.orphans.selectExpr(
            "'orphan'", "string(NULL)", *report_cols
        ).distinct()
        return self.heads.selectExpr("'head' AS role", "checksum", *report_cols).union(
            orphans
        )


def text_workflow(
    spark: SparkSession,
    source: str,
    start_date: date,
    as_of: date,
    output: str,
    max_rec_per_group: int = 1,
    *,
    buckets: int | None = None,
    codec: str = "none",
    storage: Storage = METADATA_WRITE_OPTIONS,
    layout: Layout = DEFAULT_LAYOUT,
) -> HeadsAndOrphans:
    """Run the lineage and all-days jobs concurrently on the text files at ``source``.

    Writes the tables ``<output>.meta`` and ``<output>.days`` with their counters, then derives
    ``<output>-heads`` and ``<output>-orphans`` from them. Payloads never leave the JVM.

    Each line is treated as a report. Lines without an id share a placeholder id that ranks last in
    ties. An id with the same day on multiple lines is never superseded on that day.
    """
    job_kwargs = {
        "source_format": "text",
        "codec": codec,
        "storage": storage,
        "layout": layout,
    }
    lineage_job = partial(
        heads_of_export,
        spark,
        source,
        start_date,
        as_of,
        output,
        max_rec_per_group,
        **job_kwargs,
    )
    all_days_job = partial(
        orphans_of_export, spark, source, output, buckets=buckets, **job_kwargs
    )
    return HeadsAndOrphans(*run_concurrently(spark, lineage_job, all_days_job))
