"""Apply the cleanup methods directly to a payload export.

Reports are classified using hashes only; payloads are joined back on id at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions import history, payload
from daychain.functions.dates import Lookback, date_code
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.duplicates import RESUBMISSION_KEYS
from daychain.operators.extraction import anchored_reports, day_metadata
from daychain.operators.groups import best_per_group
from daychain.operators.lineage import COMPLETENESS, MOST_COMPLETE_FIRST
from daychain.operators.orphans import RANK, report_outcomes
from daychain.operators.quality import add_validity_flags
from daychain.sources.scratch import materialize


def head_payloads(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each history's most complete report, its payload, and the group size as ``copies``."""
    candidates = anchored_reports(reports, lookback, layout)
    candidates = candidates.select(
        "id", "checksum", "ndays_with_session_data"
    ).distinct()
    heads = best_per_group(
        candidates, ["checksum"], MOST_COMPLETE_FIRST, size_as="copies"
    )
    with_payloads = reports.dropDuplicates(["id"]).join(heads, "id")
    return with_payloads.select("checksum", "id", "val", "copies")


def classify_for_purge(
    reports: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``(id, reason)`` for each report with comparable days.

    ``reason`` is ``orphan``, ``head`` or ``alone``.
    """
    ranked = day_metadata(reports, layout=layout).selectExpr(
        "id", f"{RANK} AS rank", "checksums"
    )
    outcomes = report_outcomes(_ranked_days(materialize(ranked.distinct())))
    reason_expr = (
        "CASE WHEN is_orphan THEN 'orphan' WHEN is_linked THEN 'head' ELSE 'alone' END"
    )
    return outcomes.selectExpr("id", f"{reason_expr} AS reason")


def remove_orphans(reports: DataFrame, classifications: DataFrame) -> DataFrame:
    """Filter out orphan reports. Unclassified reports are kept with reason ``unchecked``."""
    return (
        reports.select("id", "val")
        .dropDuplicates(["id"])
        .join(classifications, "id", "left")
        .selectExpr("id", "val", "coalesce(reason, 'unchecked') AS reason")
        .filter("reason != 'orphan'")
    )


def compare_methods(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count reports by their status under all three methods: ``kept``, ``removed`` or ``skipped``.

    To make the comparison deterministic, deduplication here keeps each group's smallest id.
    """
    metadata = materialize(_comparison_metadata(reports, lookback, layout))
    resubmissions = metadata.filter("in_dedup").groupBy(*RESUBMISSION_KEYS)
    histories = metadata.filter("in_lineage").groupBy("checksum")
    retained_by_method = {
        "dedup": resubmissions.agg(F.expr("min(id) AS id")),
        "lineage": histories.agg(F.expr(f"min({COMPLETENESS}).id AS id")),
        "all_days": report_outcomes(_ranked_days(metadata)).filter("NOT is_orphan"),
    }
    classified = metadata
    for method, retained_ids in retained_by_method.items():
        status = f"CASE WHEN kept THEN 'kept' WHEN in_{method} THEN 'removed' ELSE 'skipped' END"
        classified = (
            classified.join(retained_ids.selectExpr("id", "true AS kept"), "id", "left")
            .withColumn(method, F.expr(status))
            .drop("kept")
        )
    return classified.groupBy(*retained_by_method).agg(F.expr("count(*) AS reports"))


def _ranked_days(ranked_reports: DataFrame) -> DataFrame:
    return ranked_reports.selectExpr("explode(checksums) AS checksum", "rank")


def _comparison_metadata(
    reports: DataFrame, lookback: Lookback, layout: Layout
) -> DataFrame:
    """Extract the metadata that all three methods need, parsing each report only once."""
    active_days_expr = history.active_days(layout, "checksum")
    return (
        add_validity_flags(reports, layout)
        .selectExpr(
            "*",
            f"{history.window_days(lookback)} AS window_days",
            f"IF(day_valid, {active_days_expr}.checksum, array()) AS checksums",
        )
        .selectExpr(
            "*",
            "this_ping AS thisping",
            "size(checksums) AS ndays_with_session_data",
            f"{payload.timing_columns()['total_time']} AS total_time",
        )
        .selectExpr(
            "id",
            "dedup_valid AND size(window_days) > 0 AS in_dedup",
            "lineage_valid AND size(window_days) > 0 AS in_lineage",
            "size(checksums) > 0 AS in_all_days",
            f"{date_code('this_ping', lookback.as_of)} AS this_code",
            f"{date_code('last_ping', lookback.as_of)} AS last_code",
            f"{history.anchor_hash('get(window_days, 0)')} AS checksum",
            "size(window_days) AS ndays_with_session_data",
            "checksums",
            f"{RANK} AS rank",
        )
        .distinct()
    )
