"""Link reports transitively through shared days, across chains of any length.

A report's rank is that of its best row. To avoid a pairwise self-join, each report is linked to the
top-ranked report for each of its days, which gives the same components with one edge per day row.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.operators.components import connected_components
from daychain.operators.graph import follow_links
from daychain.operators.groups import Record, select_per_group
from daychain.operators.orphans import RANK
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.sources.scratch import materialize, materialize_and_count

REPORTS_PER_BLOCK = 20_000


def client_clusters(days: DataFrame) -> DataFrame:
    """Return each report with its cluster's minimum id, size and top-ranked report."""
    members = materialize(
        _with_roots(_ranked_reports(days)).select("id", "rank", "root")
    )
    clusters = members.groupBy("root").agg(
        F.expr("min(id) AS cluster_id"),
        F.expr("count(*) AS cluster_size"),
        F.expr("min(rank).id AS head_id"),
    )
    return join_per_key(members.drop("rank"), clusters, ["root"]).drop("root")


def final_successors(days: DataFrame) -> DataFrame:
    """Return each report's successor (best overlapping report) and the end of that chain."""
    reports = _ranked_reports(days)
    links = materialize(_successor_links(_superseded_days(reports)))
    return (
        reports.join(
            links.selectExpr("node AS id", "target AS successor"), "id", "left"
        )
        .join(follow_links(links).withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(successor, id) AS successor_id",
            "coalesce(target, id) AS final_id",
            "coalesce(hops, 0) AS hops",
        )
    )


def successor_overlap(days: DataFrame) -> DataFrame:
    """Compare each superseded report's days with those of its top-ranked overlapping report.

    The ``relation`` is ``equal``, ``contained`` in the successor, ``contains`` it, or ``diverged``.
    Only in the first two cases can the report be deleted without losing a day.
    """
    reports = _ranked_reports(days)
    links = materialize(_successor_links(_superseded_days(reports)))
    superseded = links.withColumnRenamed("node", "id").join(reports.drop("rank"), "id")
    successors = reports.selectExpr("id AS target", "checksums AS theirs")
    day_counts = join_per_key(
        superseded, successors, find_hot_keys(links, ["target"])
    ).selectExpr(
        "id",
        "target AS successor_id",
        "size(checksums) AS days",
        "size(theirs) AS successor_days",
        "size(array_intersect(checksums, theirs)) AS shared_days",
    )
    return day_counts.selectExpr(
        "*",
        "shared_days / (days + successor_days - shared_days) AS similarity",
        """CASE WHEN shared_days = greatest(days, successor_days) THEN 'equal'
                WHEN shared_days = days THEN 'contained'
                WHEN shared_days = successor_days THEN 'contains'
                ELSE 'diverged' END AS relation""",
    )


def select_non_overlapping_reports(
    days: DataFrame, block_size: int = REPORTS_PER_BLOCK
) -> DataFrame:
    """Keep each report unless it shares a day with a higher-ranked kept report (``blocked_by``).

    Reports that rank first on all their days are kept immediately, and those overlapping them are
    dropped. The rest form chains in which each decision depends on the previous one. These are
    processed in blocks of about ``block_size`` reports, so a long chain needs one iteration per
    block rather than one per link.
    """
    reports = _ranked_reports(days)
    superseded_ids = _superseded_days(reports).select("id").distinct()
    kept = materialize(reports.join(superseded_ids, "id", "left_anti"))
    pending = materialize(_exclude_overlapping(kept, reports))
    pending, pending_count = materialize_and_count(_with_roots(pending))
    while pending_count:
        selected = materialize(
            _select_within_blocks(_assign_blocks(pending, pending_count, block_size))
        )
        kept = kept.unionByName(selected.drop("root"))
        if pending_count <= block_size:
            break
        pending, pending_count = materialize_and_count(
            _exclude_overlapping(selected, pending)
        )
    return _best_kept_matches(kept, reports).selectExpr(
        "id", "keeper = id AS kept", "nullif(keeper, id) AS blocked_by"
    )


def _ranked_reports(days: DataFrame) -> DataFrame:
    """Aggregate each report's ``rank`` and ``checksums`` (a small set, bounded by one payload)."""
    return materialize(
        days.groupBy("id").agg(
            F.expr(f"min({RANK}) AS rank"), F.expr("collect_set(checksum) AS checksums")
        )
    )


def _explode_checksums(reports: DataFrame, *columns: str) -> DataFrame:
    return reports.selectExpr(*columns, "explode(checksums) AS checksum")


def _superseded_days(reports: DataFrame) -> DataFrame:
    """Return the report ``id`` and ``winner`` rank for each day on which a report is outranked."""
    winners = (
        _explode_checksums(reports, "rank")
        .groupBy("checksum")
        .agg(F.expr("min(rank) AS winner"))
    )
    days_with_winner = join_per_key(
        _explode_checksums(reports, "id"), winners, ["checksum"]
    )
    return days_with_winner.filter("id != winner.id").drop("checksum")


def _successor_links(superseded_days: DataFrame) -> DataFrame:
    return superseded_days.groupBy(F.expr("id AS node")).agg(
        F.expr("min(winner).id AS target")
    )


def _with_roots(reports: DataFrame) -> DataFrame:
    """Add ``root``, which identifies the report's connected component in the shared-day graph."""
    edges = (
        _superseded_days(reports)
        .selectExpr("id AS node", "winner.id AS target")
        .distinct()
    )
    roots = connected_components(edges).withColumnRenamed("node", "id")
    return reports.join(roots, "id", "left").withColumn(
        "root", F.expr("coalesce(root, id)")
    )


def _best_kept_matches(kept: DataFrame, reports: DataFrame) -> DataFrame:
    """Match reports to their best overlapping kept report (``keeper``), including self-matches."""
    matches = join_per_key(
        _explode_checksums(reports, "id"),
        _explode_checksums(kept, "rank"),
        ["checksum"],
    )
    return matches.groupBy("id").agg(F.expr("min(rank).id AS keeper"))


def _exclude_overlapping(kept: DataFrame, reports: DataFrame) -> DataFrame:
    return reports.join(_best_kept_matches(kept, reports), "id", "left_anti")


def _assign_blocks(reports: DataFrame, report_count: int, block_size: int) -> DataFrame:
    """Add each report's ``block``, and set ``waits`` if it overlaps a report in an earlier block.

    Range partitioning by component and rank keeps most overlapping reports in the same block.
    """
    if report_count <= block_size:
        return reports.selectExpr("*", "0 AS block", "false AS waits")
    partitioned = reports.repartitionByRange(
        math.ceil(report_count / block_size), "root", "rank"
    )
    assigned = materialize(partitioned.selectExpr("*", "spark_partition_id() AS block"))
    report_days = _explode_checksums(assigned, "id", "block")
    first_blocks = report_days.groupBy("checksum").agg(
        F.expr("min(block) AS first_block")
    )
    dependency_flags = (
        join_per_key(report_days, first_blocks, ["checksum"])
        .groupBy("id")
        .agg(F.expr("any(first_block < block) AS waits"))
    )
    return assigned.join(dependency_flags, "id")


def _select_within_blocks(blocks: DataFrame) -> DataFrame:
    """Return the reports that can be kept regardless of the outcome in other blocks."""

    def select_greedily(reports: Iterator[Record]) -> Iterator[Record]:
        kept_checksums, pending_checksums = set(), set()
        for report in reports:
            checksums = report["checksums"]
            if not kept_checksums.isdisjoint(checksums):
                continue
            if report["waits"] or not pending_checksums.isdisjoint(checksums):
                pending_checksums.update(checksums)
            else:
                kept_checksums.update(checksums)
                yield report

    kept = select_per_group(blocks, ["block"], ["rank"], select_greedily, one_per=None)
    return kept.drop("block", "waits")
