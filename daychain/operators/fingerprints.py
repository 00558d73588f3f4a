"""Analyze how day fingerprints are shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.extraction import distinct_active_days
from daychain.operators.groups import best_per_group
from daychain.operators.ordered import number_in_groups
from daychain.operators.orphans import BEST_FIRST, RANKED_BY
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.sources.scratch import materialize


def count_reports_per_day(
    reports: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each report's active days, with the report count and minimum id per fingerprint."""
    days = distinct_active_days(reports, ["day_key", "checksum"], layout)
    days = materialize(days.drop("active_days"))
    report_counts = days.groupBy("checksum").agg(
        F.expr("count(*) AS holders"), F.expr("min(id) AS first_id")
    )
    days_with_counts = join_per_key(days, report_counts, ["checksum"])
    return days_with_counts.select("id", "day_key", "checksum", "holders", "first_id")


def best_reports(days: DataFrame) -> DataFrame:
    """Return the top-ranked report and row count (``members``) for each duplicated fingerprint."""
    rows = days.select("checksum", *RANKED_BY)
    top_ranked = best_per_group(rows, ["checksum"], BEST_FIRST, size_as="members")
    return top_ranked.filter("members > 1").select("checksum", "members", *RANKED_BY)


def rank_reports_per_fingerprint(days: DataFrame) -> DataFrame:
    """Rank the reports that contain each fingerprint from best to worst, as ``idx``."""
    numbered = number_in_groups(
        days.select("checksum", *RANKED_BY), ["checksum"], BEST_FIRST
    )
    return numbered.selectExpr("checksum", "id", "position AS idx", "group_size")


def shared_days(days: DataFrame) -> DataFrame:
    """Return each ``(checksum, id)`` whose fingerprint is in multiple reports, with their count."""
    report_days = days.select("checksum", "id").distinct()
    shared = (
        report_days.groupBy("checksum")
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    return join_per_key(report_days, shared, find_hot_keys(days, ["checksum"]))


def unlinked_reports(days: DataFrame) -> DataFrame:
    """Return the reports that share no day with any other report."""
    report_days = days.select("checksum", "id", "thisping").distinct()
    unshared_days = (
        days.groupBy("checksum")
        .agg(F.expr("min(id) AS id"), F.expr("max(id) AS last_id"))
        .filter("id = last_id")
    )
    return (
        report_days.selectExpr("id", "thisping", "false AS alone")
        .union(unshared_days.selectExpr("id", "NULL", "true"))
        .groupBy("id")
        .agg(
            F.expr("count_if(NOT alone) AS days"),
            F.expr("count_if(alone) AS own_days"),
            F.expr("max(thisping) AS thisping"),
        )
        .filter("days = own_days")
        .drop("own_days")
    )


def group_histogram(days: DataFrame) -> DataFrame:
    """Build a histogram of reports per fingerprint, with the number of report pairs per bucket."""
    pairs_per_group = "CAST(group_size AS DECIMAL(19)) * (group_size - 1) DIV 2"
    return (
        days.groupBy("checksum")
        .agg(
            F.expr("count(DISTINCT id) AS group_size"), F.expr("count(*) AS row_count")
        )
        .groupBy("group_size")
        .agg(
            F.expr("count(*) AS fingerprints"),
            F.expr(f"count(*) * ({pairs_per_group}) AS pairs"),
            F.expr("sum(row_count - group_size) AS repeated_rows"),
        )
    )


def hot_fingerprints(days: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` fingerprints by report count, with the diversity of their reports.

    Uniform platforms, builds and countries suggest a cloned machine image. Varied ones suggest a
    day too generic to link reports reliably.
    """
    top_fingerprints = (
        days.groupBy("checksum")
        .agg(F.expr("count(DISTINCT id) AS reports"))
        .orderBy(F.expr("-reports"), "checksum")
        .limit(limit)
        .selectExpr("*", "row_number() OVER (ORDER BY reports DESC, checksum) AS place")
    )
    return (
        days.join(F.broadcast(top_fingerprints), "checksum")
        .groupBy("checksum", "place", "reports")
        .agg(
            F.expr("count(DISTINCT os, xpcomabi) AS platforms"),
            F.expr("count(DISTINCT app_build_id) AS builds"),
            F.expr("count(DISTINCT country) AS countries"),
        )
    )
