"""Compute daily activity metrics from the payloads, deduplicating copied days."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions import history, validity
from daychain.functions.dates import Lookback, is_valid_date
from daychain.functions.history import DAY_KEY_LENGTH
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.extraction import anchored_reports, distinct_active_days
from daychain.operators.groups import best_per_group
from daychain.operators.lineage import COMPLETENESS, MOST_COMPLETE_FIRST
from daychain.operators.parsing import check_reports, with_columns_no_pushdown
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.sources.scratch import materialize


def activity_windows(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """List each dedup-valid report's active days within ``lookback`` and count those outside it."""
    return (
        check_reports(reports, validity.DEDUP, layout=layout)
        .filter("valid")
        .selectExpr("id", "days", f"{history.window_days(lookback)} AS window_days")
        .selectExpr(
            "id",
            "window_days",
            "coalesce(get(window_days, 0), '') AS chosen_date",
            "size(days) AS ndays",
            "size(window_days) AS ndays_with_session_data",
            "size(filter(days, day -> day.active)) - size(window_days) AS outside_days",
        )
        .distinct()
    )


def compare_lookbacks(
    reports: DataFrame,
    lookback: Lookback,
    lengths: Sequence[int],
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Count anchored reports and the histories they form for each lookback length."""
    widest_window_expr = history.window_days(replace(lookback, days=max(lengths)))

    def build_anchor_expr(days: int) -> str:
        window_days = (
            f"filter(window_days, key -> key >= '{replace(lookback, days=days).opens}')"
        )
        checksum = history.anchor_hash(f"get({window_days}, 0)")
        return f"struct({days} AS lookback_days, unhex({checksum}) AS checksum)"

    groups = (
        check_reports(reports, validity.LINEAGE, layout=layout)
        .filter("valid")
        .selectExpr("id", "doc", f"{widest_window_expr} AS window_days")
        .selectExpr(
            "id", f"inline(array({', '.join(map(build_anchor_expr, lengths))}))"
        )
        .distinct()
        .groupBy("lookback_days", "checksum")
        .count()
    )
    empty_groups = reports.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(str, lengths))})), NULL, 0L"
    )
    return (
        groups.union(empty_groups)
        .groupBy("lookback_days")
        .agg(
            F.expr("sum(nvl2(checksum, count, 0)) AS anchored"),
            F.expr("sum(nvl2(checksum, 0, count)) AS anchorless"),
            F.expr("count(checksum) AS histories"),
            F.expr("max(nvl2(checksum, count, 0)) AS largest_group"),
        )
    )


def match_histories(
    reports: DataFrame, old: Lookback, new: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Map histories under the ``old`` lookback to histories under the ``new`` one.

    Returns one row per anchor pair with its ``reports`` count. ``change`` is ``same``, ``moved``,
    or ``expired`` if there is no new anchor. ``is_split`` flags a history with several new anchors,
    and ``is_merged`` flags one that shares its new anchor with another history.
    """
    anchor_exprs = {
        f"{prefix}_checksum": history.anchor_hash(
            f"get({history.window_days(lookback)}, 0)"
        )
        for prefix, lookback in (("old", old), ("new", new))
    }
    valid_reports = check_reports(reports, validity.LINEAGE, layout=layout).filter(
        "valid"
    )
    pairs = materialize(
        with_columns_no_pushdown(valid_reports, **anchor_exprs)
        .filter("old_checksum IS NOT NULL")
        .groupBy(*anchor_exprs)
        .agg(F.expr("count(DISTINCT id) AS reports"))
    )
    flagged = pairs
    for anchor, flag_col in zip(anchor_exprs, ("is_split", "is_merged")):
        shared = (
            pairs.filter("new_checksum IS NOT NULL")
            .groupBy(anchor)
            .count()
            .filter("count > 1")
        )
        flags = shared.selectExpr(anchor, f"true AS {flag_col}")
        flagged = join_per_key(flagged, flags, find_hot_keys(pairs, [anchor]), "left")
    return flagged.selectExpr(
        *pairs.columns,
        """CASE WHEN new_checksum IS NULL THEN 'expired'
                WHEN new_checksum = old_checksum THEN 'same'
                ELSE 'moved' END AS change""",
        "is_split IS TRUE AS is_split",
        "is_merged IS TRUE AS is_merged",
    )


def daily_active_clients(
    reports: DataFrame, as_of: date, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count active clients and sessions per date, along with the report count including copies."""
    return (
        distinct_active_days(reports, ["day_key", "checksum", "sessions"], layout)
        .filter(is_valid_date("day_key", as_of))
        .groupBy("day_key", "checksum", "sessions")
        .count()
        .groupBy(F.expr("date(day_key) AS active_date"))
        .agg(
            F.expr("sum(count) AS reports"),
            F.expr("count(*) AS active_clients"),
            F.expr("sum(sessions) AS sessions"),
        )
        .selectExpr("*", "reports / active_clients AS inflation")
    )


def merge_histories(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per history and day, from the most complete report containing that day."""
    anchored = anchored_reports(reports, lookback, layout)
    return (
        with_columns_no_pushdown(anchored, texts=history.window_day_texts(lookback))
        .select("id", "checksum", "ndays_with_session_data", "texts")
        .distinct()
        .selectExpr("checksum", f"{COMPLETENESS} AS source", "explode(texts) AS text")
        .groupBy("checksum", "text")
        .agg(F.expr("min(source) AS source"), F.expr("count(*) AS copies"))
        .groupBy("checksum", F.expr(f"left(text, {DAY_KEY_LENGTH}) AS day_key"))
        .agg(
            F.expr("min(source).id AS source_id"),
            F.expr(f"substr(min_by(text, source), {DAY_KEY_LENGTH + 1}) AS day_json"),
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS variants"),
        )
    )


def retention_cohorts(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute weekly retention of head reports by anchor-week cohort. Weeks start on Monday."""
    weeks_expr = (
        "array_distinct(transform(window_days, key -> trunc(date(key), 'WEEK')))"
    )
    heads = select_head_metrics(
        anchored_reports(reports, lookback, layout), weeks=weeks_expr
    )
    return (
        heads.selectExpr("get(weeks, 0) AS cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS week_offset"),
        )
        .agg(F.expr("count(*) AS active"))
        .selectExpr("*", "max(active) OVER (PARTITION BY cohort_week) AS cohort_size")
        .selectExpr("*", "active / cohort_size AS retention")
    )


def history_usage(
    reports: DataFrame, lookback: Lookback, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Total ``days``, ``sessions`` and ``seconds`` within the lookback for each head report."""
    active_days = history.active_days(layout, "day_key", "sessions", "seconds")
    window_days_expr = (
        f"filter({active_days}, used -> {lookback.contains('used.day_key')}) AS counted"
    )
    heads = select_head_metrics(
        anchored_reports(reports, lookback, layout).selectExpr("*", window_days_expr),
        sessions="aggregate(counted, 0L, (total, day) -> total + day.sessions)",
        seconds="aggregate(counted, 0L, (total, day) -> total + day.seconds)",
    )
    return heads.selectExpr(
        "id", "ndays_with_session_data AS days", "sessions", "seconds"
    )


def select_head_metrics(anchored: DataFrame, **metrics: str) -> DataFrame:
    """Select each history's most complete report, projecting to ``metrics`` before the shuffle."""
    with_metrics = with_columns_no_pushdown(anchored, **metrics)
    projected = with_metrics.select(
        "id", "checksum", "ndays_with_session_data", *metrics
    )
    return best_per_group(projected, ["checksum"], MOST_COMPLETE_FIRST)
