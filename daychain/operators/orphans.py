"""Find superseded reports in the day-level table.

The top-ranked report among those sharing a day's fingerprint is that day's winner. A report that
loses any day is an orphan, even if it wins others. Links are not followed transitively.

A report is an orphan if and only if it contains more days than it wins. Both counts are
aggregates, so most of these operators never need all rows of a fingerprint in one partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.ordering import greatest_text_first, largest_first, rank
from daychain.operators.groups import best_per_group
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.sources.scratch import materialize

# Rank reports by latest ping, then most active days, then longest current session.
# Break ties by smallest id so that one of two duplicates is always retained.
RANKED_BY = ("id", "thisping", "ndays_with_session_data", "total_time")
BEST_FIRST = (
    greatest_text_first("thisping"),
    largest_first("ndays_with_session_data"),
    largest_first("total_time"),
    "id",
)
RANK = rank(BEST_FIRST[:-1], "id")

# Rows from a text export can have a null id; these rank last in a tie.
_BEST_FIRST_NULL_IDS_LAST = (*BEST_FIRST[:-1], "id IS NULL", "id")


def ranked_days(days: DataFrame) -> DataFrame:
    """Return the distinct ``(checksum, rank)`` pairs; ``rank.id`` is the report id."""
    return days.selectExpr("checksum", f"{RANK} AS rank").distinct()


def report_outcomes(ranked: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Compute the ``is_orphan`` and ``is_linked`` flags for each report in :func:`ranked_days`.

    Pass precomputed ``winners`` to avoid a shuffle: one row per checksum, with the ``id`` of its
    top-ranked row and its row count as ``holders``.
    """
    if winners is None:
        winners = ranked.groupBy("checksum").agg(
            F.expr("min(rank).id AS id"), F.expr("count(*) AS holders")
        )
    all_days = ranked.selectExpr("rank.id", "1 AS lost", "false AS contested")
    won_days = winners.selectExpr("id", "-1 AS lost", "holders > 1 AS contested")
    return (
        all_days.union(won_days)
        .groupBy("id")
        .agg(
            F.expr("sum(lost) > 0 AS is_orphan"),
            F.expr("sum(lost) > 0 OR any(contested) AS is_linked"),
        )
    )


def orphan_reports(days: DataFrame) -> DataFrame:
    """Return the distinct superseded rows, without the checksum column.

    An id with multiple rows for a day can win that day but never loses it, which errs on the side
    of keeping a report. The table is scanned twice and there is no join: the two per-day
    aggregations use only a hash of the report's columns. The columns themselves are shuffled once
    per report, along with the number of days it contains exactly once and how many of them it wins.
    """
    columns = [column for column in days.columns if column != "checksum"]
    row_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )
    hashed_days = days.selectExpr("checksum", *RANKED_BY, f"{row_hash} AS content")
    report_days = materialize(
        best_per_group(
            hashed_days, ["checksum", "id"], BEST_FIRST[:-1], size_as="copies"
        )
    )
    winners = best_per_group(report_days, ["checksum"], _BEST_FIRST_NULL_IDS_LAST)
    report_struct = f"struct({', '.join(columns)})"
    return (
        days.selectExpr(
            "id", f"{row_hash} AS content", "0 AS lost", f"{report_struct} AS report"
        )
        .union(
            report_days.filter("copies = 1").selectExpr("id", "content", "1", "NULL")
        )
        .union(winners.filter("copies = 1").selectExpr("id", "content", "-1", "NULL"))
        .groupBy("id", "content")
        .agg(F.expr("sum(lost) AS lost"), F.expr("any_value(report, true) AS report"))
        .filter("lost > 0")
        .selectExpr("report.*")
    )


def orphans_within_buckets(bucketed: DataFrame, spread: DataFrame) -> DataFrame:
    """Compute :func:`orphan_reports` for a table with non-skewed days ``bucketed`` by checksum.

    Those days are ranked within their buckets in one scan, and only superseded rows are shuffled.
    The days with hot keys, ``spread``, are resolved by aggregation.
    """
    row_number = f"row_number() OVER (PARTITION BY checksum ORDER BY {', '.join(_BEST_FIRST_NULL_IDS_LAST)})"
    copy_count = "count(*) OVER (PARTITION BY checksum, id)"
    flagged = bucketed.selectExpr(
        "*", f"{row_number} > 1 AND {copy_count} = 1 AS loses"
    )
    superseded = flagged.filter("loses").drop("checksum", "loses")
    return superseded.union(orphan_reports(spread)).distinct()


def superseded_days(days: DataFrame) -> DataFrame:
    """Return each superseded ``(checksum, id)``, with the day's winning report as ``winner_id``."""
    superseded = _with_winners(days).filter("id != winner.id")
    return superseded.selectExpr("checksum", "id", "winner.id AS winner_id")


def lost_days(days: DataFrame) -> DataFrame:
    """Return each orphan's superseding report and how many of its days no retained report has.

    A retained report wins all its days, so a day is lost if and only if its winner is an orphan.
    """
    pair_counts = materialize(_with_winners(days).groupBy("id", "winner").count())
    by_winner = pair_counts.selectExpr("*", "winner.id AS winner_id")
    orphans = by_winner.filter("id != winner_id").selectExpr(
        "id AS winner_id", "true AS lost"
    )
    return (
        join_per_key(by_winner, orphans.distinct(), ["winner_id"], "left")
        .groupBy("id")
        .agg(
            F.expr("sum(count) AS days"),
            F.expr("sum(IF(id != winner_id, count, 0)) AS beaten_days"),
            F.expr("min(IF(id != winner_id, winner, NULL)).id AS beaten_by"),
            F.expr("sum(IF(lost, count, 0)) AS lost_days"),
        )
        .filter("beaten_days > 0")
    )


def orphan_rates(days: DataFrame) -> DataFrame:
    """Compute the fraction of reports that are orphans per version, channel and OS."""
    dimensions = ["app_version", "channel", "os"]
    # Force a sort-merge join: both sides have one row per report, and only look small enough to
    # broadcast because their files are compressed.
    outcomes = report_outcomes(ranked_days(days)).hint("merge")
    return (
        days.select("id", *dimensions)
        .distinct()
        .join(outcomes, "id")
        .groupBy(*dimensions)
        .agg(F.expr("count(*) AS reports"), F.expr("count_if(is_orphan) AS orphans"))
        .selectExpr("*", "orphans / reports AS orphan_rate")
    )


def _with_winners(days: DataFrame) -> DataFrame:
    winners = days.groupBy("checksum").agg(F.expr(f"min({RANK}) AS winner"))
    report_days = days.select("checksum", "id").distinct()
    return join_per_key(report_days, winners, find_hot_keys(days, ["checksum"]))
