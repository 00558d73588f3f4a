"""Deduplicate resubmissions: reports with the same anchor and, by default, the same ping dates."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.dates import code_to_date
from daychain.functions.history import ANCHOR_DIGITS, active_days
from daychain.functions.ordering import largest_first, nulls_last, rank, random_sort_key
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.operators.groups import Record, Rule, best_per_group, select_per_group
from daychain.operators.lineage import MOST_COMPLETE_FIRST, lineage_candidates
from daychain.operators.ordered import number_in_groups
from daychain.schemas import INT, schema_of
from daychain.sources.scratch import materialize

RESUBMISSION_KEYS = ("this_code", "last_code", "checksum")
IS_CANDIDATE = f"valid AND version = 2 AND length(checksum) = {ANCHOR_DIGITS}"

# Sort orders for choosing which report to keep from each group.
RANDOM_ORDER = (random_sort_key(0, "id", "val"),)
NEWEST_FIRST = (
    largest_first("this_code"),
    largest_first("ndays"),
    nulls_last("id"),
    "val",
)


@dataclass(frozen=True)
class Selection:
    """A custom ``rule`` that keeps any number of reports from each group.

    The rule receives a group's rows in ``order``, with their payloads and the ``derived`` columns,
    which are named expressions over the parsed payload. For ``combinable``, which distributes a hot
    group across tasks, see :func:`daychain.operators.groups.select_per_group`.

    ``for_hot_groups`` is the same rule as a function of a DataFrame, its group keys and ``order``.
    If given, it handles the groups that are too large for one task. A combinable rule needs it only
    if even its output for a single group may be too large.
    """

    rule: Rule
    order: Sequence[str] = RANDOM_ORDER
    derived: Sequence[str] = ()
    combinable: bool = False
    for_hot_groups: (
        Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] | None
    ) = None

    def __str__(self) -> str:
        """Return a description that is stable across runs, for a stage's completion record."""
        name = getattr(self.rule, "__qualname__", type(self.rule).__qualname__)
        return f"{name} by {list(self.order)}"


def day_coverage_selection(layout: Layout = DEFAULT_LAYOUT) -> Selection:
    """Build a selection that keeps reports adding a new active day, most complete first."""

    def select_with_new_days(reports: Iterator[Record]) -> Iterator[Record]:
        covered = set()
        for report in reports:
            if not covered.issuperset(report["fingerprints"]):
                covered.update(report["fingerprints"])
                yield report

    order = (largest_first("size(fingerprints)"), nulls_last("id"), "val")
    fingerprints = f"{active_days(layout, 'checksum')}.checksum AS fingerprints"
    return Selection(
        select_with_new_days,
        order,
        [fingerprints],
        combinable=True,
        for_hot_groups=_first_with_each_day,
    )


def _first_with_each_day(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that contain a fingerprint's first occurrence in their group by ``order``."""
    # Compare row positions to avoid copying the payload for every exploded day.
    numbered = materialize(
        number_in_groups(rows, keys, order).selectExpr(
            "*", f"{rank(keys)} AS group_key"
        )
    )
    first_positions = (
        numbered.selectExpr(
            "group_key", "position", "explode(fingerprints) AS fingerprint"
        )
        .groupBy("group_key", "fingerprint")
        .agg(F.expr("min(position) AS position"))
    )
    return numbered.join(
        first_positions, ["group_key", "position"], "left_semi"
    ).select(*rows.columns)


def dedup_candidates(metadata: DataFrame) -> DataFrame:
    """Return the reports eligible for deduplication: valid version 2 reports with an anchor."""
    return metadata.filter(IS_CANDIDATE)


def survivors(
    metadata: DataFrame,
    keys: Sequence[str] = RESUBMISSION_KEYS,
    order: Sequence[str] = RANDOM_ORDER,
) -> DataFrame:
    """Return the first candidate of each group by ``order``, with the group size as ``cnt``."""
    return best_per_group(dedup_candidates(metadata), keys, order, size_as="cnt")


def group_sizes(
    metadata: DataFrame, keys: Sequence[str] = RESUBMISSION_KEYS
) -> DataFrame:
    """Count the candidates in each group, as ``cnt``."""
    return (
        dedup_candidates(metadata)
        .groupBy(*keys)
        .count()
        .withColumnRenamed("count", "cnt")
    )


def downsample_histories(lineage: DataFrame, min_gap_days: int) -> DataFrame:
    """Downsample each history to reports at least ``min_gap_days`` apart, starting with its first.

    Each choice depends on the previous one, which a window function cannot express. Only the most
    complete report per date is eligible, so the rule receives one row per date regardless of how
    many duplicates a history has.
    """
    if min_gap_days < 1:
        raise ValueError(f"reports must be at least one day apart, not {min_gap_days}")

    def enforce_min_gap(reports: Iterator[Record]) -> Iterator[Record]:
        last_kept = {**next(reports), "idx": 1, "gap_days": None}
        yield last_kept
        for report in reports:
            gap = report["day"] - last_kept["day"]
            if gap >= min_gap_days:
                last_kept = {**report, "idx": last_kept["idx"] + 1, "gap_days": gap}
                yield last_kept

    day_expr = f"unix_date({code_to_date('this_code')}) AS day"
    dated_reports = (
        lineage_candidates(lineage)
        .selectExpr("id", "checksum", "this_code", "ndays_with_session_data", day_expr)
        .filter("day IS NOT NULL")
    )
    downsampled = select_per_group(
        dated_reports,
        ["checksum"],
        ["day", *MOST_COMPLETE_FIRST],
        enforce_min_gap,
        one_per=["day"],
        added=schema_of(idx=INT, gap_days=INT),
    )
    return downsampled.drop("ndays_with_session_data", "day")


def pareto_frontier_reports(lineage: DataFrame) -> DataFrame:
    """Keep the reports on each history's Pareto frontier of recency and completeness.

    A client that loses its old days sends newer but shorter reports, so neither the old nor the new
    ones are redundant. Ties go to the smallest id, and reports without a valid date are dropped. A
    report dominated in a subset of a history is also dominated overall, so the rule is combinable.
    """

    def select_non_dominated(reports: Iterator[Record]) -> Iterator[Record]:
        max_days = -math.inf
        for report in reports:
            if report["ndays_with_session_data"] > max_days:
                max_days = report["ndays_with_session_data"]
                yield report

    dated_reports = lineage_candidates(lineage).filter(
        f"{code_to_date('this_code')} IS NOT NULL"
    )
    reports = dated_reports.select(
        "checksum", "id", "this_code", "ndays_with_session_data"
    )
    order = [largest_first("this_code"), *MOST_COMPLETE_FIRST]
    return select_per_group(
        reports,
        ["checksum"],
        order,
        select_non_dominated,
        one_per=None,
        combinable=True,
    )
