"""Tests for orphan detection and report chains."""

import random

import pytest

from daychain import schemas
from daychain.operators import clients, orphans
from daychain.operators.groups import best_per_group
from daychain.queries import orphans as orphan_queries
from daychain.sources.tables import load_table
from tests.support import awkward_tables, plain_days
from tests.support.builders import day_row, make_df
from tests.support.comparison import assert_same_rows

COMPETING_DAY_ROWS = [
    day_row("a", "k1", "2014-03-05"),
    *(
        day_row("b", checksum, "2014-03-04", active_days=3)
        for checksum in ("k1", "k2", "k3")
    ),
    day_row("c", "k2", "2014-03-05"),
    day_row("d", "k3", "2014-03-04", total_time=99),
    day_row("e", "k4"),
    day_row("f", "k5", "2014-03-02", total_time=50),
    day_row("g", "k5", "2014-03-02", total_time=50),
    day_row("h", "k5", None, total_time=99),
    day_row("i", "k5"),
    day_row("i", "k5"),
]


def make_report_chain(total_times, prefix="r") -> list[dict]:
    """Build day rows for a chain in which each report shares one day with each adjacent report."""
    return [
        day_row(f"{prefix}{n:04d}", f"{prefix}-day{n + offset}", total_time=total_time)
        for n, total_time in enumerate(total_times)
        for offset in (0, 1)
    ]


def test_report_outcomes_match_with_precomputed_winners(spark, awkward_dir):
    edge_case_rows = [
        day_row(None, "k"),
        day_row("a", "k"),
        day_row("a", None),
        day_row("b", None, None),
    ]
    days_df = load_table(spark, awkward_dir, "archive_days").union(
        make_df(spark, schemas.DAYS, edge_case_rows)
    )
    candidates_df = days_df.select("checksum", *orphans.RANKED_BY).distinct()
    winners_df = best_per_group(
        candidates_df, ["checksum"], orphans.BEST_FIRST, size_as="holders"
    )
    ranked_df = orphans.ranked_days(days_df)
    actual_df = orphans.report_outcomes(ranked_df, winners_df)
    expected_df = orphans.report_outcomes(ranked_df)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_orphan_reports_lists_outranked_reports_once_and_exempts_duplicate_rows(spark):
    orphan_rows = orphans.orphan_reports(
        make_df(spark, schemas.DAYS, COMPETING_DAY_ROWS)
    ).collect()
    assert sorted(row.id for row in orphan_rows) == ["b", "d", "g", "h"]


def test_orphan_reports_returns_only_the_outranked_row(spark):
    rows = [
        day_row("a", "k1", thisping=None, lastping="2014-03-01"),
        day_row("a", "k2", thisping="2014-03-01", lastping=None),
        day_row("b", "k1"),
    ]
    orphans_df = orphans.orphan_reports(make_df(spark, schemas.DAYS, rows))
    assert orphans_df.select("id", "thisping").collect() == [("a", None)]


def test_lost_days_counts_days_present_only_in_orphans(spark):
    lost_days_df = orphans.lost_days(
        make_df(spark, schemas.DAYS, COMPETING_DAY_ROWS)
    ).filter("id IN ('b', 'd', 'i')")
    expected = [("b", 3, 2, "a", 1), ("d", 1, 1, "b", 1), ("i", 1, 1, "f", 0)]
    assert_same_rows(lost_days_df.collect(), expected)


def test_final_successors_resolves_long_chain(spark):
    successors_df = clients.final_successors(
        make_df(spark, schemas.DAYS, make_report_chain(range(1500)))
    )
    expected = [
        (f"r{n:04d}", f"r{min(n + 1, 1499):04d}", "r1499", 1499 - n)
        for n in range(1500)
    ]
    assert_same_rows(successors_df.collect(), expected)


def test_long_chain_forms_one_cluster_regardless_of_rank_order(spark):
    total_times = random.Random(0).sample(range(600), 600)
    rows = [*make_report_chain(total_times), day_row("z", "")]
    clusters_df = clients.client_clusters(make_df(spark, schemas.DAYS, rows))
    expected = [
        (f"r{n:04d}", "r0000", 600, f"r{total_times.index(599):04d}")
        for n in range(600)
    ]
    assert_same_rows(clusters_df.collect(), [*expected, ("z", "z", 1, "z")])


@pytest.mark.parametrize("block_size", [400, 10_000])
def test_non_overlapping_selection_keeps_alternate_reports_in_long_chain(
    spark, block_size
):
    rows = make_report_chain(range(1000)) + make_report_chain(range(7), "s")
    days_df = make_df(spark, schemas.DAYS, rows)
    actual = clients.select_non_overlapping_reports(days_df, block_size).collect()
    assert sum(row.kept for row in actual) == 504
    assert_same_rows(actual, plain_days.keeper_verdicts(rows))


@pytest.mark.usefixtures("split_hot_keys")
def test_non_overlapping_selection_handles_dense_overlap_in_small_blocks(spark):
    rng = random.Random(1)
    rows = awkward_tables.generate_day_rows(rng) + [
        day_row(f"tangle{n}", f"knot{day_index}", total_time=n % 50)
        for n in range(500)
        for day_index in rng.sample(range(300), 3)
    ]
    actual_df = clients.select_non_overlapping_reports(
        make_df(spark, schemas.DAYS, rows), block_size=60
    )
    assert_same_rows(actual_df.collect(), plain_days.keeper_verdicts(rows))


def test_non_overlapping_selection_matches_reference_on_sample_table(spark, sample_dir):
    rows = load_table(spark, sample_dir, "archive_days").toArrow().to_pylist()
    actual_df = orphan_queries.non_overlapping_keepers(spark, sample_dir)
    assert_same_rows(actual_df.collect(), plain_days.keeper_verdicts(rows))


def test_successor_overlap_classifies_each_superseded_report(spark):
    checksums_by_id = {
        "z": "123",
        "same": "123",
        "part": "2",
        "fork": "34",
        "more": "1235",
        "alone": "9",
    }
    rows = [
        day_row(report_id, checksum, total_time=int(report_id == "z"))
        for report_id in checksums_by_id
        for checksum in checksums_by_id[report_id]
    ]
    expected = [
        ("same", "z", 3, 3, 3, 1.0, "equal"),
        ("part", "z", 1, 3, 1, 1 / 3, "contained"),
        ("fork", "z", 2, 3, 1, 0.25, "diverged"),
        ("more", "z", 4, 3, 3, 0.75, "contains"),
    ]
    overlap_df = clients.successor_overlap(make_df(spark, schemas.DAYS, rows))
    assert_same_rows(overlap_df.collect(), expected)
