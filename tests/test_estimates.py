"""Test approximate aggregations against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from daychain import schemas
from daychain.operators import estimates
from daychain.operators.lineage import lineage_candidates
from daychain.queries import estimates as estimate_queries
from daychain.sources.tables import load_table
from tests.support import plain_days
from tests.support.builders import day_row, make_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_link_counts_are_close(estimated, rows: list[dict]) -> None:
    exact = plain_days.link_counts(rows)
    checksums = plain_days.checksums_by_report(rows)
    assert sorted(row.id for row in estimated) == sorted(exact)
    for report_id, day_count, link_count in estimated:
        assert day_count == len(checksums[report_id])
        assert link_count == pytest.approx(exact[report_id], rel=0.04)


def test_history_counts(spark, data_dir):
    exact = defaultdict(set)
    for row in lineage_candidates(
        load_table(spark, data_dir, "archive_lineage")
    ).collect():
        exact["both", row.country, row.channel].add(row.checksum)
        exact["country", row.country, None].add(row.checksum)
        exact["channel", None, row.channel].add(row.checksum)
        exact["all", None, None].add(row.checksum)
    counts = estimate_queries.approx_client_counts(spark, data_dir).collect()
    assert len(counts) == len(exact)
    for *group_key, history_count in counts:
        assert history_count == pytest.approx(len(exact[tuple(group_key)]), rel=0.03)


def test_merged_sketches_deduplicate_overlapping_exports(spark):
    def build_sketches(start_id: int):
        df = spark.range(start_id, start_id + 60_000).selectExpr(
            "string(id) checksum",
            "true valid",
            "'x' chosen_date",
            "'DE' country",
            "'beta' channel",
        )
        return estimates.history_sketches(df)

    total = (
        estimates.history_counts(build_sketches(0).union(build_sketches(40_000)))
        .filter("scope = 'all'")
        .first()
    )
    assert total.histories == pytest.approx(100_000, rel=0.03)


def test_startup_percentiles(spark, data_dir):
    days_df = load_table(spark, data_dir, "archive_days").filter("first_paint >= 0")
    times_by_platform = defaultdict(list)
    for first_paint, _, *platform in sorted(
        set(
            days_df.select(
                "first_paint", "id", "app_version", "channel", "os"
            ).collect()
        )
    ):
        times_by_platform[tuple(platform)].append(first_paint)
    percentiles = estimate_queries.approx_startup_percentiles(spark, data_dir).collect()
    assert len(percentiles) == len(times_by_platform)
    for row in percentiles:
        values = times_by_platform[row[:3]]
        assert row.n == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            assert (
                bisect_left(values, value)
                <= quantile * row.n
                <= bisect_right(values, value)
            )


def test_sampling_finds_exact_heavy_hitters(spark):
    df = spark.range(200_000).selectExpr("string(int(200000 / (id + 1))) AS checksum")
    exact = Counter(str(200_000 // (n + 1)) for n in range(200_000))
    heavy_hitters = estimates.heavy_fingerprints(df, share=0.01).collect()
    assert sorted(heavy_hitters) == sorted(
        (key, n, 200_000) for key, n in exact.items() if n >= 2000
    )


def test_linked_report_counts(spark, data_dir):
    rows = load_table(spark, data_dir, "archive_days").toArrow().to_pylist()
    estimated_df = estimate_queries.approx_linked_report_counts(spark, data_dir)
    assert_link_counts_are_close(estimated_df.collect(), rows)


@pytest.mark.usefixtures("split_hot_keys")
def test_linked_report_counts_with_large_overlapping_groups(spark):
    rng = random.Random(0)
    rows = [
        day_row(f"r{n}", checksum)
        for n in range(6000)
        for checksum in [*rng.sample("abcd", rng.randrange(3)), f"few{n // 3}"]
    ]
    estimated_df = estimates.linked_report_counts(make_df(spark, schemas.DAYS, rows))
    assert_link_counts_are_close(estimated_df.collect(), rows)
