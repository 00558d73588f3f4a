"""Test that incremental batch merges give the same results as a full recompute."""

import pytest

from daychain import schemas
from daychain.operators.groups import best_per_group
from daychain.operators.lineage import head_records
from daychain.operators.orphans import report_outcomes
from daychain.operators.snapshots import newest_cells
from daychain.plans import incremental
from daychain.plans.incremental import ForkedHeads, Heads, Orphans, Snapshot
from daychain.sources.tables import load_table
from tests.support import plain_days
from tests.support.builders import day_row, make_df, lineage_row
from tests.support.comparison import assert_same_rows
from tests.support.counting import RowCounter
from tests.support.failures import SimulatedCrash, fail_next_merge


def merge_in_three_batches(spark, target, source_df):
    rows = source_df.collect()
    for batch_id in range(3):
        target.merge(batch_id, make_df(spark, source_df.schema, rows[batch_id::3]))
    return target.read()


def test_incremental_snapshot_matches_full_recompute(spark, awkward_dir, output):
    cells_df = load_table(spark, awkward_dir, "report_cells")
    merged_df = merge_in_three_batches(spark, Snapshot(spark, output), cells_df)
    assert_same_rows(
        merged_df.select(*cells_df.columns).collect(), newest_cells(cells_df).collect()
    )


def test_incremental_heads_match_full_recompute(spark, awkward_dir, output):
    lineage_df = load_table(spark, awkward_dir, "archive_lineage")
    merged_df = merge_in_three_batches(spark, Heads(spark, output), lineage_df).select(
        *lineage_df.columns
    )
    assert_same_rows(
        merged_df.collect(), head_records(lineage_df).drop("head_rank").collect()
    )


def test_forked_heads_write_only_changed_rows(spark, output):
    def make_batch(**chains: str):
        return make_df(
            spark, schemas.LINEAGE, [lineage_row(*report) for report in chains.items()]
        )

    heads = ForkedHeads(spark, output)
    heads.merge(
        0, make_batch(grown="abc", fork="abx", twin="ay", stem="ab", apart="pq")
    )
    for _ in range(2):
        heads.merge(
            1, make_batch(longer="abcd", fork="abx", earlier_twin="ay", old_copy="a")
        )
    expected = [
        ("longer", 1, "inserted"),
        ("fork", 2, "kept"),
        ("earlier_twin", 3, "inserted"),
        ("apart", 1, "kept"),
    ]
    assert_same_rows(
        heads.read().select("id", "head_rank", "change").collect(), expected
    )
    changes_df = spark.read.parquet(f"{output}/*-changes").select("id", "deleted")
    assert dict(changes_df.collect()) == {
        "grown": True,
        "longer": False,
        "earlier_twin": False,
    }


def test_incremental_orphans_match_full_recompute(spark, awkward_dir, output):
    days_df = load_table(spark, awkward_dir, "archive_days")
    merged_df = merge_in_three_batches(spark, Orphans(spark, output), days_df)
    expected = plain_days.orphan_ids(days_df.toArrow().to_pylist())
    assert sorted(row.id for row in merged_df.collect()) == sorted(expected)


def test_report_outcomes_are_computed_once_per_batch(spark, output, monkeypatch):
    orphans = Orphans(spark, output)
    counter = RowCounter(spark)
    orphans.merge(
        0, make_df(spark, schemas.DAYS, [day_row("b", "k"), day_row("c", "k")])
    )
    monkeypatch.setattr(
        incremental,
        "report_outcomes",
        lambda *args: counter.watch(report_outcomes(*args)),
    )
    orphans.merge(
        1, make_df(spark, schemas.DAYS, [day_row("a", "k"), day_row("c", "k")])
    )
    assert_same_rows(orphans.read().collect(), [("b", "displaced"), ("c", "earlier")])
    assert counter.rows == 3


def test_best_report_per_day_is_computed_once_per_batch(spark, output, monkeypatch):
    winner_counter = RowCounter(spark)
    input_counter = RowCounter(spark)

    def spy_best_per_group(*args, **kwargs):
        return winner_counter.watch(best_per_group(*args, **kwargs))

    def spy_report_outcomes(df, *winners):
        return report_outcomes(input_counter.watch(df), *winners)

    monkeypatch.setattr(incremental, "best_per_group", spy_best_per_group)
    monkeypatch.setattr(incremental, "report_outcomes", spy_report_outcomes)
    orphans = Orphans(spark, output)
    rows = [day_row("a", "k"), day_row("b", "k"), day_row("b", "m")]
    orphans.merge(0, make_df(spark, schemas.DAYS, rows))
    assert orphans.ids().collect() == [("b",)]
    assert (winner_counter.rows, input_counter.rows) == (2, len(rows))


def test_orphan_merge_handles_null_keys_duplicate_ids_and_empty_batches(spark, output):
    old = [
        day_row("a", None),
        day_row("b", None),
        day_row(None, "k", None),
        day_row("c", "k"),
        day_row("copied", "m"),
        day_row("copied", "m"),
        day_row("resent", "n"),
    ]
    new = [
        # A null checksum never matches a stored winner, and a null id never matches a stored orphan.
        day_row("d", None, None),
        day_row(None, "k", None),
        day_row("copied", "m"),
        day_row("resent", "n", "2014-03-02"),
    ]
    orphans = Orphans(spark, output)
    for batch_id, rows in enumerate([[], old, [], new]):
        orphans.merge(batch_id, make_df(spark, schemas.DAYS, rows))
    expected = {
        ("b", "earlier"),
        (None, "earlier"),
        (None, "on_arrival"),
        ("resent", "displaced"),
    }
    assert_same_rows(orphans.read().collect(), expected)


def test_snapshot_merge_is_idempotent(spark, output, caplog):
    snapshot = Snapshot(spark, output)
    snapshot.merge(0, make_df(spark, schemas.CELLS, [("a", 5, "x"), ("b", 5, "x")]))
    updates_df = make_df(
        spark, schemas.CELLS, [("a", 4, "late"), ("b", 6, None), ("c", 6, "x")]
    )
    expected = [
        ("a", 5, "x", "kept", 5),
        ("b", 6, None, "updated", 5),
        ("c", 6, "x", "inserted", None),
    ]
    for _ in range(2):
        snapshot.merge(1, updates_df)
        assert_same_rows(snapshot.read().collect(), expected)
    assert "already has batch 1" in caplog.text

    snapshot.merge(2, updates_df)
    assert_same_rows(
        snapshot.read().collect(), [(*row[:3], "kept", row[1]) for row in expected]
    )


@pytest.mark.parametrize("unwritten", ["winners", "orphans"])
def test_orphan_merge_recovers_from_crash_between_table_writes(
    spark, output, monkeypatch, unwritten
):
    orphans = Orphans(spark, output)
    orphans.merge(
        0, make_df(spark, schemas.DAYS, [day_row("a", "k"), day_row("b", "k")])
    )
    batch_df = make_df(
        spark, schemas.DAYS, [day_row("c", "k", "2014-03-02"), day_row("d", "k")]
    )
    fail_next_merge(monkeypatch, unwritten)
    with pytest.raises(SimulatedCrash):
        orphans.merge(1, batch_df)
    orphans.merge(1, batch_df)
    expected = [("a", "displaced"), ("b", "earlier"), ("d", "on_arrival")]
    assert_same_rows(orphans.read().collect(), expected)
