"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from daychain import schemas
from daychain.operators import duplicates, extraction, lineage, orphans
from daychain.operators.skew import shuffle_tasks
from daychain.operators.snapshots import newest_cells, overwrite_history
from daychain.plans.keyed_table import KeyedTable
from daychain.session import settings
from daychain.sources.parquet import read_parquet
from daychain.sources.scratch import materialize
from daychain.sources.tables import load_table
from tests.support.builders import AS_OF, LOOKBACK, make_df, lineage_row
from tests.support.settings import FORCE_SHUFFLE_CONFIG

EXTRACTIONS = {
    "wide": lambda reports_df: extraction.wide_reports(reports_df, AS_OF),
    "dedup": lambda reports_df: extraction.dedup_metadata(reports_df, LOOKBACK),
    "lineage": lambda reports_df: extraction.lineage_metadata(reports_df, LOOKBACK),
    "days": lambda reports_df: extraction.day_rows(extraction.day_metadata(reports_df)),
}


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: load_table(spark, awkward_dir, name)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, FORCE_SHUFFLE_CONFIG):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("name", EXTRACTIONS)
def test_extraction_parses_json_once_without_python_udf_or_shuffle(
    table, plan_of, name
):
    plan = plan_of(
        EXTRACTIONS[name](table("raw_reports")).filter("valid AND os = 'Linux'")
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_newest_cells_uses_predicate_pushdown_and_partial_aggregation(table, plan_of):
    plan = plan_of(newest_cells(table("report_cells"), 10, 20))
    assert "GreaterThanOrEqual(ts_ms,10), LessThan(ts_ms,20)" in plan
    assert "partial_max_by" in plan and len(shuffled_columns(plan)) == 1


def test_single_head_selection_uses_partial_aggregation_and_one_shuffle(table, plan_of):
    plan = plan_of(lineage.head_records(table("archive_lineage")))
    assert "partial_min_by" in plan and len(shuffled_columns(plan)) == 1


def test_multi_head_selection_runs_in_jvm_with_one_shuffle(table, plan_of):
    plan = plan_of(lineage.head_records(table("archive_lineage"), 3))
    operators = re.findall(
        r"^\(\d+\) (Scan|Exchange|\w*(?:Join|Arrow|Python))", plan, re.MULTILINE
    )
    assert operators == ["Scan", "Exchange"]


def test_heads_of_large_histories_are_pruned_before_each_shuffle(table, plan_of):
    plan = plan_of(
        lineage.head_records(table("archive_lineage"), 3, max_folded_rows=50)
    )
    assert "partial_min_by" in plan and re.search(r"row_number\(\), 3, Partial", plan)
    assert not re.search("Join|Arrow|Python", plan)


def test_all_heads_plan_for_many_forks_grows_sublinearly_with_shuffle_partitions(
    spark, plan_of
):
    forks = [
        lineage_row(f"r{n}", "ab", checksum_all=f"{'a' * 40}{n:08x}")
        for n in range(640)
    ]
    history_df = make_df(spark, schemas.LINEAGE, forks)
    plan_sizes = []
    for num_partitions in (shuffle_tasks(spark), 2 * shuffle_tasks(spark)):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            heads_df = lineage.all_heads(history_df)
            plan_sizes.append(plan_of(heads_df).count("_cuts#"))
    assert 0 < plan_sizes[1] < 1.5 * plan_sizes[0]
    assert heads_df.count() == len(forks)


def test_orphan_reports_uses_two_scans_and_three_column_pruned_shuffles(
    table, plan_of, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(orphans, "materialize", materialize_spy)
    orphans_df = orphans.orphan_reports(table("archive_days"))
    plan = "".join(map(plan_of, [*materialized_dfs, orphans_df]))
    assert len(re.findall("ReadSchema: .*lastping", plan)) == 2
    assert (
        "Window" not in plan and "Join" not in plan and len(shuffled_columns(plan)) == 3
    )
    assert not any(
        {"checksum", "country"} <= columns for columns in shuffled_columns(plan)
    )


def test_orphan_rates_does_not_broadcast_reports(table, capsys):
    orphans.orphan_rates(table("archive_days")).explain("formatted")
    joins = re.findall(r"^\(\d+\) (\w+Join)", capsys.readouterr().out, re.MULTILINE)
    assert joins == ["SortMergeJoin"]


def test_payloads_are_not_shuffled_when_hashes_suffice(table, plan_of):
    group_sizes_df = duplicates.group_sizes(EXTRACTIONS["dedup"](table("raw_reports")))
    for df in (group_sizes_df, overwrite_history(table("report_cells"))):
        shuffles = shuffled_columns(plan_of(df))
        assert shuffles and not any(columns & {"val", "doc"} for columns in shuffles)


@pytest.mark.usefixtures("split_hot_keys")
def test_hot_key_is_split_across_window_partitions(table, plan_of):
    plan = plan_of(overwrite_history(table("report_cells")))
    assert re.search(r"row_number\(\) windowspecdefinition\(id#\d+, _piece#", plan)


def test_keyed_table_prefilters_with_batch_bitmap_before_shuffle(
    spark, table, plan_of, output
):
    keyed_table = KeyedTable(spark, output, schemas.REPORTS, ["id"])
    keyed_table.merge(0, table("raw_reports").distinct())
    plan = plan_of(
        keyed_table.read(matching=table("report_cells").select("id").distinct())
    )
    joins = re.findall(r"^\(\d+\) (\w+Join)", plan, re.MULTILINE)
    assert joins == ["BroadcastHashJoin", "SortMergeJoin"]
