"""Test per-group row selection and skew handling for hot keys."""

import random
import tracemalloc
from itertools import accumulate, groupby, islice
from operator import xor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daychain.functions.ordering import largest_first
from daychain.operators.groups import best_per_group, select_per_group, top_per_group
from daychain.operators.ordered import number_in_groups, running_totals
from daychain.operators.skew import MIN_HOT_ROWS_SETTING, find_hot_keys, join_per_key
from daychain.schemas import INT, STRING, schema_of
from daychain.session import settings
from tests.support.builders import make_df
from tests.support.comparison import assert_same_rows
from tests.support.failures import fail_first_task_attempt
from tests.support.settings import FORCE_SHUFFLE_CONFIG

SCHEMA = schema_of(key=STRING, n=INT, note=STRING)


def skewed_rows(num_rows: int = 6000) -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None, "cold", "cold"]
    rows = [(keys[n % 6], n, rng.choice([None, "a", "b"])) for n in range(num_rows)]
    rows = [
        (f"cold{n % 700}" if key == "cold" else key, n, note) for key, n, note in rows
    ]
    rng.shuffle(rows)
    return rows


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_best_per_group_returns_whole_rows_and_groups_null_keys(spark):
    df = make_df(
        spark,
        SCHEMA,
        [("a", 1, "x"), ("a", 2, None), (None, None, "y"), (None, 0, "z")],
    )
    best_df = best_per_group(df, ["key"], [largest_first("n")], size_as="size")
    assert_same_rows(best_df.collect(), [("a", 2, None, 2), (None, 0, "z", 2)])


def test_top_per_group_assigns_row_numbers(spark):
    df = make_df(
        spark, SCHEMA, [("a", 1, ""), ("a", 3, ""), ("a", 2, ""), ("b", 5, "")]
    )
    top_df = top_per_group(df, ["key"], [largest_first("n")], 2, position_as="place")
    assert_same_rows(top_df.select("n", "place").collect(), [(3, 1), (2, 2), (5, 1)])
    with pytest.raises(ValueError):
        top_per_group(df, ["key"], ["n"], 0, position_as="place")


def test_selector_receives_sorted_deduplicated_rows_and_can_stop_early(spark):
    def take_second_and_third(group):
        return ({**row, "double": 2 * row["n"]} for row in islice(group, 1, 3))

    rows = [("a", 4, "z"), ("a", 1, "x"), ("a", 2, "x"), ("a", 3, None), ("a", 5, "y")]
    selected_df = select_per_group(
        make_df(spark, SCHEMA, [*rows, ("b", 1, "x")]),
        ["key"],
        ["n"],
        take_second_and_third,
        one_per=["note"],
        added=schema_of(double=INT),
    )
    assert_same_rows(selected_df.collect(), [("a", 3, None, 6), ("a", 4, "z", 8)])


def test_combinable_selector_reduces_hot_key_in_bounded_batches(spark):
    def take_first_hundred(group):
        rows = list(group)
        if len(rows) > 600 or rows[0].keys() != set(SCHEMA.names):
            raise ValueError(f"one call was given {len(rows)} rows like {rows[0]}")
        return rows[:100]

    rows = skewed_rows()
    # A map-side combine in each of these partitions still leaves 1,200 rows for the hot key.
    df = fail_first_task_attempt(make_df(spark, SCHEMA, rows).repartition(12, "n"))
    selected_df = select_per_group(
        df, ["key"], ["n"], take_first_hundred, one_per=None, combinable=True, fan_in=4
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    groups = groupby(sorted_rows, lambda row: row[0])
    assert_same_rows(
        selected_df.collect(),
        [row for _, group in groups for row in islice(group, 100)],
    )


def test_selector_streams_large_rows_with_bounded_memory(spark):
    def track_peak_memory(group):
        # PyArrow imports pandas on its first conversion; warm up so the import is not measured.
        pa.array([0])
        tracemalloc.start()
        try:
            for row in group:
                yield {**row, "peak_bytes": tracemalloc.get_traced_memory()[1]}
        finally:
            tracemalloc.stop()

    columns = ["'only' AS key", "int(id) AS n", "rpad(id, 4000, 'x') AS note"]
    df = spark.range(20_000).selectExpr(*columns)
    added_schema = schema_of(peak_bytes=INT)
    selected_df = select_per_group(
        df, ["key"], ["n"], track_peak_memory, one_per=None, added=added_schema
    )
    intact_count, peak_bytes = selected_df.selectExpr(
        "count_if(note = rpad(n, 4000, 'x'))", "max(peak_bytes)"
    ).first()
    assert intact_count == 20_000 and peak_bytes < 20_000_000


def test_running_totals_accumulate_across_blocks(spark):
    rows = [*skewed_rows(1200), ("hot", None, None)]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] or "", row[1] is not None, row[1])
    )
    for _, group_rows in groupby(sorted_rows, lambda row: row[0]):
        group = list(group_rows)
        running_xor = list(accumulate((row[1] or 0 for row in group), xor))
        expected += [
            (*row, n + 1, len(group), running_xor[n], running_xor[-1])
            for n, row in enumerate(group)
        ]
    aggregates = {"place": ("sum", "1"), "mixed": ("bit_xor", "coalesce(n, 0)")}
    totals_df = running_totals(
        make_df(spark, SCHEMA, rows), ["key"], "n DIV 100", ["n"], **aggregates
    )
    assert_same_rows(totals_df.collect(), expected)


def test_small_groups_are_never_split(spark):
    spark.conf.set(MIN_HOT_ROWS_SETTING, "20000")
    try:
        assert not find_hot_keys(make_df(spark, SCHEMA, skewed_rows()), ["key"]).pieces
    finally:
        spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.mark.parametrize(("count", "is_split"), [(500, False), (501, True)])
def test_groups_over_500_rows_are_split_by_default(spark, count, is_split):
    df = spark.range(count).selectExpr("'only' AS key")
    assert bool(find_hot_keys(df, ["key"]).pieces) == is_split


@pytest.mark.usefixtures("split_hot_keys")
def test_only_high_frequency_keys_are_hot(spark):
    df = make_df(spark, SCHEMA, skewed_rows())
    assert len(find_hot_keys(df, ["key"]).pieces) == 2
    assert not find_hot_keys(df, ["n"]).pieces


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(spark, SCHEMA, skewed_rows())
    counts_df = df.where("key NOT LIKE '%7'").groupBy("key").count()
    salted_df = join_per_key(df, counts_df, ["key"], how)
    assert_same_rows(salted_df.collect(), df.join(counts_df, "key", how).collect())


@pytest.mark.usefixtures("split_hot_keys")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = make_df(spark, SCHEMA, skewed_rows())
    counts_df = df.groupBy("key").count()
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        assert largest_task_share(df.join(counts_df, "key")) > 0.5
        assert largest_task_share(join_per_key(df, counts_df, ["key"])) < 0.25


@pytest.mark.parametrize("split", [False, True])
def test_row_number_lag_and_lead_match_reference_sort(spark, request, split):
    if split:
        request.getfixturevalue("split_hot_keys")
    rows = skewed_rows()
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (r[0] or "", -r[1])), lambda r: r[0]
    ):
        padded = [(None,) * 3, *group_rows, (None,) * 3]
        size = len(padded) - 2
        for position, (prev_row, row, next_row) in enumerate(
            zip(padded, padded[1:], padded[2:]), start=1
        ):
            expected.append((*row, position, size, prev_row[2], next_row[1]))

    duplicated_df = make_df(spark, SCHEMA, rows + rows[:100] + [rows[0]] * 500)
    numbered_df = number_in_groups(
        duplicated_df, ["key"], [largest_first("n")], previous=["note"], following=["n"]
    )
    assert_same_rows(numbered_df.collect(), expected)
