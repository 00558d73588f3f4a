"""Test temperature-based source mixing."""

import math
from collections import Counter
from functools import reduce

import pytest
from xxhash import xxh64_intdigest

from daychain.llm import queries
from daychain.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.llm.support import get_physical_plan

SOURCE_SIZES = {"web": 90_000, "books": 9_000, "code": 900, "law": 100}


def collect_weights(spark, config: MixtureConfig, sizes=SOURCE_SIZES) -> dict:
    sources_df = spark.createDataFrame(sizes.items(), "source string, tokens long")
    return {
        row.source: row for row in compute_source_weights(sources_df, config).collect()
    }


def spark_hash(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, using each value's hash as the seed for the next."""
    return reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)


def entropy(weights) -> float:
    return -sum(weight * math.log2(weight) for weight in weights)


def test_exponent_achieves_target_entropy(spark):
    weights = collect_weights(spark, MixtureConfig(target_entropy=1.5, max_epochs=1000))
    assert entropy(row.weight for row in weights.values()) == pytest.approx(
        1.5, abs=1e-4
    )
    ratio = weights["web"].weight / weights["books"].weight
    assert ratio == pytest.approx(10 ** weights["web"].exponent)


def test_max_epochs_takes_precedence_over_target(spark):
    weights = collect_weights(spark, MixtureConfig(evenness=1, max_epochs=3))
    assert (
        2.999
        < weights["law"].weight * sum(SOURCE_SIZES.values()) / SOURCE_SIZES["law"]
        <= 3
    )


@pytest.mark.parametrize(("target", "exponent"), [(0.1, 1), (9, 0)])
def test_clamps_exponent_for_unreachable_target(spark, target, exponent):
    weights = collect_weights(
        spark, MixtureConfig(target_entropy=target, max_epochs=1000)
    )
    assert weights["web"].exponent == exponent


def test_equal_sources_get_equal_weights(spark):
    weights = collect_weights(spark, MixtureConfig(), {"a": 7, "b": 7, None: 7})
    assert [row.budget for row in weights.values()] == [7, 7, 7]


@pytest.mark.usefixtures("split_hot_keys")
def test_fills_budgets_with_full_epochs_and_one_partial_epoch(spark):
    source_expr = "CASE WHEN id < 3000 THEN 'web' WHEN id < 3300 THEN '' END AS source"
    docs_df = spark.range(3360).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 20 AS size"
    )
    rows = mix_sources(docs_df, MixtureConfig(max_epochs=5.5), tokens="size").collect()
    repartitioned_rows = mix_sources(
        docs_df.repartition(5), MixtureConfig(max_epochs=5.5), tokens="size"
    ).collect()
    assert {row[:5] for row in rows} == {row[:5] for row in repartitioned_rows}

    total_tokens = sum(1 + n % 20 for n in range(3360))
    for source in ("web", "", None):
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.size for row in source_rows) == pytest.approx(
            source_rows[0].weight * total_tokens, abs=21
        )
        repeat_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(repeat_counts) - min(repeat_counts) <= 1
        assert (
            0.4
            < sum(row.position < 0.5 for row in source_rows) / len(source_rows)
            < 0.6
        )
    assert max(row.epoch for row in rows) == 5 and all(
        0 <= row.position < 1 for row in rows
    )


def test_partial_epoch_selects_prefix_of_block_permutation(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "'web' AS source", "id % 7 * 10 AS size"
    )
    positions, block_tokens = {}, Counter()
    for doc_id in range(2000):
        block = (
            spark_hash(bytes(8), doc_id.to_bytes(8, "little")) % MixtureConfig.blocks
        )
        block_hash = spark_hash(
            bytes(8), b"=web", bytes(4), block.to_bytes(8, "little")
        )
        positions[doc_id] = (block_hash >> 11) / 2**53
        block_tokens[positions[doc_id]] += doc_id % 7 * 10

    budget = round(0.37 * block_tokens.total())
    cumulative_tokens = 0
    selected_positions = set()
    for position, tokens in sorted(block_tokens.items()):
        if cumulative_tokens + tokens / 2 < budget:
            selected_positions.add(position)
        cumulative_tokens += tokens

    rows = mix_sources(docs_df, MixtureConfig(budget=0.37), tokens="size").collect()
    expected = [
        doc_id
        for doc_id, position in positions.items()
        if position in selected_positions
    ]
    assert sorted(row.doc_id for row in rows) == sorted(expected)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = [(1, None), (2, ""), (None, "a b"), (4, "w " * 200_000), (5, "c"), (5, "c")]
    rows = [*((*doc, None) for doc in docs), (6, " ", "blank")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df = docs_df.selectExpr(
        "*", "'x' AS epoch", "'y' AS weight", "1 AS _plan", "2 AS `a.b`"
    )
    mixed_df = mix_sources(docs_df).select(
        "doc_id", "text", "epoch", "weight", "_plan", "`a.b`"
    )
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        (*doc, 0, 1.0, 1, 2) for doc in docs
    )
    assert mix_sources(docs_df.limit(0)).collect() == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=5, max_epochs=4)


def test_mixes_sample_data_without_python_udfs(spark, sample_dir, capsys):
    mixed_df = queries.mixed_documents(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(mixed_df, capsys)
        for keyword in ("Python", "Arrow")
    )
    assert sum(
        row.weight for row in mixed_df.dropDuplicates(["source"]).collect()
    ) == pytest.approx(1)
