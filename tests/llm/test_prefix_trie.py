"""Test the prefix trie on synthetic chat turns against a tuple-based reference implementation."""

import hashlib
import os.path
import random
from collections import defaultdict

import numpy as np
import pytest

from daychain.llm.perfect_hash import PerfectHash
from daychain.llm.prefix_trie import build_trie, compute_prefix_reuse, with_end_digests
from tests.llm.support import split_words
from tests.support.comparison import assert_same_rows
from tests.support.failures import fail_first_task_attempt

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
POSITION_COLUMNS = ["conv_id", "depth", "parent_conv_id"]
COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_node = defaultdict(list)
    subtrees = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = [tuple(turns[:depth]) for depth in range(len(turns) + 1)]
        for depth, node in enumerate(path):
            ids_by_node[node].append(conv_id)
            subtrees[node].update(path[depth:])
    parents = {node[:-1] for node in ids_by_node if node}
    rows = []
    for node, ids in ids_by_node.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        saved_tokens = sum(
            (len(ids_by_node[n]) - 1) * len(split_words(n[-1][1]))
            for n in subtrees[node]
            if n
        )
        n_children = sum(len(other) == len(node) + 1 for other in subtrees[node])
        parent_id = ids_by_node[node[:-1]][0] if node else None
        stats = (
            ids[0],
            len(node),
            parent_id,
            len(ids),
            n_children,
            len(subtrees[node] - parents),
            saved_tokens,
        )
        rows.append((*stats, hashlib.sha256(terminal_ids.encode()).hexdigest()))
    return rows


def reference_reuse(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = []
    for conv_id, turns in conversations.items():
        prior_ids = sorted(other for other in conversations if other < conv_id)
        prefix_lengths = [
            len(os.path.commonprefix([turns, conversations[other]]))
            for other in prior_ids
        ]
        depth = max(prefix_lengths, default=0)
        token_counts = [len(split_words(text)) for _, text in turns]
        source_id = prior_ids[prefix_lengths.index(depth)] if depth else None
        rows.append(
            (
                conv_id,
                source_id,
                depth,
                sum(token_counts[:depth]),
                sum(token_counts[depth:]),
            )
        )
    return rows


def collect_trie_stats(trie) -> list:
    return (
        with_end_digests(trie)
        .select(*POSITION_COLUMNS, *COUNT_COLUMNS, "ends_sha256")
        .collect()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 31, 32, 33, 50_000])
def test_perfect_hash_uses_every_slot_once(count):
    keys = np.stack([np.arange(count) // 7, np.arange(count) % 7], axis=1).astype(
        np.uint64
    )
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(count))
    assert np.array_equal(table.slots(keys[::-1]), table.slots(keys)[::-1])


def test_perfect_hash_rejects_unknown_and_duplicate_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, (1100, 2), np.uint64)
    table = PerfectHash(keys[:1000])
    for unknown_key in keys[1000:]:
        with pytest.raises(KeyError):
            table.slots(unknown_key[None])
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(keys[[0, 1, 0]])


@pytest.mark.parametrize(
    "sizes", [{}, {"turns_per_shard": 100, "turns_per_segment": 3}]
)
def test_counts_match_reference_regardless_of_sharding(spark, sizes):
    rng = random.Random(0)
    pool = [
        (role, text) for role in ("user", "bot") for text in ("hi", "hi there\tyou", "")
    ]
    conversations = {
        n: rng.choices(pool[: rng.randint(1, 6)], k=n % 9) for n in range(-50, 400)
    }
    conversations |= dict.fromkeys(range(400, 1000), pool[:4])
    conversations |= {1000: pool * 10, 1001: pool * 9 + pool[::-1]}
    # Leave gaps between turn numbers so that a conversation spans several blocks.
    rows = [
        (n, 300 * i, *t)
        for n, turns in conversations.items()
        for i, t in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids_df = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    trie = build_trie(
        fail_first_task_attempt(spark.createDataFrame(rows, TURNS_SCHEMA)),
        ids_df,
        **sizes,
    )
    assert_same_rows(collect_trie_stats(trie), reference_trie(conversations))
    reuse_rows = compute_prefix_reuse(trie).collect()
    assert_same_rows(reuse_rows, reference_reuse(conversations))
    root = trie.nodes.filter("depth = 0").first()
    assert sum(row.reused_tokens for row in reuse_rows) == root.saved_tokens


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = "word " * 300_000
    rows = [
        *[(1, 5, "user", "again")] * 2,
        (1, None, None, None),
        *[(2, 0, "", ""), (2, 1, "user", "tie"), (2, 1, "bot", "tie")],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "left out")],
        *[
            (5, 0, "user", long_text),
            (6, 0, "user", long_text),
            (7, 0, "user", long_text + "."),
        ],
    ]
    expected = {
        1: [("", ""), ("user", "again"), ("user", "again")],
        2: [("", ""), ("bot", "tie"), ("user", "tie")],
        **{conv_id: [(role, text)] for conv_id, _, role, text in rows[6:] if conv_id},
    }
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS node", "3 step"
    )
    assert_same_rows(collect_trie_stats(build_trie(turns_df)), reference_trie(expected))
    empty_trie = build_trie(turns_df.limit(0))
    assert (
        collect_trie_stats(empty_trie)
        == compute_prefix_reuse(empty_trie).collect()
        == []
    )


def test_root_is_leaf_when_all_conversations_are_empty(spark):
    ids_df = spark.createDataFrame([(4,), (10,), (4,), (None,)], "conv_id long")
    trie = build_trie(spark.createDataFrame([], TURNS_SCHEMA), ids_df)
    assert collect_trie_stats(trie) == [
        (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())
    ]
    assert compute_prefix_reuse(trie).sort("conv_id").collect() == [
        (n, None, 0, 0, 0) for n in (4, 10)
    ]
