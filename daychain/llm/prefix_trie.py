"""Build a conversation prefix trie, aggregating counts in arrays indexed by a minimal perfect hash.

Each node is a distinct prefix of turns, identified by a 128-bit digest. A shared prefix only needs
to be encoded and attended to once, so the trie shows where prefix caching saves work.

Conversations are hash-partitioned into shards, with long ones split into segments, so shards stay
small even when a prefix or a whole conversation is very common. Each shard maps its distinct
digests to consecutive slots, scatter-adds its counts into arrays, and aggregates them bottom-up.

A node can appear in many shards. To avoid double counting, per-node metrics are attributed to its
owner, the conversation with the lowest ID, so partial counts can be summed across shards. The nodes
a conversation owns form a suffix of its path, so one ownership row (a "claim") describes them all.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.llm.batches import sizes_to_offsets
from daychain.llm.mixing import WORD_COUNT
from daychain.llm.perfect_hash import PerfectHash
from daychain.llm.storage import materialize, store_and_count
from daychain.operators.ordered import running_totals
from daychain.operators.skew import join_per_key
from daychain.workers import add_package_to_worker_path

TURNS_PER_SHARD = 65_536
TURNS_PER_SEGMENT = 1_024
# Turns are sorted in blocks of 1,024 consecutive turn numbers.
TURN_BLOCK = "shiftright(turn, 10)"

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DIGEST_TYPE = pa.binary(16)
_ID_BLOCK = "shiftright(conv_id, 8)"
_NODES_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """Trie ``nodes``, plus ``paths`` mapping each ``conv_id`` and ``depth`` to a ``node``.

    Each ``node`` has a ``parent``, a ``depth`` and the ``tokens`` count of its last turn.
    ``conv_id`` and ``parent_conv_id`` are the lowest conversation IDs of the node and its parent.
    ``n_convs`` counts its conversations, ``n_children`` its children and ``n_leaves`` the leaves in
    its subtree. ``saved_tokens`` counts tokens saved by deduplicating shared turns in the subtree.
    """

    nodes: DataFrame
    paths: DataFrame

    @property
    def ends(self) -> DataFrame:
        """The terminal ``node`` of each ``conv_id``."""
        return self.paths.filter("is_last").select("conv_id", "node")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = WORD_COUNT,
    turns_per_shard: int = TURNS_PER_SHARD,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values; those with no turns end at the root.
    ``tokens`` is a SQL expression for the size of a turn's ``text`` and defaults to the word count.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` are dropped. Null
    turn numbers sort first, ties are broken by role and then text hash, and duplicate rows count as
    separate turns. Texts are hashed in full and never shuffled. Other columns are ignored. With no
    conversations, the trie is empty and has no root.
    """
    add_package_to_worker_path(turns.sparkSession)
    visits, num_visits = store_and_count(
        _build_node_visits(turns, conversations, tokens)
    )
    num_shards = max(1, math.ceil(num_visits / turns_per_shard))

    def shard_expr(segment: str) -> str:
        return f"pmod(xxhash64(conv_id, {segment}), {num_shards})"

    sharded_visits = visits.selectExpr(
        "*", f"{shard_expr(f'depth DIV {turns_per_segment}')} AS shard"
    )
    shard_ids = f"transform(sequence(0, last_depth DIV {turns_per_segment}), s -> {shard_expr('s')})"
    claims = _summarize_ownership(visits).selectExpr(
        "*", f"explode(array_distinct({shard_ids})) AS shard"
    )
    node_schema = "node binary, parent binary, depth long, tokens long, conv_id long"
    partial_counts = (
        sharded_visits.groupBy("shard")
        .cogroup(claims.groupBy("shard"))
        .applyInArrow(
            partial(_count_shard, turns_per_segment),
            ", ".join([node_schema, *(f"{name} long" for name in _COUNT_COLUMNS)]),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    nodes = partial_counts.groupBy("node", "parent", "depth", "tokens")
    nodes = materialize(nodes.agg(F.min("conv_id").alias("conv_id"), *sum_exprs))
    internal_nodes = nodes.filter("n_children > 0")
    parents = internal_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    nodes_with_parents = join_per_key(nodes, parents, ["parent"], "left")
    return PrefixTrie(
        nodes_with_parents.select(*nodes.columns, "parent_conv_id"), visits
    )


def compute_prefix_reuse(trie: PrefixTrie) -> DataFrame:
    """Compute each conversation's prefix reuse, assuming conversations are encoded in ID order.

    ``reused_turns`` is the length of the longest prefix shared with an earlier conversation, and
    ``from_conv_id`` is the first conversation with that prefix, or null if nothing is reused.
    ``reused_tokens`` counts the tokens in the prefix and ``new_tokens`` the rest. Reused tokens sum
    to the root's ``saved_tokens``. Conversations with no turns get zero counts, and an empty trie
    returns an empty DataFrame.
    """
    shared_nodes = trie.nodes.filter("n_convs > 1 AND depth > 0").selectExpr(
        "node", "conv_id AS owner"
    )
    visits = trie.paths.select("conv_id", "depth", "node", "tokens")
    is_reused = "owner < conv_id"
    return (
        join_per_key(visits, shared_nodes, ["node"], "left")
        .groupBy("conv_id")
        .agg(
            F.expr(f"max(IF({is_reused}, owner, NULL)) AS from_conv_id"),
            F.expr(f"count_if({is_reused}) AS reused_turns"),
            F.expr(f"sum(IF({is_reused}, tokens, 0)) AS reused_tokens"),
            F.expr(f"sum(IF({is_reused}, 0, tokens)) AS new_tokens"),
        )
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the conversations ending at each node.

    The checksum is the SHA-256 of the comma-separated IDs in ascending order. Blocks of IDs are
    sorted and serialized in parallel; only the hashing, which is sequential, streams the full list.
    """
    ids_expr = F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
    digests = (
        trie.ends.groupBy("node", F.expr(f"{_ID_BLOCK} AS block"))
        .agg(ids_expr)
        .repartition("node")
        .sortWithinPartitions("node", "block")
        .mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    )
    defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(digests, "node", "left").fillna(defaults)


def _build_node_visits(
    turns: DataFrame, conversations: DataFrame | None, tokens: str
) -> DataFrame:
    """Return one row per node on each conversation's path, including the root.

    A prefix digest is the XOR of its turns' hashes, each salted with the turn's depth. Unlike a
    hash chain, this can be computed in parallel across the blocks of a very long conversation.
    """
    content_exprs = "coalesce(role, ''), coalesce(text, '')"
    hashed_turns = materialize(
        turns.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id",
            "1 AS step",
            "bigint(turn) AS turn",
            "coalesce(role, '') AS role",
            f"xxhash64(1, {content_exprs}) AS said_high",
            f"xxhash64(2, {content_exprs}) AS said_low",
            f"bigint(coalesce({tokens}, 0)) AS tokens",
        )
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.selectExpr("bigint(conv_id)").dropna())
    roots = conv_ids.distinct().selectExpr("conv_id", "0 AS step", "0L AS tokens")
    steps = hashed_turns.unionByName(roots, allowMissingColumns=True)

    window_args = (
        ["conv_id"],
        TURN_BLOCK,
        ["step", "turn", "role", "said_high", "said_low"],
    )
    high = "xxhash64(depth, said_high)"
    low = "xxhash64(depth, said_low)"
    prefix_totals = running_totals(
        running_totals(
            steps, *window_args, depth=("sum", "step"), spent=("sum", "tokens")
        ),
        *window_args,
        high=("bit_xor", high),
        low=("bit_xor", low),
    )
    return prefix_totals.selectExpr(
        "conv_id",
        "depth",
        f"{_as_digest('high', 'low')} AS node",
        f"IF(depth > 0, {_as_digest(f'high ^ {high}', f'low ^ {low}')}, NULL) AS parent",
        "tokens",
        "total_spent - spent AS later_tokens",
        "depth = total_depth AS is_last",
    )


def _as_digest(high: str, low: str) -> str:
    return f"unhex(concat(lpad(hex({high}), 16, '0'), lpad(hex({low}), 16, '0')))"


def _summarize_ownership(visits: DataFrame) -> DataFrame:
    """Return the depth range, token total and leaf count (0 or 1) of each owner's nodes."""
    nodes = visits.groupBy("node", "depth", "tokens").agg(
        F.expr("min(conv_id) AS conv_id"), F.expr("every(is_last) AS is_leaf")
    )
    return nodes.groupBy("conv_id").agg(
        F.expr("min(depth) AS own_depth"),
        F.expr("max(depth) AS last_depth"),
        F.expr("sum(tokens) AS own_tokens"),
        F.expr("count_if(is_leaf) AS own_leaves"),
    )


def _count_shard(
    turns_per_segment: int, visits: pa.Table, claims: pa.Table
) -> pa.Table:
    """Compute partial counts for every node in one shard."""
    columns = "conv_id", "depth", "tokens", "later_tokens", "is_last"
    conv_ids, depths, tokens, later_tokens, is_last = (
        visits[name].to_numpy() for name in columns
    )
    claims = claims.take(
        pc.index_in(visits["conv_id"], claims["conv_id"].combine_chunks())
    )
    first_owned_depths = (
        claims["own_depth"].fill_null(np.iinfo(np.int64).max).to_numpy()
    )
    owned_tokens = claims["own_tokens"].fill_null(0).to_numpy()
    owned_leaves = claims["own_leaves"].fill_null(0).to_numpy()

    levels = depths % turns_per_segment
    node_table = _NodeTable(visits["node"], visits["parent"], levels)
    # The last visit in a segment carries the counts for the rest of its conversation.
    is_segment_end = is_last | (levels == turns_per_segment - 1)
    saved_tokens = tokens * (depths < first_owned_depths) + is_segment_end * np.maximum(
        later_tokens - owned_tokens, 0
    )
    counts = {
        "conv_id": node_table.smallest(conv_ids),
        "n_convs": node_table.accumulate(node_table.scatter(is_segment_end)),
        "n_children": node_table.scatter(~is_last & (depths + 1 >= first_owned_depths)),
        "n_leaves": node_table.accumulate(
            node_table.scatter(is_segment_end * owned_leaves)
        ),
        "saved_tokens": node_table.accumulate(node_table.scatter(saved_tokens)),
    }
    node_attrs = visits.select(["node", "parent", "depth", "tokens"]).take(
        node_table.examples
    )
    return pa.table(
        {**dict(zip(node_attrs.column_names, node_attrs.columns)), **counts}
    )


class _NodeTable:
    """Index that maps distinct visited nodes to consecutive slots and tracks their parents' slots.

    ``levels`` holds each visit's depth relative to the start of its segment. ``examples`` holds
    the index of one representative visit per slot.
    """

    def __init__(
        self, nodes: pa.ChunkedArray, parents: pa.ChunkedArray, levels: np.ndarray
    ):
        perfect_hash = PerfectHash(_digests_to_keys(nodes.unique()))
        self._slots = perfect_hash.slots(_digests_to_keys(nodes.combine_chunks()))
        self.examples = np.empty(len(perfect_hash), np.int64)
        self.examples[self._slots] = np.arange(len(nodes))

        parent_slots = np.full(len(nodes), -1)
        parent_slots[levels > 0] = perfect_hash.slots(
            _digests_to_keys(parents.filter(levels > 0).combine_chunks())
        )
        self._parents = parent_slots[self.examples]
        if not np.array_equal(self._parents[self._slots], parent_slots):
            raise ValueError("two different prefixes have the same digest")
        levels = levels[self.examples]
        self._by_level = np.split(
            np.argsort(levels), sizes_to_offsets(np.bincount(levels))[1:-1]
        )

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-visit ``values`` by slot."""
        sums = np.zeros(len(self.examples), np.int64)
        np.add.at(sums, self._slots, values.astype(np.int64))
        return sums

    def smallest(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of the per-visit ``values`` for each slot."""
        min_values = values[self.examples]
        np.minimum.at(min_values, self._slots, values)
        return min_values

    def accumulate(self, sums: np.ndarray) -> np.ndarray:
        """Roll up per-slot ``sums`` into subtree totals, bottom-up and in place."""
        for slots in reversed(self._by_level[1:]):
            np.add.at(sums, self._parents[slots], sums[slots])
        return sums


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    fixed_width = digests.cast(_DIGEST_TYPE)
    halves = np.frombuffer(
        fixed_width.buffers()[1] or b"",
        "<u8",
        2 * len(fixed_width),
        16 * fixed_width.offset,
    )
    return halves.reshape(-1, 2)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        blocks = (
            block
            for batch in batches
            for block in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_blocks in groupby(blocks, itemgetter(0)):
            digest = hashlib.sha256(next(node_blocks)[1].encode())
            for _, ids in node_blocks:
                digest.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digest_rows = iter_digests()
    while batch := list(islice(digest_rows, _NODES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
