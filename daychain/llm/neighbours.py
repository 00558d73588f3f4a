"""Approximate nearest neighbour search by inner product, using a permutation index.

Similar vectors rank a set of pivots in a similar order. Each vector is therefore represented by its
nearest pivots, nearest first, and added to those pivots' posting lists. A query reads only the
posting lists of its own nearest pivots to get its Spearman footrule distance to every vector
(Amato, Gennaro and Savino, "MI-File", 2014). Candidates are then reranked exactly in that order, in
batches of doubling size, until a whole batch fails to improve the result. To prevent a dense
cluster from filling a batch and stopping the search early, identical vectors are ranked once, and
vectors with the same leading pivots, such as near-duplicates, are all reranked but count as one
towards the batch size.

The index is sharded by hash, so hot pivots and heavily duplicated vectors cannot cause skew. Each
task holds one shard in memory and streams the queries. Shards are replicated, with the queries
split into blocks across the replicas, only if tasks would otherwise be idle.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daychain.llm.batches import (
    sizes_to_offsets,
    enumerate_groups,
    matrix_to_list_array,
)
from daychain.llm.storage import materialize, store_and_count
from daychain.llm.vectors import (
    IS_FINITE_NONZERO,
    as_matrix,
    get_count_and_dimension,
    row_blocks,
    sample_unit_vectors,
    sample_farthest_points,
)
from daychain.operators.groups import top_per_group
from daychain.operators.skew import shuffle_tasks
from daychain.workers import add_package_to_worker_path

NUM_PIVOTS = 1024
PIVOTS_PER_VECTOR = 64
PIVOT_SAMPLE_SIZE = 8192
VECTORS_PER_SHARD = 32_768
QUERIES_PER_BLOCK = 1024

_INITIAL_CANDIDATES_PER_NEIGHBOUR = 8
_LEADING_PIVOTS = 3
_MIN_SIMILARITY = 0.01
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class PermutationIndex(NamedTuple):
    """Pivots and a materialized table of ``vec_id``, ``embedding``, ``nearest`` and ``shard``."""

    pivots: np.ndarray
    pivots_per_vector: int
    entries: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    pivots_per_vector: int = PIVOTS_PER_VECTOR,
    sample_size: int = PIVOT_SAMPLE_SIZE,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> PermutationIndex:
    """Index ``(vec_id, embedding)`` rows, selecting pivots from at most ``sample_size`` of them.

    Rows with a null id are excluded, as are vectors that are null, zero or have a null or
    non-finite component. Rows are deduplicated by ``vec_id``, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors, dim = get_count_and_dimension(valid_vectors)
    pivots = sample_farthest_points(
        sample_unit_vectors(valid_vectors, num_vectors, dim, sample_size), num_pivots
    )
    num_nearest = min(pivots_per_vector, len(pivots))
    num_shards = max(1, math.ceil(num_vectors / vectors_per_shard))
    entries = _with_nearest_pivots(valid_vectors, pivots, num_nearest).withColumn(
        "shard", _hash_bucket(num_shards)
    )
    return PermutationIndex(pivots, num_nearest, materialize(entries), num_shards)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the exact inner product in double precision, with ties broken by
    the smaller id. The query's own ``vec_id`` is excluded; if fewer than ``k`` vectors remain, all
    are returned. Queries are filtered and deduplicated as in :func:`build_index`. The result is
    empty if either input is empty.
    """
    encoded_queries = _with_nearest_pivots(
        _filter_valid_vectors(queries), index.pivots, index.pivots_per_vector
    )
    stored_queries, num_queries = store_and_count(encoded_queries)
    idle_tasks_per_shard = shuffle_tasks(queries.sparkSession) // index.shards
    num_blocks = max(
        1, min(math.ceil(num_queries / queries_per_block), idle_tasks_per_shard)
    )
    query_replicas = stored_queries.withColumn(
        "block", _hash_bucket(num_blocks)
    ).withColumn("shard", _explode_buckets(index.shards))
    index_replicas = index.entries.withColumn("block", _explode_buckets(num_blocks))
    columns = f"shard * {num_blocks} + block AS tile", "vec_id", "embedding", "nearest"
    shard_results = (
        index_replicas.selectExpr(*columns, "false AS is_query")
        .union(query_replicas.selectExpr(*columns, "true"))
        .repartitionById(index.shards * num_blocks, "tile")
        .sortWithinPartitions("tile", "is_query", "vec_id")
        .mapInArrow(
            partial(_search_tiles, index.pivots.shape, k),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )
    top_k = top_per_group(
        shard_results, ["query_id"], ["-score", "vec_id"], k, position_as="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class InvertedFiles:
    """Posting lists mapping each pivot to the vectors that list it and its rank in each list."""

    def __init__(self, nearest_pivots: np.ndarray, num_pivots: int):
        self._count, self._length = nearest_pivots.shape
        rows, positions = np.divmod(
            np.argsort(nearest_pivots, axis=None, kind="stable"), self._length
        )
        offsets = sizes_to_offsets(
            np.bincount(nearest_pivots.ravel(), minlength=num_pivots)
        )[1:-1]
        self._rows = np.split(rows, offsets)
        self._positions = np.split(positions.astype(float), offsets)
        self.greatest_distance = self._length * (self._length + 1)

    def footrule_distances(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from ``query_pivots`` to each vector's pivot list.

        A pivot missing from a list is ranked just past its end. Disjoint lists therefore have the
        maximum distance, and only shared pivots need to be read.
        """
        rows = np.concatenate([self._rows[pivot] for pivot in query_pivots])
        max_ranks = [
            np.maximum(self._positions[pivot], rank)
            for rank, pivot in enumerate(query_pivots)
        ]
        overlap_scores = np.bincount(
            rows, self._length - np.concatenate(max_ranks), self._count
        )
        return self.greatest_distance - 2 * overlap_scores


class _DuplicateIds:
    """Maps each distinct vector to its ids. Input rows must be in ascending order of ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        _, first_indices, groups = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        self.first_rows, self._sizes = np.unique(
            first_indices[groups], return_counts=True
        )
        self._ids = ids[np.argsort(first_indices[groups], kind="stable")]
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._smallest = self._ids[self._starts]
        self._next = self._ids[self._starts + (self._sizes > 1)]

    def leaders(self, query_id: int) -> np.ndarray:
        """Return each vector's smallest id, skipping ``query_id`` unless it is the only one."""
        return np.where(self._smallest == query_id, self._next, self._smallest)

    def best_ids(
        self, rows: np.ndarray, scores: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for the vectors at ``rows``, excluding ``query_id``."""
        groups, positions = enumerate_groups(np.minimum(self._sizes[rows], k + 1))
        ids = self._ids[self._starts[rows][groups] + positions]
        scores = scores[groups]
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        return ids[top_k], scores[top_k]


def _search_tiles(
    pivot_shape: tuple[int, int], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition in which each tile's vectors, sorted by id, precede its queries."""

    def split_batches_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = 2 * batch["tile"].to_numpy() + np.asarray(batch["is_query"])
            group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
            for start, end in pairwise([*group_starts, len(batch)]):
                yield group_keys[start], batch[start:end]

    loaded_tile = shard = None
    for group_key, group in groupby(split_batches_by_key(), itemgetter(0)):
        (tile, is_query), chunks = divmod(group_key, 2), map(itemgetter(1), group)
        if not is_query:
            loaded_tile, shard = tile, _Shard(
                pa.Table.from_batches(chunks), *pivot_shape
            )
        elif tile == loaded_tile:
            yield from (
                pa.concat_batches(shard.search(pa.table(chunk), k)) for chunk in chunks
            )


class _Shard:
    """One shard's posting lists and distinct vectors, built from rows sorted by ``vec_id``."""

    def __init__(self, entries: pa.Table, num_pivots: int, dim: int):
        vectors = as_matrix(entries["embedding"], dim)
        self._copies = _DuplicateIds(entries["vec_id"].to_numpy(), vectors)
        self._vectors = vectors[self._copies.first_rows]
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        pivot_lists = _pivot_lists(entries)[self._copies.first_rows]
        self._files = InvertedFiles(pivot_lists, num_pivots)
        _, cluster_ids = np.unique(
            pivot_lists[:, :_LEADING_PIVOTS], axis=0, return_inverse=True
        )
        self._weights = 1 / np.bincount(cluster_ids)[cluster_ids]

    def search(self, queries: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` matches in this shard."""
        matrix = as_matrix(queries["embedding"], self._vectors.shape[1])
        query_rows = zip(queries["vec_id"].to_numpy(), matrix, _pivot_lists(queries))
        for query_id, query, query_pivots in query_rows:
            # Footrule similarity depends only on direction. Its square root roughly tracks cosine
            # similarity, so scaling by the vector's norm gives a proxy for the inner product.
            similarity = (
                1
                - self._files.footrule_distances(query_pivots)
                / self._files.greatest_distance
            )
            order = _approx_argsort_desc(
                self._lengths * np.sqrt(similarity + _MIN_SIMILARITY)
            )
            representative_ids = self._copies.leaders(query_id)
            batches = _doubling_batches(
                order[representative_ids[order] != query_id], self._weights, k
            )
            reranked = _rerank(batches, representative_ids, self._vectors, query, k)
            ids, scores = self._copies.best_ids(*reranked, query_id, k)
            yield pa.record_batch(
                [np.full(len(ids), query_id), ids, scores], schema=_RESULT_SCHEMA
            )


def _approx_argsort_desc(values: np.ndarray) -> np.ndarray:
    """Stably argsort positive values, descending, to 3 digits; 16-bit keys sort in linear time."""
    quantized = (values / values.max() * np.finfo(np.float16).max).astype(np.float16)
    return np.argsort(~quantized.view(np.uint16), kind="stable")


def _doubling_batches(
    order: np.ndarray, weights: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield consecutive slices of ``order``, each of which doubles the cumulative weight."""
    cumulative_weights = np.cumsum(weights[order])
    start = 0
    target_weight = _INITIAL_CANDIDATES_PER_NEIGHBOUR * k
    while start < len(order):
        end = cumulative_weights.searchsorted(target_weight, "right")
        yield order[start:end]
        start, target_weight = end, 2 * target_weight


def _rerank(
    batches: Iterator[np.ndarray],
    ids: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and exact scores, stopping once a batch brings no improvement."""
    best_rows = np.empty(0, int)
    best_scores = np.empty(0)
    for batch in batches:
        # Unlike a matrix product, einsum scores identical vectors equally regardless of position.
        scores = np.einsum("ij,j", vectors.take(batch, axis=0), query)
        is_candidate = scores >= (best_scores[-1] if len(best_rows) else -np.inf)
        rows = np.append(best_rows, batch[is_candidate])
        scores = np.append(best_scores, scores[is_candidate])
        top_k = np.lexsort((ids[rows], -scores))[:k]
        if top_k.max() < len(best_rows):
            break
        best_rows = rows[top_k]
        best_scores = scores[top_k]
    return best_rows, best_scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    projected = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return projected.where(f"vec_id IS NOT NULL AND {IS_FINITE_NONZERO}")


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, num_nearest: int
) -> DataFrame:
    add_package_to_worker_path(vectors.sparkSession)

    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        matrix = as_matrix(embeddings, pivots.shape[1])
        pivot_lists = []
        for block in row_blocks(matrix):
            distances = -matrix[block] @ pivots.T
            nearest = np.argpartition(distances, num_nearest - 1)[:, :num_nearest]
            sort_order = np.take_along_axis(distances, nearest, axis=1).argsort()
            pivot_lists.append(
                np.take_along_axis(nearest, sort_order, axis=1).astype(np.int32)
            )
        return matrix_to_list_array(np.concatenate(pivot_lists))

    nearest_col = F.arrow_udf(find_nearest_pivots, "array<int>")("embedding")
    return vectors.dropDuplicates(["vec_id"]).withColumn("nearest", nearest_col)


def _pivot_lists(table: pa.Table) -> np.ndarray:
    return (
        table["nearest"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(vec_id), {num_buckets}))")


def _explode_buckets(num_buckets: int) -> Column:
    return F.expr(f"explode(sequence(0, {num_buckets - 1}))")
