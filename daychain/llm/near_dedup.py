"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is represented by sorting the documents on a different rotation of their signatures, so
those with the longest common prefix are adjacent. A region is the shallowest subtree with at most
``region_size`` documents, so its depth adapts to the local density of the corpus. A document's
candidates are its neighbours within the region.

Identical shingle sets are deduplicated before indexing, and range partitioning spreads even a huge
subtree across many tasks. Subtrees that had to be split are resolved exactly by
:mod:`daychain.llm.set_linking`. A link is therefore missed only if two signatures diverge before
the minimum depth in every tree, which has a probability of 3 in a million at a similarity of 0.8.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from daychain.llm.batches import Columns, to_list_array, map_texts, matrix_to_list_array
from daychain.llm.set_linking import candidate_ids, link_sets, rank_candidates
from daychain.llm.shingles import band_keys, hash_words, minhashes, shingle_sets
from daychain.llm.storage import materialize
from daychain.operators.prefilter import prefilter_by_keys, split_by_keys
from daychain.operators.skew import join_per_key

NUM_TREES = 24
REGION_SIZE = 6

# A tree path is stored in two columns: "trunk" is the band key of the MinHash values up to the
# minimum depth, and "crown" is a suffix holding one byte of each subsequent value.
_MIN_DEPTH = 4
_CROWN_DEPTH = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    trees: int = NUM_TREES,
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if the Jaccard similarity of their full-text shingle sets is at least
    ``min_percent`` percent. The smallest id in a connected component is its ``component_id`` and is
    kept. A text shorter than a shingle counts as one shingle; a null text or one without words is
    never linked. Rows with a null ``doc_id`` are dropped, duplicate rows produce duplicate results,
    and other columns are ignored. Empty input produces empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS id", "text").filter("id IS NOT NULL")
    schema = (
        "id long, n_shingles long, digest binary, trunk array<long>, crown array<long>"
    )
    signatures = materialize(
        map_texts(texts, partial(_compute_signatures, shingle_words, trees), schema)
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            *map(
                F.expr,
                ["min(id) AS id", "first(trunk) AS trunk", "first(crown) AS crown"],
            )
        )
    )

    candidates = rank_candidates(_find_forest_neighbours(distinct_sets, region_size))
    ids = candidate_ids(candidates)
    candidate_texts = prefilter_by_keys(texts, ids).join(ids, "id")
    sets = map_texts(
        candidate_texts,
        partial(_compute_shingle_columns, shingle_words),
        "id long, shingles array<long>",
    )
    components = link_sets(candidates, materialize(sets), min_percent)

    digest_roots = (
        distinct_sets.selectExpr("digest", "id AS node")
        .join(components, "node", "left")
        .selectExpr("digest", "coalesce(root, node) AS root")
    )
    return join_per_key(
        signatures.drop("trunk", "crown"), digest_roots, ["digest"], "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(root, id) = id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Remove the documents that ``groups``, from :func:`find_near_duplicates`, marks as not kept.

    Only rows that match a bitmap prefilter of the duplicate ids are shuffled.
    """
    duplicate_ids = materialize(groups.filter("NOT kept").select("doc_id"))
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS original")
    candidates, unmatched = split_by_keys(keyed_docs, duplicate_ids)
    flagged = candidates.join(
        duplicate_ids.selectExpr("doc_id", "true AS goes"), "doc_id", "left"
    )
    return unmatched.union(flagged.filter("goes IS NULL").drop("goes")).select(
        "original.*"
    )


def _shingle_documents(
    shingle_words: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(docs["text"])
    return shingle_sets(
        words.hashes, words.text_bounds[:-1], words.text_bounds[1:], shingle_words
    )


def _compute_shingle_columns(shingle_words: int, docs: pa.RecordBatch) -> Columns:
    shingles, offsets = _shingle_documents(shingle_words, docs)
    return {
        "id": docs["id"],
        "shingles": to_list_array(shingles.view(np.int64), offsets),
    }


def _compute_signatures(
    shingle_words: int, trees: int, docs: pa.RecordBatch
) -> Columns:
    shingles, offsets = _shingle_documents(shingle_words, docs)
    signatures = minhashes(shingles, offsets, trees * _MIN_DEPTH)
    suffix_indices = _MIN_DEPTH * np.arange(1, trees + 1)[:, None] + np.arange(
        _CROWN_DEPTH
    )
    suffixes = signatures.astype(np.uint8).take(
        suffix_indices.ravel(), axis=1, mode="wrap"
    )
    return {
        "id": docs["id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ],
        "trunk": matrix_to_list_array(band_keys(signatures, _MIN_DEPTH)),
        "crown": matrix_to_list_array(suffixes.view(">i8").astype(np.int64)),
    }


def _find_forest_neighbours(paths: DataFrame, region_size: int) -> DataFrame:
    """Pair neighbouring documents. Band keys differ between trees, so one sort covers all trees."""
    sort_cols = ["trunk", "crown", "id"]
    collision_schema = "node long, target long, weight long, crowded boolean"
    return (
        paths.selectExpr("id", "inline(arrays_zip(trunk, crown))")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_scan_sorted_partition, region_size), collision_schema)
    )


def _scan_sorted_partition(
    region_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the collisions in a sorted partition, buffering one batch and one region at a time.

    A small subtree at the end of a batch is carried over to the next batch. A subtree that may
    extend beyond the buffer, because it is large or touches a partition boundary, is marked
    ``crowded``.
    """
    buffer, is_split_at_start = None, True
    for batch in batches:
        if buffer is not None:
            prefixes = buffer["trunk"].to_numpy()
            last_subtree_start = int(prefixes.searchsorted(prefixes[-1]))
            is_split_at_end = len(buffer) - last_subtree_start > region_size
            flush_count = len(buffer) if is_split_at_end else last_subtree_start
            if flush_count:
                yield _find_collisions(
                    buffer[:flush_count],
                    region_size,
                    is_split_at_start,
                    is_split_at_end,
                )
                is_split_at_start = is_split_at_end
            batch = pa.concat_batches([buffer[flush_count:], batch])
        buffer = batch
    if buffer is not None:
        yield _find_collisions(buffer, region_size, is_split_at_start, True)


def _find_collisions(
    paths: pa.RecordBatch,
    region_size: int,
    is_split_at_start: bool,
    is_split_at_end: bool,
) -> pa.RecordBatch:
    """Pair each document with the others in its region, weighted by common prefix length.

    In a ``crowded`` subtree, each document is also paired with a representative: the smallest id
    among those with the greatest region depth. Among near-duplicates, this is the document closest
    to the original.
    """
    ids, prefixes, suffixes = (
        paths[name].to_numpy() for name in ("id", "trunk", "crown")
    )
    rows = np.arange(len(ids))

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differences = (suffixes[left] ^ suffixes[right]).astype(">i8").view(np.uint8)
        matching_bytes = np.cumprod(
            differences.reshape(-1, _CROWN_DEPTH) == 0, axis=1
        ).sum(axis=1)
        return np.where(
            prefixes[left] == prefixes[right], _MIN_DEPTH + matching_bytes, 0
        )

    prev_match_length = np.append(0, common_prefix_length(rows[1:], rows[:-1]))
    region_depth = np.full(len(ids), _MIN_DEPTH)
    for depth in range(_MIN_DEPTH, _MIN_DEPTH + _CROWN_DEPTH + 1):
        subtree_ids = np.cumsum(prev_match_length < depth)
        region_depth += np.bincount(subtree_ids)[subtree_ids] > region_size

    continuation_rows = np.flatnonzero(prev_match_length >= region_depth)
    right_rows = np.repeat(continuation_rows, region_size - 1)
    left_rows = right_rows - np.tile(np.arange(1, region_size), len(continuation_rows))
    in_region = (left_rows >= 0) & (
        common_prefix_length(right_rows, left_rows.clip(0)) >= region_depth[right_rows]
    )
    right_rows = right_rows[in_region]
    left_rows = left_rows[in_region]
    is_right_larger = ids[right_rows] > ids[left_rows]

    subtree_ids = np.cumsum(prev_match_length == 0) - 1
    is_crowded = np.bincount(subtree_ids) > region_size
    is_crowded[0] |= is_split_at_start
    is_crowded[-1] |= is_split_at_end
    crowded_rows = np.flatnonzero(is_crowded[subtree_ids])
    representatives = np.lexsort((ids, -region_depth, subtree_ids))[
        prev_match_length == 0
    ]

    nodes = np.concatenate(
        [np.where(is_right_larger, right_rows, left_rows), crowded_rows]
    )
    targets = np.concatenate(
        [
            np.where(is_right_larger, left_rows, right_rows),
            representatives[subtree_ids[crowded_rows]],
        ]
    )
    return pa.record_batch(
        {
            "node": ids[nodes],
            "target": ids[targets],
            "weight": common_prefix_length(nodes, targets),
            "crowded": np.arange(len(nodes)) >= len(right_rows),
        }
    )
