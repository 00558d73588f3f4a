"""Near-duplicate detection for embeddings, partitioned by spherical k-means cells.

Vectors are compared only within cells (Abbas et al., "SemDeDup", 2023), using blocked matrix
multiplication. The partitioning in :mod:`daychain.llm.spherical_cells` preserves matches across
cell boundaries, so the centroids affect only performance, never the result.

Exact duplicates are collapsed before comparison. A cell with more than ``block_size`` vectors is
split into blocks, and each task compares one pair of blocks (a tile), skipping pairs in which both
are replicas at the same level. Tasks emit a count and one edge per vector instead of all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.llm.spherical_cells import (
    CELL_KEYS,
    FAN_OUT,
    VECTORS_PER_CELL,
    CellPartitioner,
    PairOwnership,
)
from daychain.llm.storage import materialize
from daychain.llm.vectors import (
    IS_FINITE_NONZERO,
    as_matrix,
    get_count_and_dimension,
    row_blocks,
    l2_normalize,
)
from daychain.operators.components import connected_components, union_sets
from daychain.operators.skew import join_per_key
from daychain.workers import add_package_to_worker_path

BLOCK_SIZE = 2048


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str = "label",
    vectors_per_cell: int = VECTORS_PER_CELL,
    block_size: int = BLOCK_SIZE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two vectors are linked if they have the same non-null value for the ``within`` expression and
    their double-precision cosine similarity is at least ``min_cosine``. The smallest id in each
    connected component is the component id, and that vector is kept. Vectors that are null, zero or
    contain a null or non-finite element have no links. Rows with a null id are dropped, duplicate
    rows count once, other columns are ignored, and empty input produces empty output.
    """
    add_package_to_worker_path(vectors.sparkSession)
    fingerprint_expr = "unhex(md5(to_json(struct(scope, embedding))))"
    fingerprinted_df = materialize(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", f"{within} AS scope", "embedding"
        )
        .filter("vec_id IS NOT NULL")
        .dropDuplicates(["vec_id"])
        .selectExpr("*", f"{fingerprint_expr} AS fingerprint")
    )
    distinct_df = materialize(
        fingerprinted_df.filter(f"scope IS NOT NULL AND {IS_FINITE_NONZERO}")
        .groupBy("fingerprint", "scope", "embedding")
        .agg(F.expr("min(vec_id) AS vec_id"), F.expr("count(*) AS copies"))
    )
    count, dimension = get_count_and_dimension(distinct_df)
    partitioner = CellPartitioner(dimension, min_cosine, vectors_per_cell, fan_out)
    members_df = partitioner.members(distinct_df.drop("fingerprint"), count)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, dimension, min_cosine)

    tiles = _assign_tiles(members_df, block_size).groupBy(
        *CELL_KEYS, "low_block", "high_block"
    )
    edges_df = materialize(
        tiles.applyInArrow(compare, "node long, target long, links long")
    )
    components_df = (
        distinct_df.selectExpr("fingerprint", "vec_id AS node", "copies")
        .join(
            edges_df.groupBy("node").agg(F.expr("sum(links) AS links")), "node", "left"
        )
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, node) AS root",
        )
    )
    ids_df = fingerprinted_df.select("vec_id", "fingerprint")
    return join_per_key(ids_df, components_df, ["fingerprint"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def _assign_tiles(members_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each cell member once per block that its own block must be compared with.

    Members of a block share the same ``away`` bitmask, unless the whole cell fits in one block.
    A cell is skipped if all of its members are replicas at the same level.
    """
    block_counts = (
        f"map_from_entries(collect_list(struct(away, ceil(count / {block_size}))))"
    )
    cells_df = (
        members_df.groupBy(*CELL_KEYS, "away")
        .count()
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr(
                f"IF(sum(count) > {block_size}, {block_counts}, map(0L, 1L)) AS blocks"
            ),
            F.expr("bit_and(away) = 0 AS has_work"),
        )
    )
    mask_expr = "IF(map_contains_key(blocks, away), away, 0L)"
    block_expr = f"struct({mask_expr} AS kind, pmod(xxhash64(vec_id), blocks[{mask_expr}]) AS number)"
    candidate_blocks = "map_filter(blocks, (other, n) -> other & block.kind = 0)"
    return (
        join_per_key(members_df, cells_df.filter("has_work"), CELL_KEYS)
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode({candidate_blocks}) AS (kind, n)")
        .selectExpr("*", "explode(sequence(0, n - 1)) AS number")
        .selectExpr("*", "struct(kind, number) AS other")
        .selectExpr(
            *members_df.columns,
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "block <= other AS is_low",
            "block >= other AS is_high",
        )
    )


def _compare_tile(tile: pa.Table, dimension: int, min_cosine: float) -> pa.Table:
    """Return each linked ``node`` in a tile with its link count and an edge to its local root."""
    column_names = "vec_id", "copies", "away", "is_low", "is_high"
    ids, copies, replica_mask, is_low, is_high = (
        tile[name].to_numpy() for name in column_names
    )
    unit_vectors = l2_normalize(as_matrix(tile["embedding"], dimension))
    ownership = PairOwnership(tile["path"][0].as_py(), tile["routes"].combine_chunks())
    if (is_low & is_high).all():
        # When a block is compared with itself, first-level replicas can be skipped on the left.
        is_low = replica_mask & 1 == 0

    low = np.flatnonzero(is_low)
    high = np.flatnonzero(is_high)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for chunk in row_blocks(low):
        rows, columns = np.nonzero(
            unit_vectors[low[chunk]] @ unit_vectors[high].T >= min_cosine
        )
        left, right = low[chunk][rows], high[columns]
        should_count = (~is_low[right] | (left < right)) & ownership.belong_here(
            left, right
        )
        left = left[should_count]
        right = right[should_count]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_sets(roots, left, right)
    return pa.table({"node": ids, "target": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )
