"""Connected components using union-find within partitions of bounded size.

Nodes are hash-partitioned. In each iteration, a partition receives the edges incident to its nodes,
finds their components, and contracts them: every node points to its component's minimum node within
its own partition, and only those local minima point to the overall minimum. A root therefore has
one edge per partition rather than one per member, regardless of component size. Based on Kim,
Han and Park, "UniCon: A unified star-operation to efficiently find connected components" (2022).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daychain.sources.scratch import materialize_and_count
from daychain.workers import add_package_to_worker_path

EDGES_PER_PARTITION = 500_000


def connected_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``node`` in the ``(node, target)`` edges to its component's minimum, ``root``.

    Nodes are numbers or strings. Self-loops and edges with a null endpoint are ignored. Every
    iteration is materialized to shared storage, so a lost executor costs at most one iteration.
    """
    add_package_to_worker_path(edges.sparkSession)
    edges, edge_count = materialize_and_count(
        edges.select("node", "target").filter("node != target")
    )
    num_partitions = max(1, math.ceil(edge_count / edges_per_partition))
    node_type = edges.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, target {node_type}, root {node_type}, at_home boolean, changed boolean"

    # Hash the whole edge in the first iteration to spread and reduce a high-degree node's edges.
    partition_expr = f"pmod(xxhash64(node, target), {num_partitions})"
    partitioned_by_node = num_partitions == 1
    while True:
        partitioned_edges = edges.selectExpr(
            "node",
            "target",
            f"pmod(xxhash64(node), {num_partitions}) AS node_part",
            f"pmod(xxhash64(target), {num_partitions}) AS target_part",
        ).selectExpr("*", f"{partition_expr} AS part")
        contracted = partitioned_edges.groupBy("part").applyInArrow(
            _contract_edges, schema
        )
        nodes, changed_count = materialize_and_count(contracted, "changed")
        if partitioned_by_node and not changed_count:
            return nodes.filter("at_home").select("node", "root")
        edges = nodes.filter("node != target")
        partition_expr = "explode(array_distinct(array(node_part, target_part)))"
        partitioned_by_node = True


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]``; ``roots`` maps nodes to their set minimum."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract one partition's edges, setting ``changed`` if its cross-partition edges changed."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["target"].chunks)
    node_ids = endpoints.unique().sort()
    endpoint_indices = (
        pc.index_in(endpoints, value_set=node_ids).to_numpy().astype(np.int64)
    )
    left, right = np.split(endpoint_indices, 2)
    nodes = np.arange(len(node_ids))
    partitions = np.empty(len(node_ids), np.int64)
    partitions[left], partitions[right] = (
        edges["node_part"].to_numpy(),
        edges["target_part"].to_numpy(),
    )

    roots = union_sets(nodes, left, right)
    _, local_roots, group_ids = np.unique(
        partitions * len(node_ids) + roots, return_index=True, return_inverse=True
    )
    targets = np.where(local_roots[group_ids] == nodes, roots, local_roots[group_ids])

    def encode_cut_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        edge_keys = np.maximum(src, dst) * len(node_ids) + np.minimum(src, dst)
        return np.unique(edge_keys[partitions[src] != partitions[dst]])

    changed = not np.array_equal(
        encode_cut_edges(left, right), encode_cut_edges(nodes, targets)
    )
    return pa.table(
        {
            "node": node_ids,
            "target": node_ids.take(targets),
            "root": node_ids.take(roots),
            "at_home": partitions == edges["part"][0].as_py(),
            "changed": np.full(len(node_ids), changed),
        }
    )
