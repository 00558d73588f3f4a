"""Partition any number of vectors with spherical k-means so that every similar pair shares a cell.

If two similar vectors fall in different cells, one of them is within half their distance of the
hyperplane between the two centroids. A vector that close to a boundary is replicated to the
neighbouring cell, so the pair is co-located in the primary cell of one of them.

The same holds within a cell, so oversized cells are split recursively using their own centroids.
These are fitted on the executors and stored in a table, and a task only holds the centroids of one
split at a time.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.ordering import uniform_draw
from daychain.llm.batches import to_list_array, sizes_to_offsets
from daychain.llm.storage import materialize, store_and_count
from daychain.llm.vectors import (
    as_matrix,
    row_blocks,
    sample_unit_vectors,
    sample_farthest_points,
    l2_normalize,
)
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.workers import add_package_to_worker_path

CELL_KEYS = ["scope", "path"]

VECTORS_PER_CELL = 1000
FAN_OUT = 2048
# Approximate maximum number of vectors used to fit the centroids of one split.
SAMPLE_SIZE = 65_536

_SAMPLES_PER_CELL = 128
_KMEANS_ITERATIONS = 10
_ROUNDING_TOLERANCE = 1e-7
# Splitting a cell into fewer children than this is not worth the extra replication.
_MIN_SPLITS = 8
_MAX_REMAINING_PAIR_RATIO = 0.6
_MEMBERS_PER_TASK = 16_384


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions vectors so that pairs with a cosine of at least ``min_cosine`` share a cell.

    ``width`` is the vector dimension, ``vectors_per_cell`` the target cell size excluding replicas,
    and ``fan_out`` the maximum number of child cells per split.
    """

    width: int
    min_cosine: float
    vectors_per_cell: int = VECTORS_PER_CELL
    fan_out: int = FAN_OUT

    def members(self, vectors: DataFrame, num_vectors: int) -> DataFrame:
        """Return one row per vector and cell that it is assigned to within its ``scope``.

        ``path`` identifies the cell by its index at each level, and ``routes`` lists for each level
        the vector's primary cell followed by its replica cells. ``away`` is a bitmask of the levels
        at which the row is a replica; it is 0 for the primary assignment.
        """
        add_package_to_worker_path(vectors.sparkSession)
        members = self._first_level(vectors, num_vectors)
        leaf_members = []
        while (splits := self._divisions(members)) is not None:
            leaf_members.append(
                join_per_key(members, splits.select(*CELL_KEYS), CELL_KEYS, "left_anti")
            )
            members = self._next_level(members, splits)
        return reduce(DataFrame.unionByName, leaf_members, members)

    def _first_level(self, vectors: DataFrame, num_vectors: int) -> DataFrame:
        num_cells = self._parts(num_vectors)
        sample_size = min(num_cells * _SAMPLES_PER_CELL, SAMPLE_SIZE)
        centroids = spherical_kmeans(
            sample_unit_vectors(vectors, num_vectors, self.width, sample_size),
            num_cells,
        )

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return self._routes(self._directions(embeddings), centroids)

        routed = materialize(
            vectors.withColumn(
                "route", F.arrow_udf(assign_cells, "array<int>")("embedding")
            )
        )
        root_columns = (
            "slice(route, 1, 0) AS path",
            "slice(array(route), 1, 0) AS routes",
            "0L AS away",
        )
        return _explode_routes(routed.selectExpr("*", *root_columns))

    def _divisions(self, members: DataFrame) -> DataFrame | None:
        """Return the cells worth splitting with their ``centroids``, or None if there are none."""
        cell_sizes = members.groupBy(*CELL_KEYS).agg(
            F.expr("count_if(away = 0) AS residents"),
            F.expr(f"ceil(count(*) / {_MEMBERS_PER_TASK}) AS tasks"),
        )
        is_oversized = f"residents > {_MIN_SPLITS * self.vectors_per_cell}"
        oversized_cells, count = store_and_count(cell_sizes.filter(is_oversized))
        if not count:
            return None
        sample_size = f"least(residents / {self.vectors_per_cell} * {_SAMPLES_PER_CELL}, {SAMPLE_SIZE})"
        samples = join_per_key(
            members.filter("away = 0"), oversized_cells, CELL_KEYS
        ).filter(f"{uniform_draw(0, 'vec_id', 'path')} * residents < {sample_size}")
        schema = f"{oversized_cells.schema.toDDL()}, centroids array<double>"
        fitted = samples.groupBy(*CELL_KEYS).applyInArrow(
            lambda sample: self._fit(sample), schema
        )
        splits, count = store_and_count(fitted)
        return splits if count else None

    def _fit(self, sample: pa.Table) -> pa.Table:
        """Fit a cell's centroids; return no row if they prune too few pairs (near-duplicates)."""
        unit_vectors = self._directions(sample.sort_by("vec_id")["embedding"])
        centroids = spherical_kmeans(
            unit_vectors, self._parts(sample["residents"][0].as_py())
        )
        routes = self._routes(unit_vectors, centroids)
        primary_frac, member_frac = (
            np.bincount(cells, minlength=len(centroids)) / len(routes)
            for cells in (pc.list_element(routes, 0), routes.flatten())
        )
        cell = sample.select([*CELL_KEYS, "residents", "tasks"])[:1]
        fitted = cell.append_column("centroids", pa.array([centroids.ravel()]))
        return fitted.filter(
            [
                primary_frac @ (2 * member_frac - primary_frac)
                <= _MAX_REMAINING_PAIR_RATIO
            ]
        )

    def _next_level(self, members: DataFrame, splits: DataFrame) -> DataFrame:
        """Assign the members of split cells to child cells, salting large cells across tasks."""
        hot_keys = find_hot_keys(members, CELL_KEYS)
        salted_members = join_per_key(
            members, splits.select(*CELL_KEYS, "tasks"), hot_keys
        ).selectExpr(*members.columns, "pmod(xxhash64(vec_id), tasks) AS task")
        salted_splits = splits.selectExpr(
            *CELL_KEYS, "explode(sequence(0, tasks - 1)) AS task", "centroids"
        )

        def assign_cells(batch: pa.Table, split: pa.Table) -> pa.Table:
            centroids = split["centroids"][0].values.to_numpy().reshape(-1, self.width)
            routes = self._routes(self._directions(batch["embedding"]), centroids)
            return batch.append_column("route", routes)

        cogrouped = salted_members.groupBy(*CELL_KEYS, "task").cogroup(
            salted_splits.groupBy(*CELL_KEYS, "task")
        )
        schema = f"{salted_members.schema.toNullable().toDDL()}, route array<int>"
        return _explode_routes(
            materialize(cogrouped.applyInArrow(assign_cells, schema).drop("task"))
        )

    def _parts(self, num_vectors: int) -> int:
        return min(math.ceil(num_vectors / self.vectors_per_cell), self.fan_out)

    def _directions(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return l2_normalize(as_matrix(embeddings, self.width))

    def _routes(self, unit_vectors: np.ndarray, centroids: np.ndarray) -> pa.ListArray:
        """Return each vector's primary cell followed by its replica cells."""
        half_distance = math.sqrt(2 - 2 * self.min_cosine) / 2
        route_chunks = [pa.array([], pa.list_(pa.int32()))]
        for block in row_blocks(unit_vectors):
            similarities = unit_vectors[block] @ centroids.T
            primary_cells = similarities.argmax(axis=1)
            centroid_distances = np.sqrt(
                (2 - 2 * centroids[primary_cells] @ centroids.T).clip(0)
            )
            margins = similarities.max(axis=1, keepdims=True) - similarities
            rows, cells = np.nonzero(
                margins <= half_distance * centroid_distances + _ROUNDING_TOLERANCE
            )
            sorted_cells = cells[
                np.lexsort((cells != primary_cells[rows], rows))
            ].astype(np.int32)
            route_chunks.append(
                to_list_array(sorted_cells, sizes_to_offsets(np.bincount(rows)))
            )
        return pa.concat_arrays(route_chunks)


class PairOwnership:
    """Determines which member pairs the cell at ``path`` owns, so each pair is processed once.

    At each level a pair is owned by its shared primary cell, or else by the primary cell that the
    other vector is replicated to. If each is replicated to the other's, the lower index is used.
    """

    def __init__(self, path: list[int], routes: pa.ListArray):
        self._levels = []
        for level, cell in enumerate(path):
            route = pc.list_element(routes, level)
            assigned_cells = route.flatten().to_numpy()
            membership = np.zeros((len(route), assigned_cells.max() + 1), bool)
            membership[route.value_parent_indices().to_numpy(), assigned_cells] = True
            self._levels.append(
                (cell, pc.list_element(route, 0).to_numpy(), membership)
            )

    def belong_here(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the member pairs, given by row index, that this cell owns."""
        is_owned = np.ones(len(left), bool)
        for cell, primary, membership in self._levels:
            is_lower = primary[left] <= primary[right]
            lower = np.where(is_lower, left, right)
            higher = np.where(is_lower, right, left)
            is_owned &= (
                np.where(
                    membership[higher, primary[lower]], primary[lower], primary[higher]
                )
                == cell
            )
        return is_owned


def spherical_kmeans(unit_vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids, each the normalized mean of its nearest rows."""
    centroids = sample_farthest_points(unit_vectors, num_cells)
    for _ in range(_KMEANS_ITERATIONS if len(centroids) else 0):
        similarities = (
            unit_vectors[rows] @ centroids.T for rows in row_blocks(unit_vectors)
        )
        assignments = [block.argmax(axis=1) for block in similarities]
        sums = np.zeros_like(centroids)
        np.add.at(sums, np.concatenate(assignments), unit_vectors)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
        )
    return centroids


def _explode_routes(routed: DataFrame) -> DataFrame:
    """Explode ``route`` into one row per cell, extending ``path`` by one level."""
    return routed.selectExpr("*", "explode(route) AS cell").selectExpr(
        "* EXCEPT (path, routes, away, route, cell)",
        "concat(path, array(cell)) AS path",
        "concat(routes, array(route)) AS routes",
        "away | shiftleft(bigint(cell != route[0]), size(path)) AS away",
    )
