"""Test nearest-neighbour search and embedding deduplication against all-pairs comparison."""

import numpy as np
import pytest

from daychain.llm import queries
from daychain.llm.embedding_dedup import find_embedding_duplicates
from daychain.llm.neighbours import InvertedFiles, build_index, search
from daychain.llm.spherical_cells import CellPartitioner, spherical_kmeans
from daychain.llm.vectors import l2_normalize
from tests.llm.support import read_sample_rows
from tests.support.graphs import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"
DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_embeddings_df(spark, matrix: np.ndarray, labels=None):
    labels = [0] * len(matrix) if labels is None else labels.tolist()
    return spark.createDataFrame(
        zip(range(len(matrix)), matrix.tolist(), labels), SCHEMA
    )


def compute_recall(rows: list, matrix: np.ndarray, k: int) -> float:
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert len(rows) == k * len(matrix[::20])
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id]) for row in rows
    )
    kth_best = np.sort(scores, axis=1)[:, -k]
    return np.mean([row.score >= kth_best[row.query_id] - 1e-9 for row in rows])


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    rankings = np.array([rng.permutation(12)[:5] for _ in range(30)])
    positions = np.full((30, 12), 5)
    np.put_along_axis(positions, rankings, np.arange(5), axis=1)
    distances = InvertedFiles(rankings, 12).footrule_distances(rankings[0])
    assert distances.tolist() == np.abs(positions - positions[0]).sum(axis=1).tolist()


@pytest.mark.parametrize("shape", ["even", "unequal lengths", "crowded"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    matrix = l2_normalize(rng.normal(size=(4000, 64)))
    if shape == "unequal lengths":
        matrix *= rng.lognormal(0, 0.5, (4000, 1))
    if shape == "crowded":
        matrix[::3] = l2_normalize(matrix[0] + 0.1 * matrix[::3])
    vectors = make_embeddings_df(spark, matrix)
    index = build_index(vectors, sample_size=2000, vectors_per_shard=2000)
    rows = search(
        index, vectors.filter("vec_id % 20 = 0"), 10, queries_per_block=80
    ).collect()
    assert compute_recall(rows, matrix, 10) >= 0.95


@pytest.mark.parametrize("noise", [0, 0.001])
def test_search_does_not_stop_early_with_many_duplicate_groups(spark, noise):
    rng = np.random.default_rng(4)
    originals = l2_normalize(rng.normal(size=(10_000, 64)))
    duplicates = np.repeat(originals[:20], 500, axis=0) + rng.normal(
        0, noise, (10_000, 64)
    )
    matrix = rng.permutation(np.concatenate([originals, duplicates]))
    vectors = make_embeddings_df(spark, matrix)
    rows = search(build_index(vectors), vectors.filter("vec_id < 500"), 20).collect()
    scores = matrix[:500] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    kth_best = np.sort(scores, axis=1)[:, -20]
    assert len({(row.query_id, row.vec_id) for row in rows}) == len(rows) == 500 * 20
    hits = [
        scores[row.query_id, row.vec_id] >= kth_best[row.query_id] - 1e-9
        for row in rows
    ]
    recall = np.mean(hits)
    assert recall >= 0.97


def test_search_returns_lowest_duplicate_ids_and_excludes_query(spark):
    vectors = make_embeddings_df(
        spark, np.array([[1.0, 0.0], [1.0, 1.0], [1.0, 2.0], *[[1.0, 0.0]] * 5])
    )
    index = build_index(vectors)
    query_vectors = vectors.filter("vec_id IN (0, 3)")
    for k in (2, 5):
        neighbour_ids = [
            row.vec_id for row in sorted(search(index, query_vectors, k).collect())
        ]
        assert neighbour_ids == [1, 2, 3, 4, 5][:k] + [0, 1, 2, 4, 5][:k]


def test_search_handles_edge_cases_and_ties(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_rows = [(None, [9.0, 9.0]), *enumerate(DEGENERATE_VECTORS, 10)]
    rows = [(*row, None) for row in valid_rows + invalid_rows]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    result_df = search(
        build_index(vectors), vectors.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]
    assert search(build_index(vectors.limit(0)), vectors, 20).collect() == []
    assert search(build_index(vectors), vectors.limit(0), 20).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, sample_dir).collect(), matrix, 20
        )
        >= 0.95
    )


def test_spherical_kmeans_recovers_cluster_directions():
    rng = np.random.default_rng(2)
    points = l2_normalize(
        np.eye(8)[rng.integers(0, 4, 400)] + rng.normal(0, 0.1, (400, 8))
    )
    assert spherical_kmeans(points, 4).max(axis=0)[:4].min() > 0.99


@pytest.mark.usefixtures("split_hot_keys")
def test_duplicate_pairs_are_counted_exactly_once_across_cells_and_blocks(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1500, 4))
    labels = rng.integers(0, 2, 1500)
    matrix[::3] = matrix[0] + 0.08 * matrix[::3]
    matrix[1::10] = matrix[3]
    unit_vectors = l2_normalize(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = reference_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(1500)
    ]
    vectors = make_embeddings_df(spark, matrix, labels)
    result_df = find_embedding_duplicates(vectors, vectors_per_cell=60, block_size=50)
    assert sorted(result_df.collect()) == expected


@pytest.mark.usefixtures("split_hot_keys")
def test_deduplication_is_exact_when_oversized_cells_are_split_recursively(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(3000, 3))
    labels = rng.integers(0, 2, 3000)
    matrix[::3] = matrix[0] + 0.02 * matrix[::3]
    unit_vectors = l2_normalize(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.997) & (labels[:, None] == labels)
    roots = reference_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(3000)
    ]
    options = {"vectors_per_cell": 5, "block_size": 40, "fan_out": 4}
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, matrix, labels), 0.997, **options
    )
    assert sorted(result_df.collect()) == expected


def test_partitioner_splits_large_cells_but_not_tight_clusters(spark):
    matrix = np.random.default_rng(6).normal(size=(3000, 3))
    matrix[2000:] = matrix[0] + 0.001 * matrix[2000:]
    vectors = make_embeddings_df(
        spark, matrix, np.arange(3000) // 2000
    ).withColumnRenamed("label", "scope")
    members = CellPartitioner(3, 0.9999, vectors_per_cell=8, fan_out=4).members(
        vectors, 3000
    )
    cells = members.filter("away = 0").groupBy("scope", "path").count().collect()
    uniform_cells = [(len(path), size) for scope, path, size in cells if scope == 0]
    assert sum(size for _, size in uniform_cells) == 2000
    assert len(uniform_cells) > 4 * 4 and all(
        depth > 1 and size <= 64 for depth, size in uniform_cells
    )
    assert [(len(path), size) for scope, path, size in cells if scope] == [(1, 1000)]


def test_deduplication_handles_edge_cases(spark):
    duplicates = [
        (1, [1e200, 0.0], 0),
        (2, [3.0], 0),
        (2, [3.0], 0),
        (3, [1.0, 0.01], 0),
    ]
    singletons = [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (6, [1.0, 0.0], 1)]
    singletons += [
        (n, vector, 0) for n, vector in enumerate(DEGENERATE_VECTORS * 2, 10)
    ]
    vectors = spark.createDataFrame(
        [*duplicates, *singletons, (None, [1.0], 0)], SCHEMA
    )
    actual = find_embedding_duplicates(
        vectors.selectExpr("*", "1 AS cell", "2 AS kept")
    ).collect()
    expected = [(n, 2, 1, n == 1) for n in (1, 2, 3)] + [
        (n, 0, n, True) for n, _, _ in singletons
    ]
    assert sorted(actual) == expected
    assert find_embedding_duplicates(vectors.limit(0)).collect() == []
