"""Test connected components against a flood-fill reference implementation."""

import random

import pytest

from daychain.operators.components import connected_components
from tests.support.graphs import reference_connected_components


def make_graph_edges(seed: int) -> list[tuple[int, int]]:
    """Build a long shuffled path, a star whose hub is not its minimum node, and random edges."""
    rng = random.Random(seed)
    path = rng.sample(range(-300, 300), 600)
    star_edges = [(1200, leaf) for leaf in range(1000, 1400) if leaf != 1200]
    random_edges = [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    return [*zip(path, path[1:]), *star_edges, *random_edges, *random_edges[:20]]


@pytest.mark.parametrize("edges_per_part", [40, 700, 10_000])
def test_labels_nodes_with_minimum_id_in_component(spark, edges_per_part):
    edges = make_graph_edges(edges_per_part)
    edges_df = spark.createDataFrame(edges, "node long, target long")
    actual = connected_components(edges_df, edges_per_part).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(edges).items()
    )


def test_supports_string_nodes_and_ignores_self_loops_and_nulls(spark):
    edges = [("é", "b"), ("b", "c"), ("x", "x"), ("y", None), ("", "z")]
    edges_df = spark.createDataFrame(edges, "node string, target string")
    actual = dict(connected_components(edges_df, 2).collect())
    assert actual == {"é": "b", "b": "b", "c": "b", "": "", "z": ""}


def test_empty_graph_returns_no_nodes(spark):
    assert (
        connected_components(
            spark.createDataFrame([], "node long, target long")
        ).count()
        == 0
    )
