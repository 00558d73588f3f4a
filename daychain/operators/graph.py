"""Resolve link chains of any length by pointer jumping, in a logarithmic number of iterations.

Every iteration is materialized to shared storage, so query plans stay short and a lost executor
costs at most one iteration.
"""

from pyspark.sql import DataFrame

from daychain.operators.skew import HotKeys, find_hot_keys, join_per_key
from daychain.sources.scratch import materialize, materialize_and_count


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links to their terminal nodes, returning ``(node, target, hops)``.

    The graph must be acyclic, with at most one outgoing link per node. ``links`` is read several
    times, so it should be materialized. Most nodes are leaves with no incoming links; they are
    excluded from the iterations and resolved in one final join.
    """
    paths = links.selectExpr("node", "target", "1 AS hops", "true AS open")
    internal_paths = paths.join(
        links.selectExpr("target AS node").distinct(), "node", "left_semi"
    )
    internal_paths = _apply_pointer_jumping(materialize(internal_paths))
    return materialize(
        _extend_paths(paths, internal_paths, find_hot_keys(links, ["target"])).drop(
            "open"
        )
    )


def _apply_pointer_jumping(paths: DataFrame) -> DataFrame:
    """Self-join the paths until none is ``open``, doubling their length in each iteration."""
    has_open_paths = True
    while has_open_paths:
        extended = _extend_paths(paths, paths, find_hot_keys(paths, ["target"]))
        paths, has_open_paths = materialize_and_count(extended, "open")
    return paths


def _extend_paths(
    paths: DataFrame, next_paths: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Extend each path with the one starting at its target; it stays ``open`` if that one is."""
    extensions = next_paths.selectExpr(
        "node AS target", "struct(target, hops, open) AS sequel"
    )
    return join_per_key(paths, extensions, hot_keys, "left").selectExpr(
        "node",
        "coalesce(sequel.target, target) AS target",
        "hops + coalesce(sequel.hops, 0) AS hops",
        "coalesce(sequel.open, false) AS open",
    )
