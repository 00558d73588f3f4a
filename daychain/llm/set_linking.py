"""Cluster MinHash candidates into connected components by exact Jaccard similarity.

Large (``crowded``) buckets are never expanded into all their pairs, but no link is lost:

1. The top candidates are verified. This connects most of a large group of near-duplicates with a
   linear number of comparisons, and pairs within a component need no further checks.
2. Members of large buckets go through an exact prefix filter (Xiao et al., "Efficient similarity
   joins for near duplicate detection", 2008), restricted to shingles that occur in multiple
   components. Each is first compared with only the top-ranked set for each shingle in its prefix.
3. Remaining cross-component pairs that pass the filter must also pass a bound on their symmetric
   difference from two small bitmaps (Sandes, Teodoro and Melo, "Bitmap filter", 2020). This runs in
   the join, so the many pairs that share only a template are never materialized or compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.llm.storage import materialize, store_and_count
from daychain.operators.components import connected_components
from daychain.operators.prefilter import prefilter_by_keys
from daychain.operators.skew import join_per_key

_NUM_TOP_CANDIDATES = 2
_PARITY_WORDS = 8


def rank_candidates(collisions: DataFrame) -> DataFrame:
    """Materialize distinct ``(node, target)`` pairs and flag each node's top ones as ``likely``.

    Pairs are ranked by total ``weight``. A collision is ``crowded`` if the node's bucket has
    members that it was not paired with. Such a node may be passed with itself as the target.
    """
    rank = "row_number() OVER (PARTITION BY node ORDER BY node = target, weight DESC, target)"
    return materialize(
        collisions.repartition("node")
        .groupBy("node", "target")
        .agg(F.expr("sum(weight) AS weight"), F.expr("any(crowded) AS crowded"))
        .selectExpr(
            "node", "target", "crowded", f"{rank} <= {_NUM_TOP_CANDIDATES} AS likely"
        )
    )


def candidate_ids(candidates: DataFrame) -> DataFrame:
    """Return the ``id`` of each set that :func:`link_sets` needs."""
    return candidates.selectExpr("explode(array(node, target)) AS id").distinct()


def link_sets(candidates: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each linked ``node`` with its ``root``, the smallest id in its component.

    ``sets`` is a materialized table of ``id`` and ``shingles``. Two sets are linked if their
    Jaccard similarity is at least ``min_percent`` percent.
    """
    components = connected_components(
        _confirmed(candidates.filter("likely"), sets, min_percent)
    )
    crowded_nodes = candidates.filter("crowded").selectExpr("node AS id")
    crowded_nodes = materialize(_with_root(crowded_nodes.distinct(), components, "id"))
    members = prefilter_by_keys(sets, crowded_nodes.select("id")).join(
        crowded_nodes, "id"
    )
    prefixes, count = store_and_count(_prefixes(members, min_percent))

    unverified_pairs = candidates.filter("NOT likely").select("node", "target")
    candidate_pairs = unverified_pairs.union(_best_prefix_pairs(prefixes, min_percent))
    components = _merge_components(components, candidate_pairs, sets, min_percent)
    if not count:
        return components
    bitmaps = _parity_bitmaps(prefilter_by_keys(sets, prefixes.select("id")))
    prefixes = materialize(_with_root(prefixes, components, "id").join(bitmaps, "id"))
    remaining_pairs = _all_prefix_pairs(prefixes, min_percent)
    return _merge_components(components, remaining_pairs, sets, min_percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Targets can be skewed, so they are joined last, with a plain join whose hot keys AQE can split.
    """

    def get_shingle_sets(id_col: str, name: str) -> DataFrame:
        renamed = sets.selectExpr(f"id AS {id_col}", f"shingles AS {name}")
        return prefilter_by_keys(renamed, pairs.select(id_col))

    overlap = "size(array_intersect(own, other))"
    total_size = "(size(own) + size(other))"
    return (
        pairs.filter("node != target")
        .join(get_shingle_sets("node", "own"), "node")
        .join(get_shingle_sets("target", "other"), "target")
        .filter(f"{100 + min_percent}L * {overlap} >= {min_percent}L * {total_size}")
        .select("node", "target")
    )


def _merge_components(
    components: DataFrame, pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify the cross-component ``pairs`` and merge the ``components`` that they link."""
    pairs = _with_root(pairs.distinct(), components, "node")
    pairs = _with_root(pairs, components, "target", "target_root")
    pairs, count = store_and_count(
        pairs.filter("root != target_root").select("node", "target")
    )
    if not count:
        return components
    existing_edges = components.selectExpr("node", "root AS target")
    return connected_components(
        existing_edges.union(_confirmed(pairs, sets, min_percent))
    )


def _with_root(
    df: DataFrame, components: DataFrame, key: str, name: str = "root"
) -> DataFrame:
    roots = components.selectExpr(f"node AS {key}", "root AS known_root")
    joined = df.join(roots, key, "left")
    return joined.withColumn(name, F.coalesce("known_root", key)).drop("known_root")


def _prefixes(members: DataFrame, min_percent: int) -> DataFrame:
    """Return the prefix shingles of each set for prefix filtering.

    These are the shingles that could be the rarest it shares with a similar set in another
    component. ``rest`` counts the set's shingles from that one on, rarest first, and so bounds the
    overlap. Shingles that occur in the same sets, such as those of one passage, sort together and
    collapse into one row.
    """
    postings = members.selectExpr(
        "id", "root", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("bit_xor(xxhash64(id)) AS passage"),
            F.expr("min(root) != max(root) AS is_shared"),
        )
        .filter("is_shared")
    )
    suffix_size = "count(*) OVER (PARTITION BY id ORDER BY holders DESC, passage)"
    return (
        join_per_key(postings, shared_shingles, ["shingle"])
        .selectExpr("id", "size", "passage AS shingle", f"{suffix_size} AS rest")
        .filter(f"100L * rest >= {min_percent}L * size")
        .distinct()
    )


def _parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Build an XOR bitmap for each set, in which every shingle flips one bit."""
    word_index = f"pmod(shiftright(shingle, 6), {_PARITY_WORDS})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    xor_exprs = (
        f"bit_xor(IF({word_index} = {word}, {bit_mask}, 0))"
        for word in range(_PARITY_WORDS)
    )
    postings = sets.selectExpr("id", "explode(shingles) AS shingle")
    return postings.groupBy("id").agg(
        F.expr(f"array({', '.join(xor_exprs)}) AS parity")
    )


def _index_prefixes(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return the shorter prefix that suffices for a pair's smaller set, aliased as ``other``."""
    short_prefixes = prefixes.filter(
        f"{100 + min_percent}L * rest >= {2 * min_percent}L * size"
    )
    return short_prefixes.selectExpr("shingle", "struct(* EXCEPT (shingle)) AS other")


def _best_prefix_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Pair each set, per prefix shingle, with the set that has the fewest shingles before it."""
    sort_key = "struct(other.size - other.rest, other.size, other.id)"
    prefix_index = _index_prefixes(prefixes, min_percent)
    best_per_shingle = prefix_index.groupBy("shingle").agg(
        F.expr(f"min_by(other, {sort_key}) AS other")
    )
    pairs = join_per_key(prefixes, best_per_shingle, ["shingle"]).filter(
        _passes_positional_filter(min_percent)
    )
    return pairs.selectExpr("id AS node", "other.id AS target")


def _all_prefix_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and bitmap filters.

    Each set is first joined to the best-case bounds of each component. This avoids joining it to
    the members of its own component, or of a component that cannot meet the threshold.
    """
    prefix_index = _index_prefixes(prefixes, min_percent).selectExpr(
        "*", "other.root AS other_root"
    )
    best_case = "struct(min(other.size) AS size, max(other.rest) AS rest) AS other"
    is_candidate = f"root != other_root AND other.size <= size AND {_passes_positional_filter(min_percent)}"
    # The Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(parity[{n}] ^ other.parity[{n}])" for n in range(_PARITY_WORDS)
    )
    passes_bitmap_filter = f"{100 + min_percent}L * ({hamming_distance}) <= {100 - min_percent}L * (size + other.size)"
    return (
        prefixes.join(
            prefix_index.groupBy("shingle", "other_root").agg(F.expr(best_case)),
            "shingle",
        )
        .filter(is_candidate)
        .drop("other")
        .join(prefix_index, ["shingle", "other_root"])
        .filter(f"{is_candidate} AND {passes_bitmap_filter}")
        .selectExpr("id AS node", "other.id AS target")
    )


def _passes_positional_filter(min_percent: int) -> str:
    return f"{100 + min_percent}L * least(rest, other.rest) >= {min_percent}L * (size + other.size)"
