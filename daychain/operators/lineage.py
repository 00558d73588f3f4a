"""Operators on the lineage table, where a history is a group of reports that share an anchor.

An older copy's checksum chain is a prefix of a newer copy's. A head is a report that no other
report extends. A history whose copies have diverged is forked and has multiple heads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.dates import MIN_VALID_CODE
from daychain.functions.history import ANCHOR_DIGITS, TOKEN_DIGITS
from daychain.functions.ordering import (
    greatest_text_first,
    largest_first,
    rank,
    random_sort_key,
    uniform_draw,
)
from daychain.functions.quoting import identifier, literal
from daychain.operators.groups import best_per_group, top_per_group
from daychain.operators.ordered import number_in_groups
from daychain.operators.skew import find_hot_keys, join_per_key

MOST_COMPLETE_FIRST = (largest_first("ndays_with_session_data"), "id")
COMPLETENESS = rank(MOST_COMPLETE_FIRST[:1], "id", "ndays_with_session_data")

GROUPING_RULES = {
    "anchor": ("checksum",),
    "anchor_ping": ("checksum", "this_code"),
    "anchor_pings": ("checksum", "this_code", "last_code"),
    "anchor_platform": ("checksum", "channel", "os", "xpcomabi"),
    "chain": ("checksum_all",),
}

# Rows from a text export can have a null id, or share an id with a different report.
_HEAD_ORDER = (MOST_COMPLETE_FIRST[0], "id IS NULL", "id", "xxhash64(checksum_all)")

# Maximum history size to collect into one row. Larger histories are identified by hash bucket.
MAX_FOLDED_ROWS = 256
_HASH_BUCKET = "int(pmod(xxhash64(checksum), 65536))"
_NO_LIMIT = 2**31 - 1


def lineage_candidates(lineage: DataFrame) -> DataFrame:
    """Return the rows that belong to a history: valid rows with an anchor."""
    return lineage.filter("valid AND chosen_date != ''")


def head_records(
    lineage: DataFrame,
    max_rec_per_group: int = 1,
    max_folded_rows: int = MAX_FOLDED_ROWS,
) -> DataFrame:
    """Return up to ``max_rec_per_group`` heads per history, with ``head_rank`` by completeness.

    A single head needs only an aggregation. For multiple heads, each history is shuffled once and
    folded in rank order. Histories larger than ``max_folded_rows`` are never collected into one
    row; aggregating by chain prefix yields the same heads.
    """
    if max_rec_per_group < 1:
        raise ValueError(
            f"max_rec_per_group must be at least 1, not {max_rec_per_group}"
        )
    candidates = lineage_candidates(lineage).drop("head_rank")
    if max_rec_per_group == 1:
        heads = best_per_group(candidates, ["checksum"], _HEAD_ORDER)
        return heads.selectExpr("*", "1 AS head_rank")

    hot_buckets, chain_lengths = (
        candidates.groupBy("checksum")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("collect_set(length(checksum_all)) AS lengths"),
        )
        .filter(f"size > {max_folded_rows:d}")
        .selectExpr(f"{_HASH_BUCKET} AS slot", "explode(lengths) AS length")
        .selectExpr("collect_set(slot)", "collect_set(length)")
        .first()
    )
    if not hot_buckets:
        return _heads_by_folding(candidates, max_rec_per_group)
    is_hot = f"{_HASH_BUCKET} IN ({', '.join(map(str, hot_buckets))})"
    regular_heads = _heads_by_folding(
        candidates.filter(f"NOT {is_hot}"), max_rec_per_group
    )
    hot_heads = _heads_by_prefix(
        candidates.filter(is_hot), chain_lengths, max_rec_per_group
    )
    return regular_heads.union(hot_heads)


def all_heads(lineage: DataFrame) -> DataFrame:
    """Return :func:`head_records` with no per-history limit and no ``head_rank`` column."""
    return head_records(lineage, _NO_LIMIT).drop("head_rank")


def _heads_by_folding(candidates: DataFrame, limit: int) -> DataFrame:
    """Fold over each history in rank order, keeping reports that no selected head extends."""
    sorted_reports = f"sort_array(collect_list(struct({rank(_HEAD_ORDER)}, struct(*) AS report))).report"
    is_continued = (
        "exists(heads, head -> startswith(head.checksum_all, report.checksum_all))"
    )
    merge_expr = f"IF(size(heads) >= {limit:d} OR {is_continued}, heads, array_append(heads, report))"
    heads_expr = (
        f"aggregate(reports, slice(reports, 1, 0), (heads, report) -> {merge_expr})"
    )
    return (
        candidates.groupBy("checksum")
        .agg(F.expr(f"{sorted_reports} AS reports"))
        .selectExpr(f"posexplode({heads_expr}) AS (place, head)")
        .selectExpr("head.*", "place + 1 AS head_rank")
    )


def _heads_by_prefix(
    candidates: DataFrame, lengths: Sequence[int], limit: int
) -> DataFrame:
    """Explode chains into prefixes and keep the reports that rank first for their own full chain.

    ``lengths`` lists all distinct chain lengths. Rows for shorter prefixes carry no report data,
    and partial aggregation emits one row per prefix per task, so shared prefixes are cheap.
    """
    prefix_lengths = f"filter(array({', '.join(map(str, lengths))}), cut -> cut <= length(checksum_all))"
    report_struct = f"struct({', '.join(map(identifier, candidates.columns))})"
    report_or_null = f"IF(_cut = length(checksum_all), {report_struct}, NULL)"
    heads = (
        candidates.selectExpr("*", f"explode({prefix_lengths}) AS _cut")
        .groupBy("checksum", F.expr("unhex(md5(left(checksum_all, _cut)))"))
        .agg(F.expr(f"min_by({report_or_null}, {rank(_HEAD_ORDER)}) AS head"))
        .filter("head IS NOT NULL")
        .select("head.*")
    )
    return top_per_group(
        heads, ["checksum"], _HEAD_ORDER, limit, position_as="head_rank"
    )


def map_to_heads(lineage: DataFrame) -> DataFrame:
    """Map each candidate to the most complete report whose chain starts with the candidate's.

    Chains are exploded into prefixes, and each chain is joined to the best report for that prefix.
    Prefixes are generated only at chain lengths that occur in the history and are shuffled as
    hashes, so the cost scales with the number of days rather than the number of report pairs.
    """
    chains = lineage_candidates(lineage).selectExpr(
        "id",
        "checksum",
        "checksum_all",
        "ndays_with_session_data",
        "unhex(md5(checksum_all)) AS digest",
    )
    reports = chains.distinct()
    lengths = chains.groupBy("checksum").agg(
        F.expr("collect_set(length(checksum_all)) AS lengths")
    )
    prefix_heads = (
        join_per_key(reports, lengths, find_hot_keys(chains, ["checksum"]))
        .selectExpr("*", "explode(lengths) AS cut")
        .filter("cut <= length(checksum_all)")
        .groupBy("checksum", F.expr("unhex(md5(left(checksum_all, cut))) AS digest"))
        .agg(F.expr(f"min({COMPLETENESS}) AS head"))
    )
    mapped = join_per_key(
        reports, prefix_heads, find_hot_keys(chains, ["checksum", "digest"])
    )
    return mapped.selectExpr(
        "id",
        "checksum",
        "head.id AS head_id",
        "head.id = id AS is_head",
        "head.ndays_with_session_data - ndays_with_session_data AS days_behind",
    )


def mark_continued(chains: DataFrame, *tie_breakers: str) -> DataFrame:
    """Flag chains superseded by a longer one, or an equal one with a smaller id, as ``continued``.

    In lexicographic order a chain is immediately followed by its extensions, so only the next row
    needs checking. Among rows with the same chain and id, the last by ``tie_breakers`` wins.
    """
    order = ["checksum_all", greatest_text_first("id"), *tie_breakers]
    numbered = number_in_groups(chains, ["checksum"], order, following=["checksum_all"])
    is_continued = "coalesce(startswith(next_checksum_all, checksum_all), false)"
    return numbered.selectExpr(*chains.columns, f"{is_continued} AS continued")


def fork_points(lineage: DataFrame) -> DataFrame:
    """Return the common prefixes after which copies of a history diverge.

    Every fork appears as the first difference between two lexicographically adjacent chains.
    Prefixes are generated only at those depths, so histories without forks add no work.
    """
    remainder = f"(length(checksum_all) - {ANCHOR_DIGITS}) % {TOKEN_DIGITS}"
    chains = (
        lineage_candidates(lineage)
        .filter(f"length(checksum_all) >= {ANCHOR_DIGITS + TOKEN_DIGITS}")
        .selectExpr(
            "id",
            "checksum",
            f"left(checksum_all, length(checksum_all) - {remainder}) AS chain",
        )
    )
    differences = (
        f"zip_with({_tokens('chain')}, {_tokens('next_chain')}, (a, b) -> a != b)"
    )
    fork_depths = (
        number_in_groups(
            chains.drop("id"), ["checksum"], ["chain"], following=["chain"]
        )
        .filter("NOT startswith(next_chain, chain)")
        .groupBy("checksum")
        .agg(F.expr(f"collect_set(int(array_position({differences}, true))) AS depths"))
    )
    prefix_length = f"{ANCHOR_DIGITS} + {TOKEN_DIGITS} * (shared_days - 1)"
    return (
        join_per_key(
            chains.distinct(), fork_depths, find_hot_keys(chains, ["checksum"])
        )
        .selectExpr("checksum", "chain", "explode(depths) AS shared_days")
        .filter(f"shared_days > 0 AND length(chain) > {prefix_length}")
        .selectExpr(
            "checksum",
            f"left(chain, {prefix_length}) AS stem",
            "shared_days",
            f"substr(chain, {prefix_length} + 1, {TOKEN_DIGITS}) AS branch",
        )
        .groupBy("checksum", "stem", "shared_days", "branch")
        .count()
        .groupBy("checksum", "stem", "shared_days")
        .agg(
            F.expr("count(*) AS branches"),
            F.expr("sum(count) AS reports"),
            F.expr("max(count) AS largest_branch"),
        )
        .filter("branches > 1")
    )


def version_transitions(lineage: DataFrame) -> DataFrame:
    """Count app version changes between a history's consecutive reports, ordered by ping date."""
    order = ["this_code", "ndays_with_session_data", "id"]
    dated_reports = lineage_candidates(lineage).filter(f"this_code >= {MIN_VALID_CODE}")
    reports = dated_reports.select("checksum", *order, "app_version")
    return (
        number_in_groups(reports, ["checksum"], order, previous=["app_version"])
        .selectExpr(
            "previous_app_version AS from_version",
            "app_version AS to_version",
            "checksum",
        )
        .filter("from_version != to_version")
        .groupBy("from_version", "to_version")
        .agg(
            F.expr("count(*) AS moves"), F.expr("count(DISTINCT checksum) AS histories")
        )
    )


def platform_rollup(lineage: DataFrame) -> DataFrame:
    """Roll up report and head counts by OS, channel and version; ``level`` is the rollup depth."""
    dimensions = ["os", "channel", "app_version"]
    reports = lineage_candidates(lineage).select(
        "id", "checksum", "ndays_with_session_data", *dimensions
    )
    heads = best_per_group(reports, ["checksum"], MOST_COMPLETE_FIRST)
    before = (
        reports.select("id", *dimensions)
        .distinct()
        .selectExpr(*dimensions, "false AS cleaned")
    )
    after = heads.selectExpr(*dimensions, "true AS cleaned")
    totals = (
        before.union(after)
        .rollup(*dimensions)
        .agg(
            F.expr(f"{len(dimensions)} - bit_count(grouping_id()) AS level"),
            F.expr("count_if(NOT cleaned) AS reports"),
            F.expr("count_if(cleaned) AS heads"),
        )
    )
    return totals.select("level", *dimensions, "reports", "heads")


def compare_grouping_rules(
    lineage: DataFrame, rules: Mapping[str, Sequence[str]] = GROUPING_RULES
) -> DataFrame:
    """Count the reports each named set of deduplication keys would keep and remove, in one pass."""
    columns = list(dict.fromkeys(column for keys in rules.values() for column in keys))

    def build_group_key(rule: str) -> str:
        keys = [
            column if column in rules[rule] else f"NULL AS {column}"
            for column in columns
        ]
        return f"struct({literal(rule)} AS rule, {', '.join(keys)})"

    reports = (
        lineage_candidates(lineage).select(*dict.fromkeys(["id", *columns])).distinct()
    )
    group_sizes = (
        reports.selectExpr(f"inline(array({', '.join(map(build_group_key, rules))}))")
        .groupBy("rule", *columns)
        .count()
        .select("rule", "count")
    )
    empty_groups = lineage.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, rules))})) AS rule, 0L AS count"
    )
    return (
        group_sizes.union(empty_groups)
        .groupBy("rule")
        .agg(
            F.expr("count_if(count > 0) AS survivors"),
            F.expr("sum(count) - count_if(count > 0) AS removed"),
            F.expr("count_if(count > 1) AS shared_groups"),
            F.expr("max(count) AS largest_group"),
        )
    )


def sample_one_per_history(
    lineage: DataFrame, columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Uniformly sample one report per history, with ``columns`` and its ``group_size``."""
    reports = lineage_candidates(lineage).select("checksum", "id", *columns).distinct()
    order = [random_sort_key(seed, "checksum", "id"), "id"]
    sampled = best_per_group(reports, ["checksum"], order, size_as="group_size")
    return sampled.select("checksum", "group_size", "id", *columns)


def sample_histories(
    lineage: DataFrame, columns: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of whole histories; a seed selects the same ones in every export."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    sampled = lineage_candidates(lineage).filter(
        f"{uniform_draw(seed, 'checksum')} < {fraction}D"
    )
    return sampled.select("id", "checksum", *columns).distinct()


def _tokens(chain: str) -> str:
    chain_suffix = f"substr({chain}, {ANCHOR_DIGITS + 1})"
    return f"regexp_extract_all({chain_suffix}, '(?s).{{{TOKEN_DIGITS}}}', 0)"
