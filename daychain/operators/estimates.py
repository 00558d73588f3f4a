"""Estimates from samples and mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.operators.lineage import lineage_candidates
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.sources.scratch import materialize

# HLL sketches have 2 ** 14 registers: the standard error is 0.8%, and negligible for small sets.
_SKETCH_BITS = 14

_SAMPLED_ROWS_AT_THRESHOLD = 400
_MINOR_SHARE = 0.01


def history_sketches(lineage: DataFrame) -> DataFrame:
    """Build an HLL sketch of the histories per country and channel, mergeable across exports."""
    return (
        lineage_candidates(lineage)
        .groupBy("country", "channel")
        .agg(F.expr(f"hll_sketch_agg(xxhash64(checksum), {_SKETCH_BITS}) AS sketch"))
    )


def history_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct histories by country and channel, by each dimension alone, and overall."""
    totals = sketches.cube("country", "channel").agg(
        F.expr(
            "array('both', 'country', 'channel', 'all')[int(grouping_id())] AS scope"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS histories"),
    )
    return totals.select("scope", "country", "channel", "histories")


def startup_percentiles(days: DataFrame) -> DataFrame:
    """Estimate percentiles of the time to first paint per platform, counting each report once."""
    platform_columns = ["app_version", "channel", "os"]
    return (
        days.filter("first_paint >= 0")
        .select("id", *platform_columns, "first_paint")
        .distinct()
        .groupBy(*platform_columns)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("percentile_approx(first_paint, array(0.5, 0.9, 0.99)) AS times"),
        )
        .selectExpr(
            *platform_columns,
            "n",
            "times[0] AS p50",
            "times[1] AS p90",
            "times[2] AS p99",
        )
    )


def heavy_fingerprints(days: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Find fingerprints that make up at least ``share`` of all rows, without shuffling the table.

    A fixed-size sample yields at most about ``2 / share`` candidates, and only their rows are
    counted. The probability of missing a heavy hitter is below one in 10 ** 20.
    """
    checksums = days.select("checksum")
    total_rows = checksums.count()
    threshold = share * total_rows
    fraction = _SAMPLED_ROWS_AT_THRESHOLD / max(threshold, _SAMPLED_ROWS_AT_THRESHOLD)
    sample_counts = checksums.sample(fraction, seed=seed).groupBy("checksum").count()
    candidates = sample_counts.filter(f"count >= {threshold * fraction / 2}D")
    return (
        checksums.join(F.broadcast(candidates), "checksum", "left_semi")
        .groupBy("checksum")
        .agg(F.expr("count(*) AS estimate"), F.expr(f"{total_rows}L AS total_rows"))
        .filter(f"estimate >= {share} * total_rows")
    )


def linked_report_counts(days: DataFrame) -> DataFrame:
    """Estimate how many other reports share a day with each report, without generating pairs.

    Each day has a set of reports, and the count is the size of their union, which lies between the
    largest set size and the sum of all sizes. Sets that together are under 1% of the largest are
    added by exact size, and only the rest are merged as sketches. Clones of one machine image then
    share a lookup key, so large sketches are merged once rather than per report.
    """
    hot_keys = find_hot_keys(days, ["checksum"])
    report_days = days.select("checksum", "id").distinct()
    shared_days = materialize(
        report_days.groupBy("checksum")
        .agg(
            F.expr("count(*) - 1 AS others"),
            F.expr(f"hll_sketch_agg(xxhash64(id), {_SKETCH_BITS}) AS sketch"),
        )
        .filter("others > 0")
    )
    is_minor = f"day.others * days <= {_MINOR_SHARE} * at_least"
    minor_total = f"aggregate(filter(sets, day -> {is_minor}), 0L, (total, day) -> total + day.others)"
    major_sets = f"filter(sets, day -> NOT {is_minor})"
    reports = materialize(
        join_per_key(report_days, shared_days.drop("sketch"), hot_keys, "left")
        .groupBy("id")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("coalesce(max(others), 0) AS at_least"),
            F.expr("coalesce(sum(others), 0) AS at_most"),
            F.expr("collect_list(struct(checksum, others)) AS sets"),
        )
        .withColumn("minor", F.expr(minor_total))
        .withColumn("sets", F.expr(f"sort_array({major_sets}.checksum)"))
        .selectExpr("*", "unhex(md5(to_json(sets))) AS question")
    )
    distinct_unions = (
        reports.filter("size(sets) > 1").select("question", "sets").distinct()
    )
    union_estimates = (
        join_per_key(
            distinct_unions.selectExpr("question", "explode(sets) AS checksum"),
            shared_days,
            hot_keys,
        )
        .groupBy("question")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) - 1 AS estimate"))
    )
    return join_per_key(
        reports.drop("sets"), union_estimates, ["question"], "left"
    ).selectExpr(
        "id", "days", "least(greatest(estimate, at_least) + minor, at_most) AS linked"
    )
