"""Temperature-based source mixing in pure Spark SQL.

A source's weight is its token share raised to an exponent and normalised: 1 preserves the natural
distribution and 0 gives uniform weights. The exponent is lowered by bisection until the mixture
reaches a target entropy or a source would exceed the epoch limit.

Sampling is done at block level. Each source's documents are hashed into blocks, and each epoch of a
source is a new permutation of its blocks. A source gets as many full epochs as fit its token
budget, followed by a partial epoch made of the first blocks of the next permutation.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.ordering import uniform_draw
from daychain.llm.batches import unique_column_name
from daychain.llm.storage import materialize
from daychain.operators.skew import join_per_key

WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"

# Null-safe join key that is unique per source, including the null source.
_SOURCE_KEY = "coalesce(concat('=', string(source)), '')"

# Each job evaluates all midpoints of seven bisection steps; three jobs give 21 bits of precision.
_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3
_TOLERANCE = 1e-12

# Range buckets for the running sum over a permutation, to spread a large source across many tasks.
_NUM_RANGE_BUCKETS = 256


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for source mixing.

    ``target_entropy`` is in bits. If unset, ``evenness`` interpolates the target between the
    natural entropy (0) and the entropy of uniform weights (1). ``budget`` is the output token count
    as a multiple of the corpus size, and no source is read more than ``max_epochs`` times. Each
    source is split into ``blocks`` blocks, and its budget is met to within half a block.
    """

    target_entropy: float | None = None
    evenness: float = 0.75
    budget: float = 1.0
    max_epochs: float = 4.0
    blocks: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within max_epochs times the corpus"
            )
        if not 0 <= self.evenness <= 1 or self.blocks < 1:
            raise ValueError(
                "evenness must lie between 0 and 1, and there must be a block"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), tokens: str = WORD_COUNT
) -> DataFrame:
    """Return one row per document and ``epoch`` it is sampled in, with its source's ``weight``.

    ``position``, from 0 to 1, locates the document's block in the training stream; sorting by it
    interleaves the sources evenly. ``tokens`` is a SQL expression for a document's size, such as
    ``n_tokens`` from :mod:`daychain.llm.token_counts`; it defaults to the word count.

    A null source is treated as a separate source. Null and empty texts have zero tokens and are
    sampled with their block; a source with no tokens has no weight and is excluded. Documents are
    never split. Rows with the same or a null ``doc_id`` are each counted and share a block, and
    sources of equal size get equal weights. Existing ``epoch``, ``position`` and ``weight`` columns
    are overwritten; other columns are preserved. Empty input produces empty output.
    """
    block_expr = f"pmod(xxhash64({config.seed}L, doc_id), {config.blocks})"
    doc_sizes = docs.selectExpr(
        f"{_SOURCE_KEY} AS source_key",
        f"{block_expr} AS block",
        f"coalesce({tokens}, 0) AS tokens",
    )
    blocks = materialize(
        doc_sizes.groupBy("source_key", "block").agg(F.expr("sum(tokens) AS tokens"))
    )
    sources = blocks.groupBy("source_key").agg(F.expr("sum(tokens) AS tokens"))
    plans = materialize(
        _plan_epochs(blocks, compute_source_weights(sources, config), config.seed)
    )

    key_col = unique_column_name(docs, "_source")
    plan_col = unique_column_name(docs, "_plan")
    docs_with_plan = join_per_key(
        docs.drop("epoch").withColumn(key_col, F.expr(_SOURCE_KEY)),
        plans.selectExpr(
            f"source_key AS {key_col}", f"struct(weight, epochs, cutoff) AS {plan_col}"
        ),
        [key_col],
    )
    draw_expr = uniform_draw(config.seed, key_col, "epoch", block_expr)
    return (
        docs_with_plan.selectExpr(
            "*", f"explode(sequence(0, {plan_col}.epochs)) AS epoch"
        )
        .filter(f"epoch < {plan_col}.epochs OR {draw_expr} < {plan_col}.cutoff")
        .withColumn(
            "position",
            F.expr(f"(epoch + {draw_expr}) / ({plan_col}.epochs + {plan_col}.cutoff)"),
        )
        .withColumn("weight", F.expr(f"{plan_col}.weight"))
        .drop(key_col, plan_col)
    )


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns to per-source ``tokens`` totals.

    Sources are never collected to the driver, so their cardinality can be high (e.g. one per host).
    """
    sources = materialize(sources.filter("tokens > 0"))
    total_tokens, num_sources, weighted_log_sum = sources.selectExpr(
        "coalesce(sum(tokens), 1)",
        "count(*)",
        "coalesce(sum(tokens * log2(tokens)), 0)",
    ).first()
    natural_entropy = math.log2(total_tokens) - weighted_log_sum / total_tokens
    target = config.target_entropy
    if target is None:
        target = natural_entropy + config.evenness * (
            math.log2(max(num_sources, 1)) - natural_entropy
        )

    share_expr = f"tokens / {total_tokens}D"
    exponent, norm = _bisect_exponent(
        sources.selectExpr(f"{share_expr} AS share"), target, config
    )
    weight_expr = f"pow({share_expr}, {exponent}D) / {norm}D"
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": F.expr(weight_expr),
            "budget": F.expr(
                f"bigint(round({weight_expr} * {config.budget * total_tokens}D))"
            ),
        }
    )


def _bisect_exponent(
    shares: DataFrame, target_entropy: float, config: MixtureConfig
) -> tuple[float, float]:
    """Return the mixing exponent and its normaliser, the sum of the shares raised to that exponent.

    Entropy and epoch count both decrease as the exponent grows, so "entropy target met or epoch
    limit exceeded" holds up to a single threshold. Of the two bounds that bracket it, one that
    satisfies the epoch limit is returned.
    """
    low = 0.0
    high = 1.0
    num_steps = 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        trials = sorted(
            shares.selectExpr("share", f"explode(sequence(0, {num_steps})) AS step")
            .selectExpr(
                "share", f"{low}D + step * {(high - low) / num_steps}D AS exponent"
            )
            .selectExpr("*", "pow(share, exponent) AS raised")
            .groupBy("exponent")
            .agg(
                F.expr("sum(raised) AS norm"),
                F.expr(
                    "log2(sum(raised)) - sum(raised * log2(raised)) / sum(raised) AS entropy"
                ),
                F.expr(
                    f"{config.budget}D * max(raised / share) / sum(raised) AS epochs"
                ),
            )
            .collect()
        )
        feasible = [
            trial for trial in trials if trial.epochs <= config.max_epochs + _TOLERANCE
        ]
        below_target = [
            trial for trial in feasible if trial.entropy < target_entropy - _TOLERANCE
        ]
        if not 0 < len(below_target) < len(trials):
            break
        low = trials[-len(below_target) - 1].exponent
        high = below_target[0].exponent
    if not feasible:
        return 1.0, 1.0
    best_trial = feasible[max(0, len(feasible) - len(below_target) - 1)]
    return best_trial.exponent, best_trial.norm


def _plan_epochs(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return each source's number of full ``epochs`` and the ``cutoff`` of its partial epoch.

    The cutoff is the random draw of the first excluded block; a block is included if at least half
    of it fits the budget. Cumulative tokens are the total of the preceding range buckets plus a
    running sum within the block's own bucket, so no window holds all of a source's blocks.
    """
    quotas = weights.selectExpr(
        "source_key",
        "weight",
        "int(budget DIV tokens) AS epochs",
        "budget % tokens AS rest",
    )
    bucketed_blocks = (
        join_per_key(blocks, quotas, ["source_key"])
        .selectExpr(
            "*", f"{uniform_draw(seed, 'source_key', 'epochs', 'block')} AS turn"
        )
        .selectExpr("*", f"int(turn * {_NUM_RANGE_BUCKETS}) AS stretch")
    )
    offset_expr = "sum(tokens) OVER (PARTITION BY source_key ORDER BY stretch) - tokens"
    bucket_offsets = (
        bucketed_blocks.groupBy("source_key", "stretch")
        .agg(F.expr("sum(tokens) AS tokens"))
        .selectExpr("source_key", "stretch", f"{offset_expr} AS earlier")
    )
    running_total_expr = (
        "earlier + sum(tokens) OVER (PARTITION BY source_key, stretch ORDER BY turn)"
    )
    return (
        bucketed_blocks.join(bucket_offsets, ["source_key", "stretch"])
        .selectExpr("*", f"{running_total_expr} - tokens / 2 < rest AS fits")
        .groupBy("source_key", "weight", "epochs")
        .agg(F.expr("coalesce(min(turn) FILTER (WHERE NOT fits), 1D) AS cutoff"))
    )
