"""Detect and redact credentials using only Spark SQL.

Three regexes match secrets with a recognizable format. Any other long run of key characters is a
candidate, and is reported as ``random`` unless the tests in :mod:`daychain.llm.randomness` detect
structure in it. The Benjamini-Hochberg procedure controls the false discovery rate over the whole
corpus, which bounds the expected fraction of unreported candidates that are real keys. The tests
gain power with length, so each stratum (encoding and length bucket) has its own threshold.

The corpus is scanned twice: once for the thresholds, and once, with no shuffle, for the spans.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.quoting import literal
from daychain.llm.expressions import let, prefix_scan
from daychain.llm.randomness import inferred_encoding, randomness_p_value

FALSE_DISCOVERY_RATE = 0.02
RANDOM = "random"


class SecretRule(NamedTuple):
    """A rule that reports the matches of ``pattern``, leftmost first, that meet ``condition``."""

    kind: str
    pattern: str
    condition: str = "true"


_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = rf"""(?i)({_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(found, {literal(_ASSIGNMENT_PATTERN)}, 2)) >= 12",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# P-values are rounded up to powers of 2 ** (-1 / 16), with a floor of 2 ** -64. This only makes FDR
# control more conservative, and replaces a sort of all candidates with a bounded-size histogram.
_LEVELS_PER_HALVING = 16
_MIN_P_VALUE = 2.0**-64


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of each secret in the full ``text``.

    Offsets are in code points, end exclusive. Spans are ordered by start, then by kind: ``assign``,
    ``access``, ``hex``, ``random``. Spans of different kinds may overlap. Null and empty texts have
    no spans. All rows, including duplicates, keep their other columns; an existing ``secrets``
    column is overwritten. Empty input gives empty output.
    """
    thresholds = discovery_thresholds(docs, false_discovery_rate)
    rules = [
        *BASE_RULES,
        SecretRule(RANDOM, _CANDIDATE_PATTERN, _may_be_random(thresholds)),
    ]
    spans = ", ".join(_match_spans(rule, rank) for rank, rule in enumerate(rules))
    output_struct = (
        "named_struct('kind', span.kind, 'start', span.start, 'end', span.end)"
    )
    secrets = f"transform(sort_array(concat({spans})), span -> {output_struct})"
    return docs.withColumn(
        "secrets", F.expr(let("body", "coalesce(text, '')", secrets))
    )


def redact_secrets(scanned: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Redact the ``secrets`` in each ``text``; adjacent or overlapping spans share one placeholder.

    Texts without secrets, including null texts, are unchanged.
    """
    # UTF-32 is fixed-width, so each slice is taken by byte offset without scanning the text.
    # Decoding strips a leading byte order mark, so an extra one is prepended to each segment.
    segment_start = "IF(at = 0, 0, reached[at - 1])"
    segment_end = "IF(at < size(secrets), secrets[at].start, length(wide) DIV 4)"
    segment = f"substring(wide, int(4 * {segment_start} + 1), int(4 * ({segment_end} - {segment_start})))"
    segments = f"""transform(
        filter(sequence(0, size(secrets)), at -> at IN (0, size(secrets)) OR {segment_end} > {segment_start}),
        at -> decode(concat(X'0000FEFF', {segment}), 'UTF-32'))"""
    running_max_ends = let(
        "ends", "secrets.end", prefix_scan("ends", "greatest({}, {})")
    )
    joined = let(
        "reached", running_max_ends, f"array_join({segments}, {literal(placeholder)})"
    )
    redacted = let("wide", "encode(text, 'UTF-32')", joined)
    return scanned.withColumn(
        "text", F.expr(f"IF(size(secrets) = 0, text, {redacted})")
    )


def discovery_thresholds(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> dict[str, float]:
    """Return, per stratum, the largest p-value at which a candidate counts as structured.

    Candidates are deduplicated, so each distinct one is a single hypothesis. The result has at most
    one entry per encoding and power-of-two length bucket, and omits strata with no discoveries.
    """
    candidates = docs.selectExpr(
        f"explode(regexp_extract_all(text, {literal(_CANDIDATE_PATTERN)}, 0)) AS found"
    ).distinct()
    scored = candidates.selectExpr(f"inline(array({_score_candidate('found')}))")
    rank = "sum(count) OVER (PARTITION BY stratum ORDER BY p_value)"
    num_hypotheses = "sum(count) OVER (PARTITION BY stratum)"
    thresholds = (
        scored.groupBy("stratum", "p_value")
        .count()
        .selectExpr(
            "*",
            f"p_value <= {false_discovery_rate}D * {rank} / {num_hypotheses} AS passes",
        )
        .filter("passes")
        .groupBy("stratum")
        .max("p_value")
    )
    return dict(thresholds.collect())


def _score_candidate(token: str) -> str:
    """Build a SQL struct of a candidate's ``stratum`` and rounded ``p_value``."""
    p_value = f"greatest({randomness_p_value(token, 'encoding')}, {_MIN_P_VALUE}D)"
    rounded = (
        f"pow(2, ceil(log2({p_value}) * {_LEVELS_PER_HALVING}) / {_LEVELS_PER_HALVING})"
    )
    stratum = f"concat(encoding, '/', shiftleft(1, length(bin(length({token}))) - 1))"
    score_struct = f"named_struct('stratum', {stratum}, 'p_value', {rounded})"
    return let("encoding", inferred_encoding(token), score_struct)


def _may_be_random(thresholds: Mapping[str, float]) -> str:
    entries = ", ".join(
        f"'{stratum}', {p_value}D" for stratum, p_value in thresholds.items()
    )
    threshold = (
        f"try_element_at(CAST(map({entries}) AS map<string, double>), tested.stratum)"
    )
    return let(
        "tested",
        _score_candidate("found"),
        f"tested.p_value > coalesce({threshold}, 0)",
    )


def _match_spans(rule: SecretRule, rank: int) -> str:
    """Build a SQL expression for the spans that ``rule`` matches in ``body``.

    Spark has no function that returns the offsets of all matches, so they are computed as a
    cumulative sum of the lengths of the matches and of the gaps between them.
    """
    pattern = literal(rule.pattern)
    offset_deltas = let(
        "gaps",
        f"split(body, {pattern})",
        "transform(matches, (found, at) -> bigint(length(gaps[at]) + length(found)))",
    )
    span = f"""named_struct(
        'start', ends[at] - length(found), 'rank', {rank},
        'end', ends[at], 'kind', '{rule.kind}')"""
    spans = let(
        "ends",
        let("steps", offset_deltas, prefix_scan("steps", "{} + {}")),
        f"array_compact(transform(matches, (found, at) -> IF({rule.condition}, {span}, NULL)))",
    )
    matches = f"regexp_extract_all(body, {pattern}, 0)"
    return let("matches", matches, f"IF(size(matches) = 0, array(), {spans})")
