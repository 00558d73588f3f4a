"""Reject documents that are too short, too repetitive, or outliers for their language and source.

Two fixed rules run first. For documents that pass, text statistics are transformed into features,
and a robust mean and covariance are fitted per language and source. A document is an outlier if its
Mahalanobis distance from that estimate is improbably large. This avoids per-source threshold
tuning: a numeric table is an outlier among essays, but not among other tables.

Estimates from a trusted corpus can be saved as a profile. Later batches can then be evaluated
against that baseline, even if they are too small to fit their own estimates or mostly low quality.
"""

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daychain.functions.quoting import literal
from daychain.llm.batches import with_text_columns
from daychain.llm.robust_covariance import (
    EstimatorConfig,
    chi_squared_quantile,
    fit_robust_estimates,
)
from daychain.llm.storage import materialize
from daychain.llm.text_statistics import STATISTICS, text_statistics
from daychain.operators.skew import HotKeys, find_hot_keys, join_per_key
from daychain.sources.files import HadoopFiles


class Feature(NamedTuple):
    """A named SQL expression over the text statistics, with a floor on its standard deviation."""

    name: str
    value: str
    floor: float


# Use log transforms for ratios and arcsine square roots for proportions to approximate normality.
FEATURES = (
    Feature("length", "ln(n_words)", 1.0),
    Feature("word_length", "ln(word_chars / n_words)", 0.05),
    Feature("line_length", "ln(n_words / n_lines)", 0.5),
    Feature("symbols", "asin(sqrt(n_symbols / word_chars))", 0.05),
    Feature("digits", "asin(sqrt(n_digits / word_chars))", 0.07),
    Feature("repeated_lines", "asin(sqrt(n_dup_lines / n_lines))", 0.08),
    Feature("repeated_words", "asin(sqrt(n_repeat_words / n_words))", 0.12),
)

_OF_SOURCE = "to_json(array(lang, source))"
_OF_LANGUAGE = "to_json(array(lang))"
_RULES_FILE = "_rules.json"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed quality rules and for outlier detection.

    A document needs at least ``min_words``, with at most ``max_repeat_percent`` in repeated runs.
    ``false_alarms`` is the maximum false positive rate, assuming normally distributed ``features``.
    Fitting an estimate requires ``min_documents``: smaller sources fall back to the language-level
    estimate, and smaller languages skip outlier detection.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 0.001
    min_documents: int = 50
    support: float = 0.75
    features: tuple[Feature, ...] = FEATURES

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.false_alarms < 1:
            raise ValueError(
                "min_words must be positive, and false_alarms between 0 and 1"
            )

    @property
    def concentration(self) -> EstimatorConfig:
        return EstimatorConfig(
            tuple(feature.floor for feature in self.features), self.support
        )


class QualityProfile(NamedTuple):
    """A corpus baseline: ``estimates`` per language and source, fitted using ``rules``."""

    rules: QualityRules
    estimates: DataFrame


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, statistics, ``base_failed``, ``distance``, ``kept`` and ``reason`` per row.

    ``distance`` is null if a fixed rule failed or there are too few documents to fit an estimate.
    ``reason`` is null for kept documents and ``too_short`` or ``repetitive`` for fixed rule
    failures. For outliers it names the top contributor to the distance, e.g. ``symbols:high``.

    Null or empty texts have no words and fail. Texts are processed in full and never shuffled. A
    null ``lang`` or ``source`` forms its own group, and a null ``doc_id`` is passed through.
    Duplicate rows are counted separately, and rows with identical statistics, language and source
    get the same result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    features = _compute_features(docs, rules)
    valid_docs = features.filter("NOT base_failed")
    hot_keys = find_hot_keys(features, ["of_source"])
    strata = materialize(_assign_strata(valid_docs, rules.min_documents))
    source_estimates = join_per_key(
        strata.drop("feeds"),
        _fit_estimates(valid_docs, strata, hot_keys, rules),
        ["stratum"],
    )
    return _classify_documents(
        join_per_key(features, source_estimates, hot_keys, "left"), rules
    )


def fit_profile(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> QualityProfile:
    """Fit source-level and language-level estimates wherever there are enough documents.

    Edge cases are handled as in :func:`evaluate_quality`. Empty input produces no estimates.
    """
    valid_docs = _compute_features(docs, rules).filter("NOT base_failed")
    strata = materialize(_assign_strata(valid_docs, rules.min_documents, pool_all=True))
    hot_keys = find_hot_keys(valid_docs, ["of_source"])
    return QualityProfile(rules, _fit_estimates(valid_docs, strata, hot_keys, rules))


def evaluate_with_profile(docs: DataFrame, profile: QualityProfile) -> DataFrame:
    """Like :func:`evaluate_quality`, but evaluate each row independently against ``profile``.

    Sources missing from the profile fall back to the language-level estimate. If the language is
    also missing, only the fixed rules apply and ``distance`` is null.
    """
    features = _compute_features(docs, profile.rules)
    profile_strata = profile.estimates.selectExpr("stratum AS of_source", "stratum")
    sources = features.select("of_language", "of_source").distinct()
    strata = sources.join(profile_strata, "of_source", "left").selectExpr(
        "of_source", "coalesce(stratum, of_language) AS stratum"
    )
    source_estimates = join_per_key(materialize(strata), profile.estimates, ["stratum"])
    return _classify_documents(
        join_per_key(features, source_estimates, ["of_source"], "left"), profile.rules
    )


def write_profile(profile: QualityProfile, path: str) -> None:
    """Write ``profile`` to a new directory. The rules file is written last as a success marker."""
    profile.estimates.write.parquet(path)
    rules_json = json.dumps(asdict(profile.rules), indent=2)
    HadoopFiles(profile.estimates.sparkSession).write_text(
        f"{path}/{_RULES_FILE}", rules_json
    )


def read_profile(spark: SparkSession, path: str) -> QualityProfile:
    """Load :func:`write_profile` output. Features run as SQL, so only load trusted profiles."""
    rules = json.loads(HadoopFiles(spark).read_text(f"{path}/{_RULES_FILE}"))
    rules["features"] = tuple(Feature(*feature) for feature in rules["features"])
    return QualityProfile(QualityRules(**rules), spark.read.parquet(path))


def _compute_features(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Materialize statistics and grouping keys, then add features for rows passing the fixed rules."""
    text_stats = with_text_columns(
        docs.selectExpr(
            "doc_id", "text", "string(lang) AS lang", "string(source) AS source"
        ),
        "text",
        text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"
    doc_stats = materialize(
        text_stats.selectExpr(
            "doc_id",
            *STATISTICS,
            f"n_words < {rules.min_words:d} OR {too_repetitive} AS base_failed",
            f"{_OF_SOURCE} AS of_source",
            f"{_OF_LANGUAGE} AS of_language",
        )
    )
    feature_columns = zip(rules.features, rules.concentration.columns)
    return doc_stats.selectExpr(
        "*",
        *(
            f"IF(base_failed, NULL, {feature.value}) AS {name}"
            for feature, name in feature_columns
        ),
    )


def _fit_estimates(
    valid_docs: DataFrame, strata: DataFrame, hot_keys: HotKeys, rules: QualityRules
) -> DataFrame:
    points = join_per_key(valid_docs, strata, hot_keys).selectExpr(
        "doc_id AS id", "explode(feeds) AS stratum", *rules.concentration.columns
    )
    return fit_robust_estimates(points, rules.concentration)


def _classify_documents(
    docs_with_estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute ``distance``, ``kept`` and ``reason`` from features left-joined to their estimates."""
    config = rules.concentration
    threshold = chi_squared_quantile(1 - rules.false_alarms, len(rules.features))
    reason_expr = f"""CASE WHEN n_words < {rules.min_words:d} THEN 'too_short'
                      WHEN base_failed THEN 'repetitive'
                      WHEN squared > {threshold}D THEN {_top_outlier_feature(rules, config)} END"""
    return docs_with_estimates.selectExpr(
        "*", f"{config.squared_distance} AS squared"
    ).selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "sqrt(squared) AS distance",
        f"NOT base_failed AND coalesce(squared <= {threshold}D, true) AS kept",
        f"{reason_expr} AS reason",
    )


def _top_outlier_feature(rules: QualityRules, config: EstimatorConfig) -> str:
    """Build a SQL expression for the feature contributing most to the distance and its direction."""
    labels = ", ".join(
        f"concat({literal(feature.name)}, IF(x{axis} > center[{axis}], ':high', ':low'))"
        for axis, feature in enumerate(rules.features)
    )
    contributions = (
        f"zip_with({config.parts}, array({labels}), (part, cause) -> (part, cause))"
    )
    return f"array_max({contributions}).cause"


def _assign_strata(
    valid_docs: DataFrame, min_documents: int, pool_all: bool = False
) -> DataFrame:
    """Map each language and source to its scoring ``stratum`` and training strata (``feeds``).

    Unless ``pool_all`` is set, a language is pooled only if one of its sources is too small.
    """
    source_counts = valid_docs.groupBy("of_language", "of_source").count()
    needs_pooling = f"({pool_all} OR min(count) < {min_documents})"
    languages = source_counts.groupBy("of_language").agg(
        F.expr(f"{needs_pooling} AND sum(count) >= {min_documents} AS is_pooled")
    )
    source_stratum = f"IF(count >= {min_documents}, of_source, NULL)"
    language_stratum = "IF(is_pooled, of_language, NULL)"
    return join_per_key(source_counts, languages, ["of_language"]).selectExpr(
        "of_source",
        f"coalesce({source_stratum}, {language_stratum}) AS stratum",
        f"array_compact(array({source_stratum}, {language_stratum})) AS feeds",
    )
