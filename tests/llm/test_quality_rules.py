"""Test text statistics and robust estimates against brute-force references, using synthetic documents."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daychain.llm import queries
from daychain.llm.quality_rules import evaluate_quality
from daychain.llm.robust_covariance import (
    EstimatorConfig,
    chi_squared_cdf,
    chi_squared_quantile,
    fit_robust_estimates,
)
from daychain.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import assert_matches_document_sql, random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
FLOOR = 0.01
COVARIANCE = np.array([[1.0, 0.9], [0.9, 1.0]])
FRAGMENTS = [
    "a ",
    "A ",
    "b ",
    "a b a ",
    "é",
    "🦉",
    "\n",
    "\r",
    "\t",
    " ",
    "#",
    "<",
    "7",
    "a\n",
]


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(re.findall("[0-9]", text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force_estimate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted minimum covariance determinant estimate by searching all 75% subsets."""

    def fit(subset: np.ndarray, fraction: float) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, 2), 4
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + FLOOR**2 * np.eye(2)

    subsets = map(np.array, combinations(points, math.ceil(0.75 * len(points))))
    center, scatter = min(
        (fit(s, 0.75) for s in subsets), key=lambda f: np.linalg.det(f[1])
    )
    distances = ((points - center) @ np.linalg.inv(scatter) * (points - center)).sum(
        axis=1
    )
    return fit(points[distances <= chi_squared_quantile(0.975, 2)], 0.975)


def fit_estimates(spark, groups: dict[str, np.ndarray], partitions: int = 3) -> dict:
    rows = [
        (n, name, *p)
        for name, points in groups.items()
        for n, p in enumerate(points.tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "id long, stratum string, x0 double, x1 double"
    )
    estimates = {}
    config = EstimatorConfig((FLOOR, FLOOR))
    for row in fit_robust_estimates(
        points_df.repartition(partitions), config
    ).collect():
        whitening = np.reshape(row.whitening, (2, 2))
        estimates[row.stratum] = np.array(row.center), np.linalg.inv(
            whitening.T @ whitening
        )
    return estimates


def random_document(
    rng: random.Random, alphabet: str = "abcdefghijklmnop", lines: int = 0
) -> str:
    num_lines = lines or rng.randint(3, 12)
    return "\n".join(
        " ".join(random_words(rng, rng.randint(20, 50), alphabet))
        for _ in range(num_lines)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_statistics_match_reference_for_any_batch(texts):
    columns = text_statistics(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = list(zip(*(columns[name] for name in STATISTICS)))
    assert actual == [reference_statistics(text or "") for text in texts]


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.975, 2, 7.378), (0.999, 7, 24.322)],
)
def test_chi_squared_quantiles_match_published_tables(probability, degrees, value):
    assert chi_squared_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_estimates_are_robust_to_outlier_masking_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)

    def make_contaminated_sample(num_inliers: int, num_outliers: int) -> np.ndarray:
        outliers = rng.normal([4, -4], 0.1, (num_outliers, 2))
        points = np.vstack(
            [rng.multivariate_normal([0, 0], COVARIANCE, num_inliers), outliers]
        )
        return np.rint(points * 1024) / 1024

    groups = {"large": make_contaminated_sample(8000, 2000)}
    groups |= {f"small{n}": make_contaminated_sample(12, 4) for n in range(5)}
    estimates = fit_estimates(spark, groups)
    repartitioned = fit_estimates(spark, groups, partitions=7)
    for name, (center, scatter) in estimates.items():
        expected = (
            ([0, 0], COVARIANCE)
            if name == "large"
            else brute_force_estimate(groups[name])
        )
        assert center == pytest.approx(
            expected[0], abs=0.05 if name == "large" else 1e-9
        )
        assert scatter == pytest.approx(
            expected[1], abs=0.15 if name == "large" else 1e-9
        )
        assert np.array_equal(scatter, repartitioned[name][1])


def test_outliers_are_detected_per_stratum(spark):
    rng = random.Random(0)
    digits, markup = "0123456789", "ab#|<>"
    inliers = [(random_document(rng), "aa", "essays") for _ in range(600)]
    inliers += [(random_document(rng, digits), "aa", "tables") for _ in range(80)]
    inliers += [
        (random_document(rng), "aa", "tiny"),
        (random_document(rng, lines=600), "aa", "essays"),
    ]
    inliers += [(random_document(rng), None, None) for _ in range(60)] + [
        (random_document(rng, markup), "zz", "x")
    ]
    outliers = [(random_document(rng, markup), "aa", "essays") for _ in range(120)]
    outliers += [
        (random_document(rng, digits), "aa", "essays"),
        (random_document(rng), "aa", "tables"),
    ]
    outliers += [
        (random_document(rng, markup), "aa", "tiny"),
        (random_document(rng, markup), None, None),
    ]
    outliers += [(random_document(rng, lines=9) + "\nbuy now" * 9, "aa", "essays")]
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(inliers + outliers)], DOCUMENTS_SCHEMA
    )
    results = sorted(evaluate_quality(docs).collect())
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * len(inliers) + [False] * len(
        outliers
    )
    assert [row.doc_id for row in results if row.distance is None] == [len(inliers) - 1]
    reasons = ["symbols:high"] * 120 + [
        "digits:high",
        "digits:low",
        *["symbols:high"] * 2,
    ]
    reasons = [None] * len(inliers) + reasons + ["repeated_lines:high"]
    assert [row.reason for row in results] == reasons


def test_distance_contributions_match_matrix_products(spark):
    rng = np.random.default_rng(1)
    config = EstimatorConfig((FLOOR,) * 3)
    center = rng.normal(size=3)
    points = rng.normal(size=(20, 3)) @ rng.normal(size=(3, 3))
    scatter = np.cov(points.T)
    estimate = (
        center.tolist(),
        np.tril(np.linalg.inv(np.linalg.cholesky(scatter))).ravel().tolist(),
    )
    columns = [*config.columns, "center", "whitening"]
    joined_df = spark.createDataFrame(
        [(*point, *estimate) for point in points.tolist()], columns
    )
    actual = joined_df.selectExpr(config.parts, config.squared_distance).collect()
    expected = (points - center) @ np.linalg.inv(scatter) * (points - center)
    assert np.allclose([contributions for contributions, _ in actual], expected)
    assert np.allclose(
        [squared_distance for _, squared_distance in actual], expected.sum(axis=1)
    )


def test_quality_handles_edge_cases_and_column_name_collisions(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [None, "", " ".join(words[:49]), "again and " * 400_000]
    texts += [" ".join(words[:74] + words[:25]), " ".join(words[:75] + words[:25])]
    rows = [(n, text, "aa", "web") for n, text in enumerate(texts)]
    rows += [(None, " ".join(words[:50]), "bb", None)] * 60
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS n_words", "2 AS kept", "3 AS x0"
    )
    results = Counter(
        evaluate_quality(docs).select("doc_id", "n_words", "kept", "distance").collect()
    )
    failed = [(0, 0), (1, 0), (2, 49), (3, 800_000), (4, 99)]
    passed = [(5, 100, True, None)] + [(None, 50, True, pytest.approx(0, abs=0.1))] * 60
    assert (
        sorted(results.elements(), key=str)
        == [(*row, False, None) for row in failed] + passed
    )
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_sample_matches_sql_and_low_quality_documents_are_rejected(spark, sample_dir):
    result_df = queries.document_quality(spark, sample_dir)
    assert_matches_document_sql(result_df, "document_statistics", sample_dir)
    failed = (
        result_df.filter("base_failed").selectExpr("n_words < 50", "reason").collect()
    )
    assert set(failed) == {(True, "too_short"), (False, "repetitive")}
    passed = result_df.filter("NOT base_failed").collect()
    assert all(row.kept == (row.reason is None) for row in passed)
    assert not any(row.kept for row in passed if row.n_symbols > row.word_chars / 10)
    assert (
        np.mean([row.kept for row in passed if not row.n_symbols + row.n_dup_lines])
        > 0.99
    )
