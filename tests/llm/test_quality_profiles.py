"""Test evaluating new batches against a saved corpus quality profile, using synthetic documents."""

import random
import string

import pytest

from daychain.llm.quality_rules import (
    QualityRules,
    fit_profile,
    evaluate_with_profile,
    evaluate_quality,
    read_profile,
    write_profile,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
RULES = QualityRules(min_words=40, min_documents=60)


def random_document(
    seed: int, alphabet: str = string.ascii_lowercase, lines: int = 10
) -> str:
    rng = random.Random(seed)

    def random_line() -> str:
        word_lengths = (rng.randint(3, 8) for _ in range(rng.randint(8, 14)))
        return " ".join(
            "".join(rng.choices(alphabet, k=length)) for length in word_lengths
        )

    return "\n".join(random_line() for _ in range(lines))


@pytest.fixture(scope="module")
def corpus(spark):
    essay_rows = [(n, random_document(n), "en", "essays") for n in range(400)]
    numeric_rows = [
        (n, random_document(n, string.digits), "en", "figures") for n in range(400, 470)
    ]
    return spark.createDataFrame(essay_rows + numeric_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def profile(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("profiles") / "trusted")
    write_profile(fit_profile(corpus, RULES), path)
    return read_profile(spark, path)


def test_saved_profile_matches_direct_evaluation_on_training_corpus(corpus, profile):
    assert profile.rules == RULES
    actual_df = evaluate_with_profile(corpus, profile)
    expected_df = evaluate_quality(corpus, RULES)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_low_quality_batch_does_not_shift_profile_thresholds(spark, profile):
    noisy_rows = [
        (n, random_document(n, "abc#*<>|"), "en", "essays") for n in range(1, 200)
    ]
    batch_df = spark.createDataFrame(
        [(0, random_document(900), "en", "essays"), *noisy_rows], DOCUMENTS_SCHEMA
    )
    reasons = dict(
        evaluate_with_profile(batch_df, profile).select("doc_id", "reason").collect()
    )
    assert reasons == {0: None, **dict.fromkeys(range(1, 200), "symbols:high")}


def test_handles_unknown_sources_unknown_languages_and_edge_cases(spark, profile):
    numeric_text = random_document(901, string.digits)
    cases = [
        ((1, numeric_text, "en", "figures"), (True, None, True)),
        ((2, numeric_text, "en", "new"), (False, "digits:high", True)),
        ((2, numeric_text, "en", "new"), (False, "digits:high", True)),
        ((3, random_document(902), "en", None), (True, None, True)),
        ((4, numeric_text, None, "essays"), (True, None, False)),
        (
            (5, random_document(903, lines=20_000), "en", "essays"),
            (False, "length:high", True),
        ),
        ((6, "", "en", "essays"), (False, "too_short", False)),
        ((None, None, None, None), (False, "too_short", False)),
    ]
    batch_df = spark.createDataFrame([row for row, _ in cases], DOCUMENTS_SCHEMA)
    result_df = evaluate_with_profile(
        batch_df.selectExpr("*", "1 AS stratum", "2 AS kept"), profile
    )
    actual = result_df.selectExpr(
        "doc_id", "kept", "reason", "distance IS NOT NULL"
    ).collect()
    expected = [(row[0], *outcome) for row, outcome in cases]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert evaluate_with_profile(batch_df.limit(0), profile).collect() == []


def test_empty_profile_applies_only_fixed_rules(spark, output):
    batch_df = spark.createDataFrame(
        [(1, random_document(1, "#*ab"), "en", "a"), (2, "x", "en", "a")],
        DOCUMENTS_SCHEMA,
    )
    write_profile(fit_profile(batch_df.limit(0)), output)
    result_df = evaluate_with_profile(batch_df, read_profile(spark, output))
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: True, 2: False}
