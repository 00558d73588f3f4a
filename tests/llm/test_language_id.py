"""Test language identification on held-out documents. The languages defined here are synthetic."""

import random
import re
import zlib

import numpy as np
import pytest

from daychain.llm import language_id, queries
from daychain.llm.language_id import (
    split_into_examples,
    identify_languages,
    train_language_model,
)
from tests.llm.support import random_words, read_sample_rows, make_documents_df

ALPHABETS = {"aa": "aabcdeefgh", "bb": "abbcddefgh", "ru": "абвгдежзик"}


def random_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(random_words(rng, n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    langs = ["aa"] * 3000 + ["bb"] * 900 + ["ru"] * 60
    rows = [(random_text(rng, lang, 80), lang) for lang in langs] + [
        (None, "zz"),
        ("word", None),
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_docs=2400)


def test_confidence_scores_are_calibrated(model):
    rng = random.Random(1)
    langs = rng.choices(["aa", "bb"], k=1500)
    for n_words, min_accuracy in ((2, 0.65), (8, 0.85), (60, 0.99)):
        predictions = model.judge(
            [random_text(rng, lang, n_words) for lang in langs], 0.5
        )
        accuracy = np.mean(predictions["lang_pred"] == langs)
        assert accuracy >= min_accuracy
        assert predictions["score"].mean() == pytest.approx(accuracy, abs=0.05)


def test_rejects_low_confidence_and_unknown_languages_but_accepts_rare_language(model):
    rng = random.Random(2)
    texts = [
        random_text(rng, "ru", 20),
        " ".join(random_words(rng, 200, "αβγδεζηθ")),
        "cfg hfc",
    ]
    assert model.judge(texts, 0.9)["rejected"].tolist() == [False, True, True]
    assert model.judge(texts, 0.0)["rejected"].tolist() == [False, True, False]


def test_long_text_is_scored_in_full_regardless_of_batching(model, monkeypatch):
    rng = random.Random(3)
    text = f"{random_text(rng, 'aa', 500)} {random_text(rng, 'ru', 2000)}"
    assert model.judge([text], 0.5)["lang_pred"][0] == "ru"
    single_outputs = model.read([text])
    monkeypatch.setattr(language_id, "_CHARS_PER_STEP", 1000)
    for single, batched in zip(single_outputs, model.read(["ab", "", text, "cd"])):
        assert single[..., 0] == pytest.approx(batched[..., 2], rel=1e-3)


def test_scores_match_ngram_reference(model):
    def hash_ngram(ngram: str) -> int:
        value = 1
        for char in ngram:
            value = (value ^ value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
        return value >> 14

    text = "Abc, de 12 fgh-a жз bead"
    words = [f"\0{word}\0" for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = [
        w[i : i + n] for w in words for n in (1, 2, 3, 4) for i in range(len(w) - n + 1)
    ]
    buckets = [hash_ngram(ngram) for ngram in ngrams if ngram != "\0"]
    logits = model.output @ model.table[:-1, buckets].mean(axis=1)
    exp_logits = np.exp(logits * model.inverse_temperature(len(buckets)))
    assert model.judge([text], 0.5)["score"][0] == pytest.approx(
        max(exp_logits) / sum(exp_logits), 1e-4
    )


@pytest.mark.parametrize("length", [1, 12, 499, 500, 501, 30_000])
def test_split_into_examples_is_lossless(length):
    text = random_text(random.Random(4), "aa", length)[:length]
    examples = split_into_examples(text, np.random.default_rng(0))
    assert "".join(examples) == text and all(examples)


def test_model_does_not_depend_on_partitioning(labelled, model):
    assert np.array_equal(
        train_language_model(labelled.repartition(7), 2400).table, model.table
    )


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    texts = [None, "", "12 ... ́", "ЖЗИК", "ЖЗИК", "где " * 300_000]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "NULL AS doc_id", "text", "'old' AS score"
    )
    rows = identify_languages(docs_df, model).collect()
    predictions = [(row.lang_pred, row.rejected) for row in rows]
    assert predictions == [("und", True)] * 3 + [("ru", False)] * 3
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark, labelled):
    result_df = identify_languages(
        make_documents_df(spark, ["word"]), train_language_model(labelled.limit(0))
    )
    assert result_df.first()[2:] == ("und", 0, True)


def test_breaks_ties_by_language_order(spark):
    train_df = spark.createDataFrame(
        [("bbb", "y"), ("aaa", "x")], "text string, lang string"
    )
    predictions = train_language_model(train_df).judge(["q", "bbb"], 0.5)
    assert predictions["lang_pred"].tolist() == ["x", "y"]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and np.mean([row.rejected for row in rows]) < 0.01
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
