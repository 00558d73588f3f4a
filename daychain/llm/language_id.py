"""Identify languages with averaged subword embeddings and a linear softmax classifier.

Character n-grams are hashed into an embedding table, each text is represented by its mean n-gram
embedding, and a linear layer with softmax predicts the language (Joulin et al., "Bag of tricks for
efficient text classification", 2017). The model is trained by stochastic gradient descent on the
full text of a bounded sample of documents. Inference also uses the full text and needs no shuffle.

Part of the sample is held out for calibration, which fits the softmax temperature so that scores
estimate accuracy, and sets the minimum n-gram coverage expected of a known language.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions.ordering import uniform_draw
from daychain.llm.batches import Columns, sizes_to_offsets, with_text_columns

UNDETERMINED = "und"
SAMPLE_DOCS = 6_000
MAX_LANGUAGES = 1_000

# Each sampled text yields one example of each short length; the rest is split into long chunks.
_SHORT_CHUNK_CHARS = (12, 24, 48, 96, 320)
_LONG_CHUNK_CHARS = 4096
_CALIBRATION_FRACTION = 0.15

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_STEP = 1 << 18

# Training runs whole epochs until it reaches at least this many steps.
_TRAINING_STEPS = 800
_BATCH_SIZE = 32
_EMBEDDING_LEARNING_RATE = 20.0
_OUTPUT_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier whose size depends only on the hash table and the number of languages.

    ``table`` has one column per hash bucket: its embedding, followed by 1 if it was seen in
    training. Logits for ``n`` n-grams are scaled by ``sharpness * min(n, longest) ** growth``.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    longest: int = 1
    min_familiarity: float = 0.0

    def judge(self, texts: Sequence[str], min_score: float) -> Columns:
        """Classify ``texts`` and return the columns that :func:`identify_languages` adds."""
        logits, coverage, ngram_counts = self.read(texts)
        probs = _softmax(logits * self.inverse_temperature(ngram_counts))
        is_classifiable = np.array(
            [any(map(str.isalpha, text)) for text in texts], bool
        )
        is_classifiable &= bool(self.languages)
        predictions = np.array(self.languages or [UNDETERMINED], object)[
            probs.argmax(axis=0)
        ]
        scores = np.where(is_classifiable, probs.max(axis=0), 0.0)
        return {
            "lang_pred": np.where(is_classifiable, predictions, UNDETERMINED),
            "score": scores,
            "rejected": ~is_classifiable
            | (scores < min_score)
            | (coverage < self.min_familiarity),
        }

    def read(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logit column, fraction of n-grams seen in training and n-gram count."""
        sums = np.zeros((len(self.table), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for buckets, counts in _hash_ngrams(texts):
            sums += _sum_columns(self.table, buckets, counts)
            ngram_counts += counts
        means = sums / np.maximum(ngram_counts, 1)
        return self.output @ means[:-1], means[-1], ngram_counts

    def inverse_temperature(self, ngram_counts: np.ndarray) -> np.ndarray:
        return self.sharpness * np.clip(ngram_counts, 1, self.longest) ** self.growth


def train_language_model(
    labelled_df: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``sample_docs`` distinct documents.

    Full texts are collected to the driver, so lower the limit for very large documents. The sample
    is stratified with an equal quota per language so that rare languages are represented. Rows with
    no label or no letters are skipped. If none remain, the model always predicts undetermined.
    """
    sample = _sample_documents(labelled_df, sample_docs, seed)
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel(
            (), np.zeros((1, 1 << _BUCKET_BITS), np.float32), np.zeros((1, 0))
        )

    training = []
    calibration = []
    rng = np.random.default_rng(seed)
    for label, language in enumerate(languages):
        docs = [
            split_into_examples(row.text, rng) for row in sample if row.lang == language
        ]
        holdout_size = int(_CALIBRATION_FRACTION * len(docs))
        calibration += [
            (text, label) for chunks in docs[:holdout_size] for text in chunks
        ]
        training += [(text, label) for chunks in docs[holdout_size:] for text in chunks]
    model = _train_sgd(languages, training, rng)
    return _calibrate(model, calibration) if calibration else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A prediction is rejected if its score is below ``min_score`` or the text's n-gram coverage is
    too low. Texts that are null or have no letters get ``und`` with score 0 and are rejected. The
    full text is the only model input, and ties are broken by language name. All rows, including
    duplicates, keep their other columns; existing columns with the three new names are replaced. No
    shuffle is required, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        return broadcast_model.value.judge(texts.to_pylist(), min_score)

    schema = "lang_pred string, score double, rejected boolean"
    return with_text_columns(docs, "text", predict_batch, schema)


def split_into_examples(text: str, rng: np.random.Generator) -> list[str]:
    """Split all of ``text`` into training examples.

    The short examples start at a random offset and expose the model to ambiguous input.
    """
    short_start = int(rng.integers(max(len(text) - sum(_SHORT_CHUNK_CHARS), 0) + 1))
    short_offsets = list(accumulate(_SHORT_CHUNK_CHARS, initial=short_start))
    head_offsets = range(0, short_start, _LONG_CHUNK_CHARS)
    tail_offsets = range(short_offsets[-1], len(text), _LONG_CHUNK_CHARS)
    offsets = sorted(
        {
            min(offset, len(text))
            for offset in (*head_offsets, *short_offsets, *tail_offsets, len(text))
        }
    )
    return [text[start:end] for start, end in pairwise(offsets)]


def _sample_documents(labelled_df: DataFrame, sample_docs: int, seed: int) -> list:
    """Collect a stratified sample of ``lang`` and ``text`` rows, ordered by a seeded text hash."""
    valid_df = labelled_df.selectExpr("string(lang) AS lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    lang_counts = valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, too many to be languages"
        )
    if not lang_counts:
        return []
    quota = sample_docs / len(lang_counts)
    sample_rates = F.create_map(
        *(F.lit(value) for lang, n in lang_counts for value in (lang, quota / n))
    )
    return (
        valid_df.withColumn(
            "draw", F.expr(uniform_draw(seed, "text")) / sample_rates[F.col("lang")]
        )
        .filter("draw < 1")
        .distinct()
        .orderBy("draw", "lang")
        .limit(sample_docs)
        .collect()
    )


def _train_sgd(
    languages: tuple[str, ...],
    examples: Sequence[tuple[str, int]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero.

    Embeddings are zero-initialized, so unseen n-grams contribute nothing to the logits. Each
    layer's learning rate is divided by the squared norm of the other layer to prevent divergence.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (len(languages), _EMBEDDING_DIM)
    )
    seen_mask = np.zeros((1, 1 << _BUCKET_BITS), np.float32)
    epochs = math.ceil(_TRAINING_STEPS * _BATCH_SIZE / len(examples))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for start in range(0, len(order), _BATCH_SIZE):
        texts, labels = zip(
            *(examples[index] for index in order[start : start + _BATCH_SIZE])
        )
        buckets, frequencies = _bucket_frequencies(texts)
        hidden = (frequencies @ embeddings[buckets]).T
        errors = _softmax(output_weights @ hidden)
        errors[labels, np.arange(len(labels))] -= 1

        decay = 1 - start / len(order)
        embedding_lr = (
            decay
            * _EMBEDDING_LEARNING_RATE
            / max(np.linalg.norm(output_weights, 2) ** 2, 1)
        )
        output_lr = (
            decay * _OUTPUT_LEARNING_RATE / max(np.square(hidden).sum(), _BATCH_SIZE)
        )
        hidden_updates = (-embedding_lr * output_weights.T @ errors).astype(np.float32)
        output_weights -= output_lr * errors @ hidden.T
        embeddings[buckets] += (hidden_updates @ frequencies).T
        seen_mask[0, buckets] = 1

    # At most one dimension per language affects the logits; project out the rest to save work.
    basis, upper_triangular = np.linalg.qr(output_weights.T)
    table = np.vstack([basis.T.astype(np.float32) @ embeddings.T, seen_mask])
    return LanguageModel(languages, table, upper_triangular.T)


def _bucket_frequencies(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets in ``texts`` and their relative frequencies per text."""
    bucket_chunks, counts = zip(*_hash_ngrams(texts))
    ngram_buckets = np.concatenate(bucket_chunks)
    text_indices = np.tile(np.arange(len(texts)), len(counts)).repeat(
        np.concatenate(counts)
    )
    is_used = np.zeros(1 << _BUCKET_BITS, bool)
    columns = np.empty(1 << _BUCKET_BITS, np.int32)
    is_used[ngram_buckets] = True
    buckets = np.flatnonzero(is_used)
    columns[buckets] = np.arange(len(buckets))
    frequencies = np.zeros((len(texts), len(buckets)), np.float32)
    weights = (1 / np.maximum(sum(counts), 1)).astype(np.float32)
    np.add.at(
        frequencies.ravel(),
        text_indices * len(buckets) + columns[ngram_buckets],
        weights[text_indices],
    )
    return buckets, frequencies


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[str, int]]
) -> LanguageModel:
    """Grid-search the maximum-likelihood temperature and set the minimum n-gram coverage."""
    texts, labels = zip(*examples)
    logits, coverage, ngram_counts = model.read(texts)

    def compute_loss(candidate: LanguageModel) -> float:
        probs = _softmax(logits * candidate.inverse_temperature(ngram_counts))
        return -np.log(probs[labels, np.arange(len(labels))] + 1e-12).mean()

    # Use half the 5th-percentile coverage to allow for names and loanwords.
    min_coverage = float(np.quantile(np.where(ngram_counts > 0, coverage, 1), 0.05)) / 2
    model = replace(
        model, longest=max(int(ngram_counts.max()), 1), min_familiarity=min_coverage
    )
    grid = product(np.geomspace(0.25, 8, 21), np.linspace(0, 0.5, 6))
    median_count = max(np.median(ngram_counts), 1)
    candidates = (
        replace(model, sharpness=s / median_count**g, growth=g) for s, g in grid
    )
    return min(candidates, key=compute_loss)


def _hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all n-grams in chunks, each with its per-text n-gram counts.

    N-grams never span words, but may include the word boundary on either side.
    """
    encoded = f" {' '.join(texts)} ".encode("utf-32-le", "replace")
    code_points = np.frombuffer(encoded, np.uint32)
    text_offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    for start in range(0, len(code_points), _CHARS_PER_STEP):
        letters = _letter_table().take(
            code_points[start : start + _CHARS_PER_STEP + _MAX_NGRAM_LENGTH]
        )
        in_word = letters != 0
        hashes = np.ones(len(letters) + 1, np.uint32)
        valid = in_word
        for size in range(1, min(_MAX_NGRAM_LENGTH, len(letters)) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size == 2:
                valid = in_word[:-1] | in_word[1:]
            elif size > 2:
                valid = valid[:-1] & in_word[size - 2 : -1]
            positions = np.flatnonzero(valid[:_CHARS_PER_STEP])
            buckets = (hashes.take(positions) >> (32 - _BUCKET_BITS)).astype(np.intp)
            yield buckets, np.diff(positions.searchsorted(text_offsets - start))


def _sum_columns(
    table: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the ``table`` columns for each text's buckets; ``counts`` gives the buckets per text."""
    sums = np.zeros((len(table), len(counts)))
    has_ngrams = counts > 0
    starts = sizes_to_offsets(counts)[:-1][has_ngrams]
    sums[:, has_ngrams] = np.add.reduceat(table.take(buckets, axis=1), starts, axis=1)
    return sums


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to 0."""
    chars = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in chars
    )
    return np.fromiter(codes, np.uint32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
