"""Deduplicate long passages across the corpus using paragraph-level MinHash LSH.

A paragraph is a line of at least ``min_words`` words, or a minimal run of shorter lines with that
many. Paragraphs that collide in a band of their MinHash signatures are verified by exact Jaccard
similarity and grouped into connected components. Only the first paragraph of each is kept.

A quotation rarely fills a paragraph, so paragraph similarity misses it. Every sliding window of
``min_words`` words is therefore checked too. Its band is a single MinHash (a minimizer) over
shingles long enough that only duplicates collide. Neighbouring windows mostly share a minimizer, so
about one word in ten yields a key. Colliding windows are verified by an exact match on all their
words, and again the first occurrence is kept.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from daychain.llm.batches import (
    Columns,
    to_list_array,
    sizes_to_offsets,
    enumerate_groups,
    map_texts,
    matrix_to_list_array,
    unique_column_name,
)
from daychain.llm.set_linking import candidate_ids, link_sets, rank_candidates
from daychain.llm.shingles import (
    HashedWords,
    band_keys,
    hash_runs,
    hash_words,
    minhashes,
    shingle_sets,
    find_word_boundaries,
)
from daychain.llm.storage import materialize
from daychain.operators.prefilter import prefilter_by_keys
from daychain.operators.skew import find_hot_keys, join_per_key

_POSITIONS_SCHEMA = "doc_id long, word array<int>, key array<long>"
_REMOVAL_SCHEMA = (
    "text string, removed array<struct<start: long, end: long>>, n_removed_words long"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate detection settings. ``recall`` is the target LSH recall at ``min_percent``."""

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    max_hashes: int = 96

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective ``(num_bands, rows_per_band)`` that achieves the target recall."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_probability = 1 - (self.min_percent / 100) ** rows_per_band
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - miss_probability**num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    @property
    def long_shingle_words(self) -> int:
        return math.ceil(self.min_words * 0.6)


def remove_repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, adding ``removed`` spans and ``n_removed_words``.

    Among identical or similar passages, the first occurrence in the smallest ``doc_id`` is kept.
    Spans are code point offsets into the original text, end exclusive, and include the whitespace
    on one side. Texts are not truncated. Null, empty and short texts, and rows without a
    ``doc_id``, are unchanged. Repeated rows count as one document, not as duplicates of each other.
    Other columns are preserved, except that the two new columns overwrite any with the same names.
    Empty input gives empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
        "doc_id IS NOT NULL"
    )
    duplicates = _repeated_paragraphs(texts, passages).join(
        _repeated_windows(texts, passages), "doc_id", "full"
    )
    id_col = unique_column_name(docs, "_owner")
    struct_col = unique_column_name(docs, "_repeats")
    duplicates = duplicates.selectExpr(
        f"doc_id AS {id_col}", f"struct(paragraphs, word) AS {struct_col}"
    )
    result_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def remove_duplicates(original_texts: pa.Array, matches: pa.Array) -> pa.Array:
        rows = zip(original_texts.to_pylist(), matches)
        return pa.array(
            [_remove_spans(*row, passages.min_words) for row in rows], arrow_type
        )

    return (
        docs.join(duplicates, F.col("doc_id") == F.col(id_col), "left")
        .withColumn(
            struct_col,
            F.arrow_udf(remove_duplicates, result_schema)(
                F.expr(f"nvl2({id_col}, text, NULL)"), struct_col
            ),
        )
        .withColumn("text", F.coalesce(f"{struct_col}.text", "text"))
        .withColumns(
            {name: F.col(struct_col)[name] for name in ("removed", "n_removed_words")}
        )
        .drop(id_col, struct_col)
    )


def _repeated_paragraphs(texts: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return, per document, the word ranges of ``paragraphs`` that are not first in a component."""
    schema = "doc_id long, start int, end int, id long, bands array<long>"
    paragraphs = materialize(
        map_texts(texts, partial(_compute_paragraph_signatures, passages), schema)
    )
    candidates = rank_candidates(_candidate_pairs(paragraphs))

    # Identical paragraphs share an id and are represented by their first occurrence.
    representatives = paragraphs.groupBy("id").agg(
        F.expr("min(struct(doc_id, start, end)) AS place")
    )
    candidate_ranges = materialize(
        representatives.join(candidate_ids(candidates), "id")
        .groupBy("place.doc_id")
        .agg(F.expr("collect_list(struct(id, place.start, place.end)) AS wanted"))
    )
    compute_shingles = partial(_paragraph_shingle_sets, passages.shingle_words)
    candidate_docs = _fetch_texts(texts, candidate_ranges).dropDuplicates(["doc_id"])
    sets = materialize(
        map_texts(candidate_docs, compute_shingles, "id long, shingles array<long>")
    )
    components = link_sets(candidates, sets, passages.min_percent).withColumnRenamed(
        "node", "id"
    )

    first_occurrences = (
        representatives.join(components, "id", "left")
        .groupBy(F.expr("coalesce(root, id)"))
        .agg(F.expr("min(place) AS place"))
        .select("place.doc_id", "place.start")
    )
    return materialize(
        paragraphs.join(first_occurrences, ["doc_id", "start"], "left_anti")
        .groupBy("doc_id")
        .agg(F.expr("collect_set(struct(start, end)) AS paragraphs"))
    )


def _candidate_pairs(paragraphs: DataFrame) -> DataFrame:
    """Pair each paragraph with the representative of every LSH bucket that it shares.

    The representative is the member with the most collisions over all its bands. Among
    near-duplicates it is the closest to the original, and so the most likely to match the others.
    """
    entries = paragraphs.selectExpr("id AS node", "explode(bands) AS band")
    # Nearly all buckets hold one paragraph, so aggregate first and join only the shared buckets.
    bucket_flags = entries.groupBy("band").agg(
        F.expr("min(node) != max(node) AS is_shared")
    )
    shared_buckets = materialize(bucket_flags.where("is_shared").select("band"))
    entries = materialize(prefilter_by_keys(entries, shared_buckets).distinct())
    hot_keys = find_hot_keys(entries, ["band"])
    entries_with_counts = join_per_key(
        entries, entries.groupBy("band").count(), hot_keys
    )
    buckets = (
        entries_with_counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY node) AS company"
        )
        .groupBy("band")
        .agg(
            F.expr("max(struct(company, node)).node AS target"),
            F.expr("count(*) AS members"),
        )
    )
    return (
        join_per_key(entries, buckets, hot_keys)
        .selectExpr("node", "target", "1 AS weight", "members > 2 AS crowded")
        .where("node != target OR crowded")
    )


def _repeated_windows(texts: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return, per document, the starting ``word`` of each window that duplicates an earlier one."""
    minimizers = materialize(
        map_texts(texts, partial(_band_windows, passages), _POSITIONS_SCHEMA)
    )
    candidate_docs = _fetch_texts(
        texts, materialize(_drop_first_occurrences(minimizers, "holders = 1"))
    )
    window_hashes = materialize(
        map_texts(candidate_docs, partial(_hash_windows, passages), _POSITIONS_SCHEMA)
    )
    return materialize(_drop_first_occurrences(window_hashes, "true"))


def _fetch_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    return prefilter_by_keys(texts, candidates.select("doc_id")).join(
        candidates, "doc_id"
    )


def _drop_first_occurrences(positions: DataFrame, condition: str) -> DataFrame:
    """Drop the first occurrence of each key that meets ``condition`` from ``positions``.

    First occurrences are found using only aggregates, so a key may occur any number of times.
    """
    first_occurrences = (
        positions.selectExpr("doc_id", "inline(arrays_zip(word, key))")
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("min_by(word, doc_id) AS word"),
            F.expr("count(*) AS holders"),
        )
        .where(condition)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(word) AS spared"))
    )
    return (
        positions.join(first_occurrences, "doc_id", "left")
        .selectExpr("doc_id", "array_except(word, coalesce(spared, array())) AS word")
        .dropDuplicates(["doc_id"])
        .where("size(word) > 0")
    )


def paragraph_ranges(
    words: HashedWords, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word offsets of each paragraph.

    A run of short lines may start at any line, so duplicates get the same ranges regardless of the
    preceding text. However, two runs that mostly overlap would match each other as near-duplicates.
    The one whose first line has the smaller hash is selected, which is also consistent across
    duplicates.
    """
    bounds = words.line_bounds
    start_lines = np.flatnonzero(bounds + min_words <= bounds[-1])
    end_lines = bounds.searchsorted(bounds[start_lines] + min_words)
    long_line_cumsum = sizes_to_offsets(np.diff(bounds) >= min_words)
    starts = bounds[start_lines]
    ends = bounds[end_lines]
    is_paragraph = (end_lines == start_lines + 1) | (
        long_line_cumsum[end_lines] == long_line_cumsum[start_lines]
    )
    is_paragraph &= (
        ends <= words.text_bounds[words.text_bounds.searchsorted(starts, "right")]
    )
    start_lines = start_lines[is_paragraph]
    starts = starts[is_paragraph]
    ends = ends[is_paragraph]

    is_selected = _suppress_overlapping_ranges(
        starts, ends, hash_runs(words.hashes, starts, bounds[start_lines + 1])
    )
    return starts[is_selected], ends[is_selected]


def _suppress_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Greedily select sorted ranges by priority, skipping any with IoU > 0.5 to a selected one."""
    earlier, gaps = enumerate_groups(
        starts.searchsorted(ends) - np.arange(len(starts)) - 1
    )
    later = earlier + gaps + 1
    is_conflict = 2 * (ends[earlier] - starts[later]) > ends[later] - starts[earlier]
    conflicts = np.stack([earlier, later])[:, is_conflict]
    preferred, other = np.where(
        np.less_equal(*priorities[conflicts]), conflicts, conflicts[::-1]
    )
    is_selected = np.ones(len(starts), bool)
    priority_order = np.lexsort((preferred, priorities[preferred]))
    for preferred_index, other_index in zip(
        preferred[priority_order].tolist(), other[priority_order].tolist()
    ):
        if is_selected[preferred_index]:
            is_selected[other_index] = False
    return is_selected


def _compute_paragraph_signatures(
    passages: PassageDedupConfig, docs: pa.RecordBatch
) -> Columns:
    words = hash_words(docs["text"])
    starts, ends = paragraph_ranges(words, passages.min_words)
    doc_indices = words.text_bounds.searchsorted(starts, "right") - 1
    shingles, bounds = shingle_sets(words.hashes, starts, ends, passages.shingle_words)
    num_bands, rows_per_band = passages.banding
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts - words.text_bounds[doc_indices],
        "end": ends - words.text_bounds[doc_indices],
        "id": np.add.reduceat(shingles, bounds[:-1]).view(np.int64),
        "bands": matrix_to_list_array(
            band_keys(
                minhashes(shingles, bounds, num_bands * rows_per_band), rows_per_band
            )
        ),
    }


def _paragraph_shingle_sets(shingle_words: int, docs: pa.RecordBatch) -> Columns:
    words = hash_words(docs["text"])
    ranges = docs["wanted"].flatten()
    doc_offsets = np.repeat(words.text_bounds[:-1], docs["wanted"].value_lengths())
    starts, ends = (
        doc_offsets + ranges.field(name).to_numpy() for name in ("start", "end")
    )
    shingles, bounds = shingle_sets(words.hashes, starts, ends, shingle_words)
    return {
        "id": ranges.field("id"),
        "shingles": to_list_array(shingles.view(np.int64), bounds),
    }


def _window_minimizers(
    passages: PassageDedupConfig, words: HashedWords
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window starts, their minimizer positions, and all long shingle hashes by position."""
    doc_indices, positions = enumerate_groups(
        (np.diff(words.text_bounds) - passages.min_words + 1).clip(0)
    )
    window_starts = words.text_bounds[doc_indices] + positions
    if not len(window_starts):
        return window_starts, window_starts, words.hashes
    width = passages.long_shingle_words
    shingle_starts = np.arange(len(words.hashes) - width + 1)
    shingles = hash_runs(words.hashes, shingle_starts, shingle_starts + width)
    minimizer_offsets = sliding_window_view(
        shingles, passages.min_words - width + 1
    ).argmin(axis=1)
    return window_starts, window_starts + minimizer_offsets[window_starts], shingles


def _band_windows(passages: PassageDedupConfig, docs: pa.RecordBatch) -> Columns:
    words = hash_words(docs["text"])
    _, minimizer_positions, shingles = _window_minimizers(passages, words)
    positions = minimizer_positions[np.diff(minimizer_positions, prepend=-1) != 0]
    return _to_position_columns(
        docs, words, positions, pa.array(shingles[positions].view(np.int64))
    )


def _hash_windows(passages: PassageDedupConfig, docs: pa.RecordBatch) -> Columns:
    """Key colliding windows by a hash of all their words; repeats within a text get a null key."""
    words = hash_words(docs["text"])
    window_starts, minimizer_positions, _ = _window_minimizers(passages, words)
    doc_offsets = np.repeat(words.text_bounds[:-1], docs["word"].value_lengths())
    positions = window_starts[
        np.isin(minimizer_positions, doc_offsets + docs["word"].flatten().to_numpy())
    ]
    keys = hash_runs(words.hashes, positions, positions + passages.min_words).view(
        np.int64
    )
    _, first_indices = np.unique(
        keys + words.text_bounds.searchsorted(positions, "right"), return_index=True
    )
    is_duplicate = np.ones(len(positions), bool)
    is_duplicate[first_indices] = False
    return _to_position_columns(
        docs, words, positions, pa.array(keys, mask=is_duplicate)
    )


def _to_position_columns(
    docs: pa.RecordBatch, words: HashedWords, positions: np.ndarray, keys: pa.Array
) -> Columns:
    bounds = positions.searchsorted(words.text_bounds)
    relative_positions = positions - np.repeat(words.text_bounds[:-1], np.diff(bounds))
    return {
        "doc_id": docs["doc_id"],
        "word": to_list_array(relative_positions.astype(np.int32), bounds),
        "key": to_list_array(keys, bounds),
    }


def _remove_spans(
    text: str | None, duplicates: pa.StructScalar, min_words: int
) -> tuple:
    """Remove the duplicate spans from one text and return a row matching ``_REMOVAL_SCHEMA``."""
    if text is None:
        return None, [], 0
    starts, ends = find_word_boundaries(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    is_removed = np.zeros(len(starts), bool)
    for paragraph in duplicates["paragraphs"].as_py() or ():
        is_removed[paragraph["start"] : paragraph["end"]] = True
    if duplicates["word"].is_valid:
        window_starts = duplicates["word"].values.to_numpy()
        for run in np.split(
            window_starts, np.flatnonzero(np.diff(window_starts) > min_words) + 1
        ):
            is_removed[run[0] : run[-1] + min_words] = True

    spans = []
    for start_word, end_word in np.flatnonzero(
        np.diff(is_removed, prepend=0, append=0)
    ).reshape(-1, 2):
        prev_end = ends[start_word - 1] if start_word else 0
        next_start = starts[end_word] if end_word < len(starts) else len(text)
        if start_word == 0 or end_word == len(starts):
            spans.append((prev_end, next_start))
        elif "\n" in text[ends[end_word - 1] : next_start]:
            spans.append((prev_end, ends[end_word - 1]))
        else:
            spans.append((starts[start_word], next_start))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    deduplicated_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return deduplicated_text, spans, is_removed.sum()
