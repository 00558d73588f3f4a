"""Compute exact text statistics, vectorized over a batch of texts.

A word is a run of characters other than space and U+0009 to U+000D, and a line ends at a line feed.
Words and lines are compared by exact, case-sensitive match.
"""

import numpy as np
import pyarrow as pa

from daychain.llm.batches import Columns, utf8_bytes
from daychain.llm.shingles import find_word_boundaries

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are typical of markup",
    "n_digits": "ASCII digits",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any run of three words that occurs more than once",
}

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))


def text_statistics(texts: pa.Array) -> Columns:
    """Compute :data:`STATISTICS` over each full text, treating null as empty."""
    content, text_offsets = utf8_bytes(texts)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(text_offsets))

    starts, ends = find_word_boundaries(content, text_offsets[1:-1])
    n_words = count_per_text(starts)
    word_text_ids = np.repeat(np.arange(len(texts)), n_words)
    word_bytes = np.bincount(word_text_ids, ends - starts, len(texts)).astype(np.int64)
    is_repeated = _in_repeated_trigram(
        _encode_spans(content, starts, ends), word_text_ids
    )

    line_starts, line_ends = _lines_with_words(content, text_offsets, starts)
    n_lines = count_per_text(line_starts)
    line_text_ids = np.repeat(np.arange(len(texts)), n_lines)
    line_codes = _encode_pairs(
        line_text_ids, _encode_spans(content, line_starts, line_ends)
    )
    _, first_indices = np.unique(line_codes, return_index=True)
    return {
        "n_words": n_words,
        "word_chars": word_bytes
        - count_per_text(np.flatnonzero((content & 0xC0) == 0x80)),
        "n_symbols": count_per_text(np.flatnonzero(_IS_SYMBOL[content])),
        "n_digits": count_per_text(
            np.flatnonzero((content >= ord("0")) & (content <= ord("9")))
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(line_text_ids[first_indices], minlength=len(texts)),
        "n_repeat_words": count_per_text(starts[is_repeated]),
    }


def _lines_with_words(
    content: np.ndarray, text_offsets: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(content == ord("\n"))
    starts = np.sort(np.concatenate([text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([text_offsets[1:], newlines]))
    has_word = word_starts.searchsorted(starts) < word_starts.searchsorted(ends)
    return starts[has_word], ends[has_word]


def _in_repeated_trigram(word_codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that repeats within the same text."""
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_codes = text_ids[trigram_starts]
    for offset in range(3):
        trigram_codes = _encode_pairs(
            trigram_codes, word_codes[trigram_starts + offset]
        )
    trigram_starts = trigram_starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[trigram_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _encode_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode byte spans by content. Spans must be ascending and disjoint."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    spans_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return _dictionary_encode(spans_and_gaps.take(np.arange(1, len(offsets), 2)))


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array((left << 32) | right))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
