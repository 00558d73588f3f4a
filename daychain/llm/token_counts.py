"""Count tokens exactly, encoding large documents in overlapping chunks.

A tokenizer needs on the order of a hundred bytes of memory per input character, so large documents
are chunked. Tokens near a chunk edge may be wrong, but a pre-tokenizer scans left to right and
keeps no state between words: once the later chunk shares a true word boundary with the earlier
one, its tokens are correct from that point on. Chunks are spliced at such a boundary, and the
overlap is widened until one is found.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from daychain.llm.batches import Columns, with_text_columns
from daychain.llm.tokenizing import SLICE_BYTES, encoder_for

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

# Two chunks must agree on this many whole words on each side of a boundary, which exceeds the
# pre-tokenizer's lookahead.
_MIN_MATCHING_WORDS = 2


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, and ``n_splices``.

    No special tokens are added; any that appear in a text count as one token each. Null and empty
    texts have zero tokens, and texts longer than ``chunk_chars`` are encoded in chunks and spliced.
    All rows, including duplicates, keep their other columns; existing columns with either output
    name are replaced. Runs without a shuffle and returns an empty DataFrame for empty input.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    count_fn = partial(_count, tokenizer_path, chunk_chars, overlap_chars)
    return with_text_columns(
        docs, "text", count_fn, "n_tokens long, n_splices long", SLICE_BYTES
    )


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full ``text``, one list per chunk."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = max((len(token.content) for token in added_tokens), default=0)
    left = _Chunk(tokenizer, text, 0, chunk_chars)
    start_token = 0
    overlap = overlap_chars
    while left.end < len(text):
        start = max(left.start, left.end - overlap)
        right = _Chunk(tokenizer, text, start, left.end + max(chunk_chars, overlap))
        if right.start == left.start:
            # The overlap covers the entire left chunk, so the right chunk replaces it.
            left = right
        elif splice_point := _find_splice_point(left, right, start_token, margin):
            yield left.encoding.ids[start_token : splice_point.left]
            left = right
            start_token = splice_point.right
            overlap = overlap_chars
        else:
            overlap *= 4
    yield left.encoding.ids[start_token:]


class _SplicePoint(NamedTuple):
    """The index of the same token in two chunks."""

    left: int
    right: int


class _Chunk:
    """The encoding of ``text[start:end]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self.encoding = tokenizer.encode(text[start:end], add_special_tokens=False)

    def boundaries(self, start: int, end: int) -> dict[tuple, int]:
        """Map the words around each word boundary in a text range to the next token's index.

        Words are represented by token ids and offsets, so equal keys identify the same boundary.
        """
        ids = self.encoding.ids
        tokens = range(len(self.encoding))
        first = bisect_left(tokens, start, key=lambda token: self._place(token)[0])
        last = bisect_left(tokens, end, key=lambda token: self._place(token)[1])
        runs = [
            list(run)
            for _, run in groupby(tokens[first:last], self.encoding.token_to_word)
        ]
        # Drop the first and last words, which the range may have truncated.
        runs = runs[1:-1]
        words = [
            tuple((ids[token], *self._place(token)) for token in run) for run in runs
        ]
        return {
            tuple(words[i - _MIN_MATCHING_WORDS : i + _MIN_MATCHING_WORDS]): runs[i][0]
            for i in range(_MIN_MATCHING_WORDS, len(words) - _MIN_MATCHING_WORDS + 1)
        }

    def _place(self, token_index: int) -> tuple[int, int]:
        start, end = self.encoding.token_to_chars(token_index)
        return self.start + start, self.start + end


def _find_splice_point(
    left: _Chunk, right: _Chunk, start: int, margin: int
) -> _SplicePoint | None:
    """Find a word boundary where both chunks agree, at or after token index ``start`` of ``left``.

    Skips ``margin`` characters at each end of the overlap, where a truncated special token could
    be tokenized incorrectly.
    """
    overlap = right.start + margin, left.end - margin
    right_boundaries = right.boundaries(*overlap)
    for words, token_index in left.boundaries(*overlap).items():
        if token_index >= start and words in right_boundaries:
            return _SplicePoint(token_index, right_boundaries[words])
    return None


def _count(
    tokenizer_path: str, chunk_chars: int, overlap_chars: int, texts: pa.Array
) -> Columns:
    encoder = encoder_for(tokenizer_path)
    needs_chunking = pc.greater(pc.utf8_length(texts), chunk_chars)
    token_counts = np.diff(encoder.encode(pc.if_else(needs_chunking, "", texts))[1])
    splice_counts = np.zeros_like(token_counts)
    for row in pc.indices_nonzero(needs_chunking).to_pylist():
        chunks = encode_in_chunks(
            encoder.tokenizer, texts[row].as_py(), chunk_chars, overlap_chars
        )
        chunk_sizes = [len(ids) for ids in chunks]
        token_counts[row], splice_counts[row] = sum(chunk_sizes), len(chunk_sizes) - 1
    return {"n_tokens": token_counts, "n_splices": splice_counts}
