"""Vectorized word hashing, shingling and MinHash signatures for batches of texts.

A word is a run of characters other than space and U+0009 to U+000D, with A to Z lowercased.
Words and shingles are represented by 64-bit hashes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daychain.llm.batches import sizes_to_offsets, enumerate_groups, utf8_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Word ``hashes`` for a batch of texts, with the word offsets of text and line boundaries."""

    hashes: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split ``texts`` into words and hash them, eight bytes at a time. Null texts have no words."""
    content, text_starts = utf8_bytes(texts)
    starts, ends = find_word_boundaries(content, text_starts[1:-1])
    lowercased = content.tobytes().lower() + bytes(8)
    uint64_view = np.ndarray(len(content), "<u8", lowercased, strides=(1,))

    chunk_counts = (ends - starts + 7) // 8
    word_indices, chunk_indices = enumerate_groups(chunk_counts)
    offsets = starts[word_indices] + 8 * chunk_indices
    chunks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[word_indices] - offsets, 8)]
    )
    chunk_hashes = mix64(
        chunks + chunk_indices.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
    )
    hashes = np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]) + (
        ends - starts
    ).astype(np.uint64)

    line_starts = np.concatenate([text_starts, np.flatnonzero(content == ord("\n"))])
    line_bounds = np.unique(starts.searchsorted(line_starts))
    return HashedWords(mix64(hashes), starts.searchsorted(text_starts), line_bounds)


def find_word_boundaries(
    codes: np.ndarray, breaks: np.ndarray | tuple = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in bytes or code points, also splitting at ``breaks``."""
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    continues_word = np.zeros(len(codes) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[list(breaks)] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:end]``, in constant time per range."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_GOLDEN_RATIO_64, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_GOLDEN_RATIO_64, -1, 2**64), len(hashes))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each word range as a flat array and set offsets.

    A range of fewer than ``width`` words yields a single shingle, and an empty range yields none.
    """
    sizes = ends - starts
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    range_indices, positions = enumerate_groups(counts)
    shingle_starts = starts[range_indices] + positions
    shingles = hash_runs(
        hashes, shingle_starts, np.minimum(shingle_starts + width, ends[range_indices])
    )
    bounds = sizes_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = positions == 0
    is_new[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_new], sizes_to_offsets(is_new)[bounds]


def minhashes(shingles: np.ndarray, bounds: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of ``num_hashes`` values per set; empty sets get zeros."""
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    is_nonempty = np.diff(bounds) > 0
    starts = bounds[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), num_hashes), np.uint32)
    signatures[is_nonempty] = np.stack(
        [np.minimum.reduceat(values * m, starts) for m in multipliers], 1
    )
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band to a signed 64-bit key, seeded per band so bands do not share keys."""
    keys = mix64(
        np.arange(1, signatures.shape[1] // rows_per_band + 1, dtype=np.uint64)
    )
    for row in range(rows_per_band):
        keys = mix64(keys + signatures[:, row::rows_per_band])
    return np.ascontiguousarray(keys).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
