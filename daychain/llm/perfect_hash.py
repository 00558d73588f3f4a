"""A minimal perfect hash for 128-bit keys.

Keys are hashed into a bitmap. Keys that do not collide set their bit, and colliding keys are
rehashed into a smaller bitmap at the next level. A key's slot is the number of set bits before its
own (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

import numpy as np

from daychain.llm.batches import sizes_to_offsets
from daychain.llm.shingles import mix64

_BITS_PER_KEY = 2
# Each level assigns slots to about 60% of the remaining distinct keys.
_MAX_LEVELS = 64


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two uint64 values, to slots 0 to ``n - 1``."""

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = keys
        while len(pending):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, len(self._levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            slot_offsets = (
                len(keys) - len(pending) + sizes_to_offsets(np.bitwise_count(words))
            )
            self._levels.append((words, slot_offsets))
            pending = pending[~is_unique[positions]]
        self._keys = np.empty_like(keys)
        self._keys[self._probe(keys)] = keys

    def __len__(self) -> int:
        return len(self._keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, raising ``KeyError`` if any key is unknown.

        An unknown key can hash to any slot, so each lookup is verified against the stored key.
        """
        slots = self._probe(keys)
        if (slots < 0).any() or not np.array_equal(self._keys[slots], keys):
            raise KeyError(
                "a key is not among those that the perfect hash was built for"
            )
        return slots

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (words, slot_offsets) in enumerate(self._levels):
            word_idx, bit_offset = np.divmod(
                _bit_positions(keys[pending], level, 64 * len(words)), 64
            )
            mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = (words[word_idx] & mask) != 0
            ranks = slot_offsets[word_idx] + np.bitwise_count(
                words[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(num_bits)).astype(np.int64)
