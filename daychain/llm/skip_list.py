"""An indexable skip list that maps the rank of a text unit to its code point offset.

The bottom level has one link per unit. Each higher level keeps a random eighth of the nodes below
it, and each link stores the number of units and code points it spans (Pugh, "A skip list
cookbook", 1990). Levels are stored as arrays, so lookups are vectorized.
"""

from typing import NamedTuple

import numpy as np

_PROMOTION_RATE = 1 / 8
_TOP_LEVEL_LINKS = 8


class SkipListLevel(NamedTuple):
    """For each link: the ``units`` and ``chars`` it spans, and its start in the level below."""

    units: np.ndarray
    chars: np.ndarray
    below: np.ndarray | None = None


class SkipList:
    """A skip list over text units whose lengths in code points are given by ``unit_lengths``."""

    def __init__(self, unit_lengths: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._size = len(unit_lengths)
        # Append a sentinel link that no rank can pass, so traversal terminates on every level.
        level = SkipListLevel(
            np.broadcast_to(np.int64(1), self._size + 1), np.pad(unit_lengths, (0, 1))
        )
        self.lanes = [level]
        while len(level.units) > _TOP_LEVEL_LINKS:
            is_promoted = rng.random(len(level.units), np.float32) < _PROMOTION_RATE
            is_promoted[0] = True
            promoted_indices = np.flatnonzero(is_promoted)
            widths = (
                np.add.reduceat(width, promoted_indices, dtype=np.int64)
                for width in level[:2]
            )
            level = SkipListLevel(*widths, promoted_indices)
            self.lanes.append(level)

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each rank, from 0 to the number of units inclusive."""
        if ((ranks < 0) | (ranks > self._size)).any():
            raise IndexError(f"ranks must lie between 0 and {self._size}")
        nodes, units, chars = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[nodes[active]] <= ranks[active]
                ]
            ):
                links = nodes[active]
                units[active] += level.units[links]
                chars[active] += level.chars[links]
                nodes[active] = links + 1
            if level.below is not None:
                nodes = level.below[nodes]
        return chars
