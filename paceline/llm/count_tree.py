"""Set similarity self-join using a packed R-tree of count vectors (after Zhang et al., ICDE 2017).

The overlap of two sets is at most the sum of the element-wise minimum of their per-group counts.
The same sum over the upper corners of two bounding boxes bounds every pair of sets inside them,
so entire subtrees can be pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BOTH_SIDES = 0

_FANOUT = 4
_PAIRS_PER_BATCH = 1 << 11

# Coordinates stored alongside each count vector. `_EXCESS` is the total lost to uint8 saturation.
_CELL, _SIDE, _SIZE, _LABEL, _EXCESS = range(5)


class _Boxes(NamedTuple):
    """Bounding boxes for one tree level. The children of box `i` start at index `_FANOUT * i`."""

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.counts), _FANOUT)
        children = np.minimum(
            starts + np.arange(_FANOUT)[:, None], len(self.counts) - 1
        )
        low = self.low[:, children].min(axis=1)
        high = self.high[:, children].max(axis=1)
        return _Boxes(low, high, self.counts[children].max(axis=0))

    def prune(
        self, a: np.ndarray, b: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, ...]:
        """Return the box pairs that may contain a match, with their similarity upper bounds."""
        low, high = self.low, self.high

        def all_equal(axis: int) -> np.ndarray:
            return (low[axis, a] == high[axis, b]) & (low[axis, b] == high[axis, a])

        is_candidate = (
            (low[_CELL, b] <= high[_CELL, a])
            & ~all_equal(_LABEL)
            & ~(all_equal(_SIDE) & (low[_SIDE, a] != BOTH_SIDES))
            & (100 * high[_SIZE, a] >= threshold_pct * low[_SIZE, b])
            & (100 * high[_SIZE, b] >= threshold_pct * low[_SIZE, a])
        )
        a, b = a[is_candidate], b[is_candidate]
        overlap = np.minimum(self.counts[a], self.counts[b]).sum(
            axis=1, dtype=np.uint32
        )
        overlap = overlap + np.minimum(high[_EXCESS, a], high[_EXCESS, b])
        union = np.maximum(low[_SIZE, a] + low[_SIZE, b] - overlap, 1)
        may_match = 100 * overlap >= threshold_pct * union
        return a[may_match], b[may_match], (overlap / union)[may_match]


class CountTree:
    """An R-tree of sets, built from their per-group `counts` (saturated at 255) and `sizes`.

    Two sets are paired only if they share a cell, have different labels, and are on opposite
    join sides or marked `BOTH_SIDES`. This lets many small cells share one tree.
    """

    def __init__(
        self,
        counts: np.ndarray,
        sizes: np.ndarray,
        cells: np.ndarray,
        sides: np.ndarray,
        labels: np.ndarray,
    ):
        self._order = np.lexsort((labels, sizes, sides, cells))
        excess = sizes - counts.sum(axis=1, dtype=np.int64)
        coordinates = np.stack([cells, sides, sizes, labels, excess])[:, self._order]
        self._levels = [_Boxes(coordinates, coordinates, counts[self._order])]
        while len(self._levels[-1].counts) > 1:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(self, threshold_pct: int) -> tuple[np.ndarray, ...]:
        """Return the indices and Jaccard upper bounds of pairs that may reach `threshold_pct`."""
        root = np.zeros(1, np.intp)
        empty = np.zeros(0, np.intp)
        candidates = [
            (empty, empty, empty),
            *self._descend(len(self._levels) - 1, root, root, threshold_pct),
        ]
        a, b, upper_bounds = (
            np.concatenate(parts) for parts in zip(*candidates, strict=True)
        )
        return self._order[a], self._order[b], upper_bounds

    def _descend(
        self, level: int, a: np.ndarray, b: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        a, b, upper_bounds = self._levels[level].prune(a, b, threshold_pct)
        if level == 0:
            yield a, b, upper_bounds
            return
        left, right = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            child_a = (
                _FANOUT * a[start : start + _PAIRS_PER_BATCH, None] + left
            ).ravel()
            child_b = (
                _FANOUT * b[start : start + _PAIRS_PER_BATCH, None] + right
            ).ravel()
            is_valid = (child_a <= child_b) & (
                child_b < len(self._levels[level - 1].counts)
            )
            yield from self._descend(
                level - 1, child_a[is_valid], child_b[is_valid], threshold_pct
            )
