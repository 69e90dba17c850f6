"""Exact Shapley values for a batch of rows.

The value of a feature coalition is the prediction obtained by following the row at splits on those
features and taking the cover-weighted average of both children at all other splits (Lundberg,
Erion and Lee, 2018). If each feature is included with probability t, the probability of reaching a
leaf is a product of one linear factor in t per feature on its path, and a Shapley value is the
integral over t of the partial derivative for that feature (Owen, 1972). The integrand's degree is
less than the tree depth, so Gauss-Legendre quadrature is exact with only a few points.
"""

from functools import partial
from itertools import pairwise

import numpy as np

from paceline.models.forest import Forest
from paceline.models.splits import slot_of

# Process rows in batches whose arrays fit in the CPU cache.
_CELLS_PER_BATCH = 65_536

_MAX_TABLE_CELLS = 2_000_000
_MAX_CACHED_CELLS = 32_000_000


class Explainer:
    """Shapley explainer that caches per-tree tables across batches, unless the forest is too large."""

    def __init__(self, forest: Forest):
        self._forest, self._paths = forest, {}

    def shapley_values(self, values: np.ndarray) -> np.ndarray:
        """Compute Shapley values. The input and output both have shape (rows, features)."""
        forest = self._forest
        shap_values = np.zeros(values.shape[::-1])
        by_feature = np.ascontiguousarray(values.T)
        points, weights = np.polynomial.legendre.leggauss(forest.depth // 2 + 1)
        can_cache = len(forest.node) * forest.depth << forest.depth <= _MAX_CACHED_CELLS
        for start, end in pairwise([*forest.roots, len(forest.node)]):
            if end - start > 1:
                paths = self._paths.get(start)
                paths = paths or _TreePaths(
                    forest, slice(start, end), (points + 1) / 2, weights / 2
                )
                paths.add_impacts(by_feature, shap_values)
                self._paths[start] = paths if can_cache else None
        return shap_values.T / len(forest.roots)


def base_value(forest: Forest) -> float:
    """Return the forest's expected prediction when no feature values are known."""
    splits = np.flatnonzero(forest.feature >= 0)
    left = forest.left[splits]
    expected = forest.prediction.copy()
    left_fraction = forest.cover[left] / (forest.cover[left] + forest.cover[left + 1])
    for _ in range(forest.depth):
        expected[splits] = (
            left_fraction * expected[left] + (1 - left_fraction) * expected[left + 1]
        )
    return float(expected[forest.roots].mean())


class _TreePaths:
    """Decision paths of one tree, as (leaves, steps) arrays ordered from leaf to root.

    A leaf's contribution depends only on the row's decision bitmask from `_turns`: one bit per
    step, set where the row goes right. The bits of a leaf's slot encode the path to that leaf.
    """

    def __init__(
        self, forest: Forest, nodes: slice, t: np.ndarray, weights: np.ndarray
    ):
        slot = slot_of(forest.node[nodes])
        cover = forest.cover[nodes]
        self.feature = forest.feature[nodes]
        self.split_at = forest.split_at[nodes]
        self.steps = np.arange(int(slot[-1]).bit_length() - 1)
        self.leaf_slot = slot[self.feature < 0, None]

        find_index = partial(np.searchsorted, slot)
        path_slots = self.leaf_slot >> self.steps
        split = find_index(path_slots >> 1)
        child_cover = cover[find_index(path_slots)]
        step_fraction = child_cover / (child_cover + cover[find_index(path_slots ^ 1)])

        # Merge all steps on the same feature into the first one. The remaining steps, and padding
        # beyond the root of a short path, get an empty mask and act as null players.
        step_mask = self.feature[split][..., None] == self.feature[split][:, None]
        step_mask &= (
            ~np.tril(step_mask, -1).any(axis=2, keepdims=True)
            & (path_slots > 1)[:, None]
        )
        self.step_bits = (step_mask @ (1 << self.steps))[..., None].astype(np.int32)
        cover_fraction = np.where(step_mask, step_fraction[:, None], 1).prod(
            axis=2, keepdims=True
        )

        # Each feature's factor and weighted log-derivative, for rows on and off the path.
        on_path = cover_fraction + (1 - cover_fraction) * t
        off_path = cover_fraction * (1 - t)
        weighted_predictions = (
            forest.prediction[nodes][self.feature < 0, None, None] * weights
        )
        self.log_ratios = np.log(on_path / off_path).mT
        self.log_all_off = np.log(off_path).sum(axis=1)[..., None]
        self.off_slopes = weighted_predictions / (t - 1)
        self.extra_slopes = (
            weighted_predictions * (1 - cover_fraction) / on_path - self.off_slopes
        )

        # Sibling leaves have the same ancestor splits, so they share one lookup.
        _, self.siblings = np.unique(split[:, 0], return_index=True)
        self.splits = split[self.siblings]
        self.asked, self.answer = np.unique(self.splits, return_inverse=True)
        self.table = None

    def _turns(self, values: np.ndarray) -> np.ndarray:
        """Return decision bitmasks of shape (sibling groups, rows) in the smallest dtype that fits.

        Each split is evaluated once, and leaves are skipped.
        """
        goes_right = ~(
            values[self.feature[self.asked]] <= self.split_at[self.asked, None]
        )
        dtype = np.min_scalar_type((1 << len(self.steps)) - 1)
        decisions = np.zeros((len(self.splits), values.shape[1]), dtype)
        for split_indices in self.answer.T[::-1]:
            decisions += decisions
            decisions += goes_right.view(np.uint8).take(split_indices, axis=0)
        return decisions

    def _step_impacts(self, decisions: np.ndarray) -> np.ndarray:
        """Compute (sibling groups, steps, cases) contributions from (groups, cases) bitmasks."""
        group_sizes = np.diff(self.siblings, append=len(self.leaf_slot))
        mismatches = (decisions.repeat(group_sizes, axis=0) ^ self.leaf_slot).astype(
            np.int32
        )
        is_on_path = (mismatches[:, None] & self.step_bits == 0).astype(float)
        leaf_probability = np.exp(self.log_ratios @ is_on_path + self.log_all_off)
        contributions = self.extra_slopes @ leaf_probability
        contributions *= is_on_path
        contributions += self.off_slopes @ leaf_probability
        group_sums = contributions[self.siblings]
        group_sums[group_sizes == 2] += contributions[
            self.siblings[group_sizes == 2] + 1
        ]
        return group_sums

    def add_impacts(self, values: np.ndarray, shap_values: np.ndarray) -> None:
        """Add this tree's contributions to `shap_values`. Both arrays have shape (features, rows).

        When rows outnumber the possible decision patterns, precompute a lookup table of all
        patterns, provided it fits within `_MAX_TABLE_CELLS`.
        """
        num_groups = len(self.splits)
        num_patterns = 1 << len(self.steps)
        use_table = (
            num_patterns < values.shape[1]
            and num_patterns * self.splits.size <= _MAX_TABLE_CELLS
        )
        if self.table is None and use_table:
            by_pattern = self._step_impacts(
                np.tile(np.arange(num_patterns), (num_groups, 1))
            )
            self.table = by_pattern.mT.reshape(num_groups * num_patterns, -1)

        used_features = np.unique(self.feature[self.splits])
        one_hot = (used_features[:, None] == self.feature[self.splits].ravel()).astype(
            float
        )
        batch_size = max(_CELLS_PER_BATCH // self.splits.size, 1)
        for start in range(0, values.shape[1], batch_size):
            batch = slice(start, start + batch_size)
            decisions = self._turns(values[:, batch])
            if self.table is None:
                contributions = self._step_impacts(decisions).transpose(2, 0, 1)
            else:
                contributions = self.table.take(
                    decisions.T + np.arange(num_groups) * num_patterns, axis=0
                )
            shap_values[used_features, batch] += (
                one_hot @ contributions.reshape(len(contributions), -1).T
            )
