"""Predictions that share split comparisons across trees must match a per-row tree traversal."""

import numpy as np
import pytest

from paceline.models.forest import Forest
from paceline.models.splits import SLOT_BITS


def random_forest(num_trees: int, max_depth: int, features: str = "abc") -> Forest:
    """Build unbalanced trees with thresholds of 0, 1, 2 or 3. Each node predicts its slot index."""
    rng, nodes = np.random.default_rng(max_depth), []
    for tree_id in range(num_trees):
        slots = [1]
        for slot in slots:
            is_split = slot < 2 ** max_depth and rng.random() < 0.7
            split = (
                (rng.integers(len(features)), rng.integers(4))
                if is_split
                else (-1, 9.0)
            )
            nodes.append((tree_id << SLOT_BITS | slot, *split, 1.0, float(slot)))
            slots += [2 * slot, 2 * slot + 1] * is_split
    return Forest(tuple(features), *map(np.array, zip(*nodes, strict=True)))


@pytest.mark.parametrize("depth", [0, 1, 6, 7, 8, 11])
def test_tree_predictions_match_per_row_traversal(depth):
    forest = random_forest(130, depth, "abc" if depth else "")
    choices = [-np.inf, 0, 0.5, 1, 2, 3, np.inf, np.nan]
    feature_matrix = np.random.default_rng(0).choice(
        choices, (40, len(forest.features))
    )
    index_by_node = {node: idx for idx, node in enumerate(forest.node.tolist())}

    def find_leaf(tree_id: int, row: np.ndarray) -> int:
        slot = 1
        while forest.feature[idx := index_by_node[tree_id << SLOT_BITS | slot]] >= 0:
            slot = 2 * slot + (not row[forest.feature[idx]] <= forest.split_at[idx])
        return slot

    assert forest.depth == depth
    expected = [
        [find_leaf(tree_id, row) for row in feature_matrix] for tree_id in range(130)
    ]
    assert forest.tree_predictions(feature_matrix).tolist() == expected
    assert forest.tree_predictions(feature_matrix[:0]).shape == (130, 0)


def test_threshold_comparisons_are_deduplicated_across_trees():
    forest = random_forest(100, 6)
    (top_levels,) = forest._tops
    assert (forest.feature >= 0).sum() > 500
    # Three features have four thresholds each; all leaves share one always-false comparison.
    assert len(top_levels.goes_left(np.zeros((3, 5)))) == 3 * 4 + 1
