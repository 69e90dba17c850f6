"""Tests that histograms for nodes shared across trees are batched and match per-tree results."""

import numpy as np
import pytest

from paceline.models import bagging
from paceline.models.splits import SLOT_BITS, SPLIT_DTYPE, Shard


@pytest.mark.parametrize(
    ("bin_count", "rows"), [(4, 9000), (16, 9000), (16, 5000), (256, 5000)]
)
def test_histograms_are_batched_for_trees_with_identical_splits(
    monkeypatch, bin_count, rows
):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, bin_count, (5, rows), np.uint8)
    labels = rng.random(rows)
    shard = Shard(bins, bin_count, labels, rng.integers(-(2**63), 2**63, rows))
    tree_ids = np.arange(104)
    roots = np.zeros(104, SPLIT_DTYPE)
    roots["node"], roots["feature"] = tree_ids << SLOT_BITS | 1, tree_ids == 7
    roots["bin"] = bin_count // 2 - 1 + (tree_ids == 30)
    nodes = roots["node"] + 1 + tree_ids % 2
    expected = [
        shard.histograms(shard.draw_in(node, [roots]), node)[0]
        for node in nodes[:, None]
    ]
    unbatched_trees = []
    original_histograms = Shard.histograms

    def spy_histograms(self, draws, node_ids):
        unbatched_trees.extend(node_ids >> SLOT_BITS)
        return original_histograms(self, draws, node_ids)

    monkeypatch.setattr(Shard, "histograms", spy_histograms)
    sums = np.ones_like(expected)
    shard.add_level(sums, nodes, [roots])
    np.testing.assert_array_equal(sums.real, np.real(expected) + 1)
    np.testing.assert_allclose(sums.imag, np.imag(expected), rtol=1e-12)
    assert unbatched_trees == [7, 30]


def test_trees_with_identical_splits_are_grouped_for_task_assignment():
    roots = np.zeros(5, SPLIT_DTYPE)
    children = np.zeros(5, SPLIT_DTYPE)
    roots["node"], roots["feature"] = np.arange(5) << SLOT_BITS | 1, [3, 1, 3, 1, 3]
    children["node"], children["bin"] = roots["node"] + 1, [2, 0, 9, 0, 2]
    assert bagging._order_trees_by_splits([roots, children]).tolist() == [1, 3, 0, 4, 2]
