"""A regression forest stored as flat arrays, with serialization to and from a node table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paceline.models.splits import SLOT_BITS, slot_of
from paceline.runtime.sizing import collect_small, create_small_df
from paceline.schemas import FOREST_NODES
from paceline.sources.store import StoredTable

# Forests are broadcast to every executor, so their size is capped. This limit is about 200 MB.
MAX_NODES = 5_000_000

_MAX_FEATURES = 10_000
_FEATURE_LIST_SCHEMA = "position int, feature string"

# Up to this depth, evaluating every split at one byte per row is cheaper than per-row traversal.
_TOP_LEVELS = 7
_TREES_PER_BATCH = 128


class _PaddedTopLevels(NamedTuple):
    """The top levels of a batch of trees, padded so that all paths have the same length.

    `thresholds` holds the distinct thresholds of each feature. For each tree, `tests` holds the
    threshold indices of its splits in level order, and `ends` holds the nodes below the last level.
    Within a level, all right children precede all left children, each group in parent order.
    """

    trees: np.ndarray
    thresholds: list[np.ndarray]
    tests: np.ndarray
    ends: np.ndarray

    def goes_left(self, values_by_feature: np.ndarray) -> np.ndarray:
        """Return a mask of shape (n_thresholds, n_rows) that is 1 where value <= threshold."""
        pairs = zip(values_by_feature, self.thresholds, strict=True)
        masks = [
            (values <= thresholds[:, None]).view(np.uint8)
            for values, thresholds in pairs
        ]
        return np.concatenate(
            [np.empty((0, values_by_feature.shape[1]), np.uint8), *masks]
        )


def _traverse_top_levels(goes_left: np.ndarray) -> np.ndarray:
    """Return each row's index into a tree's `ends`, given outcomes of shape (n_tests, n_rows)."""
    width = (len(goes_left) + 1) // 2
    if not width:
        return np.zeros(goes_left.shape[1], np.uint8)
    end_idx = (
        goes_left[width - 1 :] * np.uint8(width)
        + np.arange(width, dtype=np.uint8)[:, None]
    )
    while width := width // 2:
        right, left = end_idx[:width], end_idx[width:]
        end_idx = right ^ (right ^ left) * goes_left[width - 1 : 2 * width - 1]
    return end_idx[0]


@dataclass(frozen=True)
class Forest:
    """A regression forest stored as parallel arrays sorted by node id.

    `feature` is an index into `features`, or -1 for a leaf. Values <= `split_at` go left. All
    others, including missing values, go right, so no imputation is needed.
    """

    features: tuple[str, ...]
    node: np.ndarray
    feature: np.ndarray
    split_at: np.ndarray
    cover: np.ndarray
    prediction: np.ndarray

    @classmethod
    def from_splits(
        cls, features: Sequence[str], splits: np.ndarray, bin_edges: np.ndarray
    ) -> Self:
        """Build a forest from the splits found in training and their bin edges."""
        roots = splits[slot_of(splits["node"]) == 1]
        internal_nodes = splits[splits["feature"] >= 0]
        left = internal_nodes["node"] + slot_of(internal_nodes["node"])
        node = np.concatenate([roots["node"], left, left + 1])
        order = np.argsort(node)
        cover, total = (
            np.concatenate(
                [
                    roots[field],
                    internal_nodes[left_field],
                    internal_nodes[field] - internal_nodes[left_field],
                ]
            )[order]
            for field, left_field in (("cover", "left_cover"), ("total", "left_total"))
        )
        feature = np.full(len(node), -1)
        split_at = np.full(len(node), np.nan)
        split_idx = np.searchsorted(node[order], internal_nodes["node"])
        feature[split_idx], split_at[split_idx] = (
            internal_nodes["feature"],
            bin_edges[internal_nodes["feature"], internal_nodes["bin"]],
        )
        return cls(
            tuple(features), node[order], feature, split_at, cover, total / cover
        )

    @classmethod
    def united(cls, features: Sequence[str], forests: Sequence[Self]) -> Self:
        """Merge forests that share the same features, renumbering the trees from 0."""
        node, *columns = (
            np.concatenate(
                [np.empty(0, np.int64), *(getattr(forest, name) for forest in forests)]
            )
            for name in ("node", "feature", "split_at", "cover", "prediction")
        )
        tree_ids = np.cumsum(slot_of(node) == 1) - 1
        return cls(tuple(features), tree_ids << SLOT_BITS | slot_of(node), *columns)

    @classmethod
    def from_nodes(cls, nodes: DataFrame, features: Sequence[str] = ()) -> Self:
        """Build a forest from a node table, appending any unlisted split features to `features`."""
        table = collect_small(nodes.drop("impurity"), MAX_NODES, "The forest")
        table = table.sort_by([("tree_no", "ascending"), ("slot", "ascending")])
        split_features = pc.unique(table["feature"]).drop_null().to_pylist()
        features = (*features, *sorted(set(split_features) - set(features)))
        feature = pc.index_in(
            table["feature"], pa.array(features, pa.string())
        ).fill_null(-1)
        feature = feature.to_numpy()
        node = (
            table["tree_no"].to_numpy().astype(np.int64) << SLOT_BITS
            | table["slot"].to_numpy()
        )

        # Drop unreachable nodes: the table may still list descendants of a split pruned to a leaf.
        parent = np.searchsorted(node, node - (slot_of(node) + 1) // 2)
        is_reachable = slot_of(node) == 1
        for _ in range(int(slot_of(node).max(initial=0)).bit_length()):
            is_reachable |= is_reachable[parent] & (feature[parent] >= 0)
        value_columns = (
            table[name].to_numpy() for name in ("split_at", "cover", "prediction")
        )
        return cls(
            features,
            *(column[is_reachable] for column in (node, feature, *value_columns)),
        )

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a forest written by `save`."""
        (folder,) = table.folders()
        features_df = table.spark.read.schema(_FEATURE_LIST_SCHEMA).parquet(
            f"{folder}/features"
        )
        features = collect_small(
            features_df, _MAX_FEATURES, "The feature list"
        ).sort_by("position")
        nodes = table.spark.read.schema(FOREST_NODES).parquet(f"{folder}/nodes")
        return cls.from_nodes(nodes, features["feature"].to_pylist())

    def save(self, table: StoredTable) -> None:
        """Write the nodes, in the `forest_nodes` table layout, and the feature list."""
        is_leaf = self.feature < 0
        nodes = {
            "tree_no": (self.node >> SLOT_BITS).astype(np.int32),
            "slot": slot_of(self.node).astype(np.int32),
            "feature": pa.array(self.features).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "split_at": pa.array(self.split_at, mask=is_leaf),
            "cover": self.cover.astype(np.int64),
            "prediction": self.prediction,
        }

        def write(folder: str) -> None:
            features_df = create_small_df(
                table.spark, enumerate(self.features), _FEATURE_LIST_SCHEMA
            )
            features_df.coalesce(1).write.parquet(f"{folder}/features")
            table.spark.createDataFrame(pa.table(nodes)).write.parquet(
                f"{folder}/nodes"
            )

        table.publish(write)

    @property
    def is_empty(self) -> bool:
        """Whether the forest has no nodes, meaning there was no training data."""
        return len(self.node) == 0

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return int(slot_of(self.node).max(initial=1)).bit_length() - 1

    @property
    def roots(self) -> np.ndarray:
        """The array index of each tree's root node."""
        return np.flatnonzero(slot_of(self.node) == 1)

    @property
    def trees(self) -> np.ndarray:
        """The id of each tree."""
        return self.node[self.roots] >> SLOT_BITS

    @property
    def left(self) -> np.ndarray:
        """The array index of each split's left child. The right child is at the next index."""
        return np.searchsorted(self.node, self.node + slot_of(self.node))

    def tree_predictions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return predictions of shape (n_trees, n_rows) for input of shape (n_rows, n_features)."""
        values_by_feature = np.ascontiguousarray(feature_matrix.T)
        row_idx = np.arange(len(feature_matrix))
        right, feature, split_at = self._steps
        predictions = np.empty((len(self.roots), len(feature_matrix)))
        remaining_levels = self.depth - _TOP_LEVELS
        for top_levels in self._tops:
            goes_left = top_levels.goes_left(values_by_feature)
            for tree_idx, threshold_idx, end_nodes in zip(
                top_levels.trees, top_levels.tests, top_levels.ends, strict=True
            ):
                node_idx = end_nodes.take(
                    _traverse_top_levels(goes_left.take(threshold_idx, axis=0))
                )
                for _ in range(remaining_levels):
                    value = values_by_feature.take(
                        feature.take(node_idx) * len(feature_matrix) + row_idx
                    )
                    node_idx = right.take(node_idx) - (value <= split_at.take(node_idx))
                predictions[tree_idx] = self.prediction.take(node_idx)
        return predictions

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's right child, feature and threshold. Leaves point to themselves."""
        is_split = self.feature >= 0
        right = np.where(is_split, self.left + 1, np.arange(len(self.node)))
        return right, self.feature.clip(0), np.where(is_split, self.split_at, np.nan)

    @cached_property
    def _tops(self) -> list[_PaddedTopLevels]:
        """The padded top levels of all trees, in batches of at most `_TREES_PER_BATCH`."""
        right, feature, split_at = self._steps
        end_nodes = self.roots[:, None]
        split_nodes = end_nodes[:, :0]
        for _ in range(min(self.depth, _TOP_LEVELS)):
            split_nodes = np.hstack([split_nodes, end_nodes])
            end_nodes = np.hstack(
                [right[end_nodes], right[end_nodes] - (self.feature[end_nodes] >= 0)]
            )
        batches = []
        for start in range(0, len(end_nodes), _TREES_PER_BATCH):
            tree_idx = np.arange(len(end_nodes))[start : start + _TREES_PER_BATCH]
            split_idx = split_nodes[tree_idx].ravel()
            _, threshold_rank = np.unique(split_at[split_idx], return_inverse=True)
            split_keys = (
                feature[split_idx].astype(np.int64) * len(split_idx) + threshold_rank
            )
            _, first_idx, threshold_idx = np.unique(
                split_keys, return_index=True, return_inverse=True
            )
            split_features, split_thresholds = (
                feature[split_idx[first_idx]],
                split_at[split_idx[first_idx]],
            )
            thresholds = [
                split_thresholds[split_features == i] for i in range(len(self.features))
            ]
            batches.append(
                _PaddedTopLevels(
                    tree_idx,
                    thresholds,
                    threshold_idx.reshape(split_nodes[tree_idx].shape),
                    end_nodes[tree_idx],
                )
            )
        return batches

    def importances(self) -> np.ndarray:
        """Return each feature's share of variance reduction, averaged over trees with splits."""
        split_idx = np.flatnonzero(self.feature >= 0)
        left = self.left[split_idx]
        tree = np.searchsorted(self.roots, split_idx, side="right")
        prediction_diff = self.prediction[left] - self.prediction[left + 1]
        gain = (
            prediction_diff**2
            * self.cover[left]
            * self.cover[left + 1]
            / self.cover[split_idx]
        )
        normalized_gain = gain / np.bincount(tree, gain)[tree]
        importance_sums = np.bincount(
            self.feature[split_idx], normalized_gain, len(self.features)
        )
        return importance_sums / max(len(np.unique(tree)), 1)
