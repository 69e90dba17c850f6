"""Histogram computation and split finding for one shard of training rows.

A node ID is `tree << 32 | slot`. The root has slot 1, and slot s has children 2s and 2s + 1, so
tasks only need to agree on node IDs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

SLOT_BITS = 32

# An evaluated node. `cover` is its weighted sample count and `total` its weighted label sum.
# `feature` is -1 if no split reduces variance; otherwise samples in bins <= `bin` go left.
SPLIT_DTYPE = np.dtype(
    [
        ("node", np.int64),
        ("feature", np.int64),
        ("bin", np.int64),
        ("cover", np.float64),
        ("total", np.float64),
        ("left_cover", np.float64),
        ("left_total", np.float64),
    ]
)
NO_SPLITS = np.empty(0, SPLIT_DTYPE)

# Upper bounds of the hash ranges for bootstrap counts 0, 1, 2, ..., from the Poisson(1) CDF.
_POISSON_THRESHOLDS = (
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])) * 2.0**64
).astype(np.uint64)

# Lookup table from hash prefix to bootstrap count; -1 marks prefixes that span a threshold.
_TRAILING_BITS = 54
_DRAWS_BY_LEADING_BITS = np.searchsorted(
    _POISSON_THRESHOLDS,
    np.arange(1 << 64 - _TRAILING_BITS, dtype=np.uint64) << _TRAILING_BITS,
)
_DRAWS_BY_LEADING_BITS[_POISSON_THRESHOLDS >> _TRAILING_BITS] = -1

# Process samples and nodes in batches that roughly fit in the CPU cache.
_CHUNK_SIZE = 32_768
_NODES_PER_BATCH = 1_024

# Minimum number of trees, and of rows * trees, for sorting a node's rows into blocks to pay off.
_MIN_SHARING_TREES = 12
_MIN_SHARED_VISITS = 100_000
_STACK_SIZE = 32

_DRAWS_PER_PAIR_CELL = 2
_ROUNDING_TOLERANCE = 1e-9


def slot_of(node: np.ndarray) -> np.ndarray:
    """Extract the slot from each node ID. A node's ID plus its slot is its left child's ID."""
    return node & ((1 << SLOT_BITS) - 1)


def parent_of(node: np.ndarray) -> np.ndarray:
    """Return the parent IDs of non-root nodes."""
    return node - (slot_of(node) + 1) // 2


def smaller_children(splits: np.ndarray) -> np.ndarray:
    """Return the ID of the child with the smaller cover for each split node."""
    valid_splits = splits[splits["feature"] >= 0]
    return (
        valid_splits["node"]
        + slot_of(valid_splits["node"])
        + (2 * valid_splits["left_cover"] > valid_splits["cover"])
    )


def compute_bootstrap_counts(row_hashes: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Return each row's count in each tree's bootstrap sample, with shape (trees, rows).

    The count depends only on the row hash and the tree (mixed as in SplitMix64), so any task can
    recompute it and the samples are never stored.
    """
    mixed = (
        row_hashes.view(np.uint64)
        + trees.astype(np.uint64)[:, None] * 0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    counts = _DRAWS_BY_LEADING_BITS.take((mixed >> _TRAILING_BITS).view(np.int64))
    unresolved = np.flatnonzero(counts < 0)
    counts.put(unresolved, np.searchsorted(_POISSON_THRESHOLDS, mixed.take(unresolved)))
    return counts


def find_best_splits(nodes: np.ndarray, histograms: np.ndarray) -> np.ndarray:
    """Find the split that maximises variance reduction for each node, given `Shard.histograms`."""
    left = histograms.reshape(len(nodes), -1)
    left_cover = left.real.copy()
    left_total = left.imag
    cover = left_cover[:, -1:]
    total = left_total[:, -1:]
    gain = left_total - left_cover * (total / cover)
    gain *= gain
    gain /= np.maximum(left_cover * (cover - left_cover), 1)
    # Compare in single precision so that equally good splits tie regardless of summation order.
    best = gain.astype(np.float32).argmax(axis=1)

    splits = np.recarray(len(nodes), SPLIT_DTYPE)
    splits.node, splits.cover, splits.total = nodes, cover[:, 0], total[:, 0]
    splits.feature, splits.bin = np.divmod(best, histograms.shape[-1])
    splits.left_cover = left_cover[np.arange(len(nodes)), best]
    splits.left_total = left_total[np.arange(len(nodes)), best]
    is_one_sided = (splits.left_cover == 0) | (splits.left_cover == splits.cover)
    expected_left = splits.total * splits.left_cover / splits.cover
    splits.feature[
        is_one_sided
        | np.isclose(splits.left_total, expected_left, _ROUNDING_TOLERANCE, 0)
    ] = -1
    return np.asarray(splits)


def _to_histogram_indices(codes: np.ndarray, num_bins: int) -> np.ndarray:
    """Convert (columns, rows) bin codes below `num_bins` to per-row flat histogram indices."""
    offsets = np.arange(len(codes)) * num_bins
    return np.add(
        codes.T, offsets.astype(np.min_scalar_type(len(codes) * num_bins)), order="C"
    )


def _iter_ancestor_splits(
    nodes: np.ndarray, levels: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each node's ancestor split and whether its path goes right, from parent to root."""
    for level in reversed(levels):
        is_right, nodes = nodes & 1 == 1, parent_of(nodes)
        yield level[np.searchsorted(level["node"], nodes)], is_right


def _group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return the ascending indices at which each distinct value or row of `keys` occurs."""
    _, group_ids, counts = np.unique(
        keys, axis=0, return_inverse=True, return_counts=True
    )
    return np.split(np.argsort(group_ids.ravel(), kind="stable"), counts.cumsum())[:-1]


def _sum_stacks(
    codes: np.ndarray, weights: np.ndarray, row_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows into blocks by code and return each block's first row index and weighted sums.

    Both matrices end with a zero-weight padding row. It pads all blocks to the same size so that
    they can be summed with a batched matrix multiplication.
    """
    pad_counts = -np.bincount(codes) % _STACK_SIZE
    padded = np.concatenate(
        [codes, np.arange(len(pad_counts), dtype=codes.dtype).repeat(pad_counts)]
    )
    blocks = np.minimum(np.argsort(padded, kind="stable"), len(codes)).reshape(
        -1, _STACK_SIZE
    )
    block_stats = np.ascontiguousarray(row_stats.take(blocks, axis=0).mT)
    sums = np.empty((len(blocks), row_stats.shape[1], weights.shape[1]))
    batch_size = max(2 * _CHUNK_SIZE // (_STACK_SIZE * weights.shape[1]), 1)
    for start in range(0, len(blocks), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            block_stats[batch],
            weights.take(blocks[batch], axis=0).astype(float),
            out=sums[batch],
        )
    return blocks[:, 0], sums.reshape(-1, row_stats.shape[1] * weights.shape[1])


class BootstrapSamples(NamedTuple):
    """The row index, bootstrap count and current node ID of each sampled row."""

    row: np.ndarray
    weight: np.ndarray
    node: np.ndarray

    def where(self, selector: np.ndarray | slice) -> Self:
        return BootstrapSamples(*(column[selector] for column in self))


@dataclass(frozen=True)
class Shard:
    """A size-limited partition of the training rows. `bins` has shape (features, rows)."""

    bins: np.ndarray
    bin_count: int
    labels: np.ndarray
    row_hashes: np.ndarray

    def draw(self, trees: np.ndarray) -> BootstrapSamples:
        """Draw bootstrap samples for `trees` and assign them to the root nodes."""
        counts = compute_bootstrap_counts(self.row_hashes, trees)
        tree, row = np.nonzero(counts)
        return BootstrapSamples(
            row, counts[tree, row].astype(float), trees[tree] << SLOT_BITS | 1
        )

    def draw_in(
        self, nodes: np.ndarray, levels: Sequence[np.ndarray]
    ) -> BootstrapSamples:
        """Return the samples in one tree's `nodes`, directly below `levels` of splits sorted by node."""
        rows_by_node = self._rows_in(nodes, levels)
        row = np.concatenate(rows_by_node)
        node = nodes.repeat([len(rows) for rows in rows_by_node])
        (counts,) = compute_bootstrap_counts(
            self.row_hashes[row], nodes[:1] >> SLOT_BITS
        )
        return BootstrapSamples(row, counts.astype(float), node).where(
            np.flatnonzero(counts > 0)
        )

    def _rows_in(
        self, nodes: np.ndarray, levels: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Find each node's rows by intersecting its ancestors' bitmaps, without routing other rows."""
        bitmaps = np.full((len(nodes), self._above.shape[-1]), 0xFF, np.uint8)
        for splits, is_right in _iter_ancestor_splits(nodes, levels):
            right_bitmaps = self._above[splits["bin"], splits["feature"]]
            bitmaps &= right_bitmaps ^ np.uint8(0xFF) * ~is_right[:, None]
        row_masks = np.unpackbits(bitmaps, axis=1, count=len(self.labels)).view(bool)
        return [np.flatnonzero(mask) for mask in row_masks]

    @cached_property
    def _above(self) -> np.ndarray:
        """Bitmaps of the rows above each bin, indexed by (bin, feature)."""
        return np.array(
            [
                np.packbits(self.bins > bin_index, axis=1)
                for bin_index in range(self.bin_count)
            ]
        )

    def descend(
        self, samples: BootstrapSamples, splits: np.ndarray
    ) -> BootstrapSamples:
        """Route samples through one level of `splits`, sorted by node, dropping those in leaves."""
        split_indices = np.searchsorted(splits["node"], samples.node)
        feature = splits["feature"][split_indices]
        goes_right = self.bins[feature, samples.row] > splits["bin"][split_indices]
        child = samples.node + slot_of(samples.node) + goes_right
        return samples._replace(node=child).where(feature >= 0)

    def histograms(self, samples: BootstrapSamples, nodes: np.ndarray) -> np.ndarray:
        """Compute cumulative histograms of shape (nodes, features, bins). `nodes` must be sorted.

        The real part holds the cover and the imaginary part the label sum, so one pass adds both.
        """
        num_bins = self.bin_count
        if len(samples.row) <= _DRAWS_PER_PAIR_CELL * len(nodes) * num_bins**2:
            sums = self._count(self._singles, num_bins, samples, nodes)
        else:
            # With many samples per node, counting two features at a time halves the work.
            joint = self._count(self._pairs, num_bins**2, samples, nodes).reshape(
                -1, num_bins, num_bins
            )
            marginals = np.stack([joint.sum(axis=2), joint.sum(axis=1)], axis=1)
            sums = marginals.reshape(len(nodes), -1, num_bins)[:, : len(self.bins)]
        return sums.cumsum(axis=2, out=sums)

    def add_level(
        self, sums: np.ndarray, nodes: np.ndarray, levels: Sequence[np.ndarray]
    ) -> None:
        """Add the histograms of sorted `nodes` from any trees, directly below `levels`, to `sums`.

        With more rows, bootstrap samples differ less and more trees choose the same splits. Nodes
        with the same ancestor splits contain the same rows, so large groups are processed together.
        """
        paths = np.zeros((len(nodes), max(len(levels), 1)), np.int64)
        for step, (splits, is_right) in enumerate(_iter_ancestor_splits(nodes, levels)):
            paths[:, step] = (
                2 * (splits["feature"] * self.bin_count + splits["bin"]) + is_right
            )
        is_pending = np.ones(len(nodes), bool)
        for path_group in _group_indices_by_key(np.sort(paths)):
            if len(path_group) < _MIN_SHARING_TREES:
                continue
            (rows,) = self._rows_in(nodes[path_group[:1]], levels)
            if len(rows) * len(path_group) >= _MIN_SHARED_VISITS:
                sums[path_group] += self._shared_histograms(
                    rows, nodes[path_group] >> SLOT_BITS
                )
                is_pending[path_group] = False
        pending = np.flatnonzero(is_pending)
        for tree_group in _group_indices_by_key(nodes[pending] >> SLOT_BITS):
            indices = pending[tree_group]
            sums[indices] += self.histograms(
                self.draw_in(nodes[indices], levels), nodes[indices]
            )

    def _shared_histograms(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Compute each tree's histogram over the same rows, sorting them by bin once for all trees."""
        num_bins = self.bin_count
        bins = self.bins.take(rows, axis=1).astype(np.uint16)
        weights = np.zeros((len(rows) + 1, len(trees)), np.uint8)
        batch_size = max(_CHUNK_SIZE // len(trees), 1)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            weights[:-1][batch] = compute_bootstrap_counts(
                self.row_hashes[rows[batch]], trees
            ).T
        row_stats = np.ones((len(weights), 2))
        row_stats[:-1, 1] = self.labels[rows]

        sums = np.empty((len(bins), num_bins, 2 * len(trees)))
        group_size = 2 if len(rows) > _STACK_SIZE * num_bins**2 // 2 else 1
        for offset in range(0, len(bins), group_size):
            group_bins = bins[offset : offset + group_size]
            codes = (
                group_bins[0] * num_bins + group_bins[1]
                if len(group_bins) == 2
                else group_bins[0]
            )
            first_rows, block_sums = _sum_stacks(codes, weights, row_stats)
            sums[offset : offset + group_size] = (
                np.eye(num_bins)[group_bins[:, first_rows]].mT @ block_sums
            )
        cover, total = np.split(sums.cumsum(axis=1).transpose(2, 0, 1), 2)
        return cover + 1j * total

    @cached_property
    def _singles(self) -> np.ndarray:
        """Each row's flat histogram index for every feature."""
        return _to_histogram_indices(self.bins, self.bin_count)

    @cached_property
    def _pairs(self) -> np.ndarray:
        """Each row's joint histogram index for every pair of adjacent features."""
        codes = self.bins[::2].astype(np.uint16) * self.bin_count
        codes[: len(self.bins) // 2] += self.bins[1::2]
        return _to_histogram_indices(codes, self.bin_count**2)

    def _count(
        self,
        bin_indices: np.ndarray,
        num_bins: int,
        samples: BootstrapSamples,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Sum samples per node and bin. `bin_indices` is row-major, so one read covers all features."""
        num_columns = bin_indices.shape[1]
        sums = np.zeros(len(nodes) * num_columns * num_bins, complex)
        node_offsets = np.searchsorted(nodes, samples.node) * (num_columns * num_bins)
        sample_stats = samples.weight.astype(complex)
        sample_stats.imag = samples.weight * self.labels.take(samples.row)
        batch_size = max(_CHUNK_SIZE // num_columns, 1)
        for start in range(0, len(samples.row), batch_size):
            batch = slice(start, start + batch_size)
            indices = bin_indices.take(samples.row[batch], axis=0).astype(np.intp)
            if len(nodes) > 1:
                indices += node_offsets[batch, None]
            np.add.at(sums, indices.ravel(), sample_stats[batch].repeat(num_columns))
        return sums.reshape(len(nodes), num_columns, num_bins)

    def grow(self, trees: np.ndarray, depth: int) -> np.ndarray:
        """Grow trees whose training rows are all in this shard, and return their splits."""
        batch_size = max(
            min(_CHUNK_SIZE // len(self.labels), _NODES_PER_BATCH >> depth), 1
        )
        batches = (
            trees[start : start + batch_size]
            for start in range(0, len(trees), batch_size)
        )
        levels = [level for batch in batches for level in self._levels(batch, depth)]
        return np.concatenate([NO_SPLITS, *levels])

    def _levels(self, trees: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """Yield the best splits level by level, using histogram subtraction.

        Only the smaller child's histogram is computed; its sibling's is the parent's minus that.
        """
        samples = self.draw(trees)
        nodes = np.unique(samples.node)
        histograms = self.histograms(samples, nodes)
        while len(nodes):
            splits = find_best_splits(nodes, histograms)
            yield splits
            depth -= 1
            if depth == 0:
                return
            order = np.argsort(nodes)
            samples = self.descend(samples, splits[order])
            parents = order[splits["feature"][order] >= 0]
            left_is_larger = (
                2 * splits["left_cover"][parents] > splits["cover"][parents]
            )
            smaller = nodes[parents] + slot_of(nodes[parents]) + left_is_larger
            # Sibling IDs differ only in their lowest bit.
            in_smaller_child = (
                smaller[np.searchsorted(smaller | 1, samples.node)] == samples.node
            )
            smaller_histograms = self.histograms(
                samples.where(in_smaller_child), smaller
            )
            nodes = np.concatenate([smaller, smaller ^ 1])
            histograms = np.concatenate(
                [smaller_histograms, histograms[parents] - smaller_histograms]
            )
