"""Bagged forests trained on histograms aggregated in Spark, for large tables and leave-one-out.

Bootstrap samples are derived from a row hash, so each tree's sample is known, unlike in MLlib.
Binned rows are partitioned into shards. At each level, tasks compute label histograms for their
shards, a shuffle aggregates them per tree, and only the best splits are collected. Only the smaller
child of a split is computed directly; its sibling is obtained by subtracting it from the parent.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from paceline.models.binning import bin_rows, quantile_edges, unpack_bins
from paceline.models.design import DesignMatrix
from paceline.models.forest import Forest
from paceline.models.spec import DEFAULT_SPEC, ForestSpec
from paceline.models.splits import (
    NO_SPLITS,
    SLOT_BITS,
    SPLIT_DTYPE,
    Shard,
    find_best_splits,
    parent_of,
    smaller_children,
)
from paceline.runtime.scratch import cached, materialize
from paceline.runtime.sizing import repartition_across_cores

HISTOGRAMS_PER_SUM = 32

# Limits the trees per task so that their histograms fit in 64 MB.
_CELLS_PER_TASK = 1 << 22

# Once all cores are busy, each task pre-aggregates up to this many shards before the shuffle.
_SHARDS_PER_TASK = 8

_HISTOGRAM_SCHEMA = "tree int, shard int, nodes binary, sums binary"

# Sentinel shard id that marks the fully aggregated histograms of the parent level.
_PARENTS = -1


def fit_bagged_forest(
    design: DesignMatrix,
    spec: ForestSpec = DEFAULT_SPEC,
    edges: np.ndarray | None = None,
    side_by_side: int = 1,
) -> Forest:
    """Fit a forest on all labelled rows, sampled per tree by `splits.compute_bootstrap_counts`.

    With very few rows a bootstrap sample can be empty; that tree is retried with a new id.
    `side_by_side` is the number of forests fitted concurrently, each of which plans its tasks for
    an equal share of the cores.
    """
    design = design.labelled()
    edges = quantile_edges(design, spec) if edges is None else edges
    num_shards = math.ceil(design.rows.count() / spec.shard_rows)
    all_splits = [NO_SPLITS]
    if num_shards:
        num_cores = design.rows.sparkSession.sparkContext.defaultParallelism
        cells = spec.trees * 2 ** (spec.depth - 2) * len(design.features) * spec.bins
        parts, num_tree_groups = _plan_task_grid(
            num_shards, cells, math.ceil(num_cores / side_by_side)
        )
        with cached(
            _partition_training_rows(
                bin_rows(design, edges, spec), parts, num_tree_groups
            )
        ) as training_df:
            tree_ids = np.arange(spec.trees)
            while len(tree_ids):
                levels = _grow_levels(
                    training_df, np.array_split(tree_ids, num_tree_groups), parts, spec
                )
                all_splits += levels
                tree_ids = tree_ids[-1] + 1 + np.arange(len(tree_ids) - len(levels[0]))
    return Forest.from_splits(design.features, np.concatenate(all_splits), edges)


def _plan_task_grid(num_shards: int, cells: float, num_cores: int) -> tuple[int, int]:
    """Return the numbers of row partitions and tree groups that fill the cores in whole waves.

    Each row partition shuffles histograms for every tree, so their number is kept to a minimum.
    """
    min_tree_groups = math.ceil(cells / _CELLS_PER_TASK)
    parts_per_wave = min(max(num_cores // min_tree_groups, 1), num_shards)
    num_waves = math.ceil(num_shards / (parts_per_wave * _SHARDS_PER_TASK))
    return num_waves * parts_per_wave, max(num_cores // parts_per_wave, min_tree_groups)


def _partition_training_rows(
    binned_df: DataFrame, parts: int, num_tree_groups: int
) -> DataFrame:
    """Repartition into one Spark partition per (row partition, tree group) pair.

    Rows are sorted within each partition so that sums are deterministic across task retries.
    """
    return (
        binned_df.withColumn("shard", pmod("row_hash", parts).cast("int"))
        .withColumn("tree_group", explode(sequence(lit(0), lit(num_tree_groups - 1))))
        .repartitionById(
            parts * num_tree_groups, col("shard") * num_tree_groups + col("tree_group")
        )
        .sortWithinPartitions("row_hash")
    )


def _grow_levels(
    training_df: DataFrame,
    tree_groups: Sequence[np.ndarray],
    parts: int,
    spec: ForestSpec,
) -> list[np.ndarray]:
    """Grow the trees level by level and return each level's splits, sorted by node.

    Histograms are materialized between levels to truncate the lineage.
    """
    levels, parents = [], None
    nodes = np.concatenate(tree_groups) << SLOT_BITS | 1
    while len(nodes) and len(levels) < spec.depth:
        histograms = _compute_level_histograms(
            training_df, tree_groups, nodes, tuple(levels), spec
        )
        level_df = _choose_splits(histograms, parents, parts, spec.bins)
        if len(levels) + 1 < spec.depth:
            level_df = materialize(level_df)
        split_rows = level_df.select("splits").collect()
        splits = np.frombuffer(b"".join(row.splits for row in split_rows), SPLIT_DTYPE)
        levels.append(splits[np.argsort(splits["node"])])
        nodes = smaller_children(levels[-1])
        finished_trees = np.setdiff1d(splits["node"] >> SLOT_BITS, nodes >> SLOT_BITS)
        parents = level_df.where(~col("tree").isin(finished_trees.tolist())).drop(
            "splits"
        )
        tree_groups = np.array_split(_order_trees_by_splits(levels), len(tree_groups))
    return levels


def _order_trees_by_splits(levels: Sequence[np.ndarray]) -> np.ndarray:
    """Sort tree ids by their splits to co-locate trees with shared nodes in the same task."""
    splits_by_tree = {}
    for node, *split in np.concatenate(levels)[["node", "feature", "bin"]].tolist():
        splits_by_tree.setdefault(node >> SLOT_BITS, []).append(split)
    return np.array(sorted(splits_by_tree, key=splits_by_tree.get), np.int64)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], spec: ForestSpec
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into shards of about `spec.shard_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= spec.shard_rows:
            yield buffer
            buffer, row_count = [], 0
    if row_count:
        yield buffer


def _compute_level_histograms(
    training_df: DataFrame,
    tree_groups: Sequence[np.ndarray],
    nodes: np.ndarray,
    levels: Sequence[np.ndarray],
    spec: ForestSpec,
) -> DataFrame:
    """Compute histograms of the sorted `nodes` per task and tree, given the splits in `levels`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for rows in map(pa.Table.from_batches, _iter_shards(batches, spec)):
            labels = rows["label"].to_numpy()
            hashes = rows["row_hash"].to_numpy()
            shard = Shard(unpack_bins(rows), spec.bins, labels, hashes)
            if sums is None:
                part_id = rows["shard"][0].as_py()
                tree_ids = tree_groups[rows["tree_group"][0].as_py()]
                task_nodes = nodes[np.isin(nodes >> SLOT_BITS, tree_ids)]
                sums = np.zeros((len(task_nodes), len(shard.bins), spec.bins), complex)
            shard.add_level(sums, task_nodes, levels)
        if sums is None:
            return
        for tree_id in tree_ids:
            tree_slice = slice(
                *np.searchsorted(
                    task_nodes, [tree_id << SLOT_BITS, (tree_id + 1) << SLOT_BITS]
                )
            )
            if sums[tree_slice].any():
                yield _build_histogram_row(
                    tree_id, part_id, task_nodes[tree_slice], sums[tree_slice]
                )

    return training_df.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)


def _choose_splits(
    counted: DataFrame, parents: DataFrame | None, parts: int, bins: int
) -> DataFrame:
    """Merge each tree's partial histograms with bounded fan-in and select its best splits.

    Returns one row per tree, with its `splits` and the histograms of all nodes at this level.
    """

    def merge_group(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table(
            _build_histogram_row(
                *(value.as_py() for value in key), *_merge_histograms(rows)
            )
        )

    def choose_tree_splits(key: tuple, rows: pa.Table) -> pa.Table:
        is_child = rows["shard"].to_numpy() != _PARENTS
        nodes, sums = _merge_histograms(rows.filter(is_child))
        if not is_child.all():
            parent_nodes, parent_sums = _merge_histograms(rows.filter(~is_child))
            sibling_sums = (
                parent_sums[np.searchsorted(parent_nodes, parent_of(nodes))] - sums
            )
            # Sibling node ids differ only in the lowest bit.
            nodes, order = np.unique(
                np.concatenate([nodes, nodes ^ 1]), return_index=True
            )
            sums = np.concatenate([sums, sibling_sums])[order]
        splits = find_best_splits(nodes, sums.reshape(len(nodes), -1, bins))
        level_table = pa.table(
            _build_histogram_row(key[0].as_py(), _PARENTS, nodes, sums)
        )
        return level_table.append_column("splits", pa.array([splits.tobytes()]))

    while parts > HISTOGRAMS_PER_SUM:
        parts = math.ceil(parts / HISTOGRAMS_PER_SUM)
        resharded = counted.withColumn("shard", col("shard") % parts)
        counted = resharded.groupBy("tree", "shard").applyInArrow(
            merge_group, _HISTOGRAM_SCHEMA
        )
    histograms = repartition_across_cores(
        counted if parents is None else counted.unionByName(parents), "tree"
    )
    return histograms.groupBy("tree").applyInArrow(
        choose_tree_splits, f"{_HISTOGRAM_SCHEMA}, splits binary"
    )


def _build_histogram_row(
    tree_id: int, shard: int, nodes: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.int32([tree_id]),
        np.int32([shard]),
        [nodes.tobytes()],
        [sums.tobytes()],
    ]
    return pa.record_batch(columns, ["tree", "shard", "nodes", "sums"])


def _merge_histograms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum one tree's histogram rows and return the node ids with one row of sums per node.

    All input rows must cover the same nodes.
    """
    nodes = np.frombuffer(rows["nodes"][0].as_buffer(), np.int64)
    total = sum(
        np.frombuffer(partial.as_buffer(), complex)
        for partial in rows.sort_by("shard")["sums"]
    )
    return nodes, total.reshape(len(nodes), -1)
