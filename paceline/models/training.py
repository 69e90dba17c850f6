"""Pooled random forest training, using MLlib for small datasets and histograms for large ones."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, transform

from paceline.functions.numbers import finite
from paceline.models.bagging import fit_bagged_forest
from paceline.models.binning import MISSING_SENTINEL, sampled_edges
from paceline.models.design import DesignMatrix
from paceline.models.forest import MAX_NODES, Forest
from paceline.models.spec import DEFAULT_SPEC, ForestSpec
from paceline.models.splits import SLOT_BITS
from paceline.runtime.concurrency import run_concurrently
from paceline.runtime.scratch import cached, materialize, new_scratch_path
from paceline.runtime.sizing import collect_small
from paceline.schemas import DAY_KEY

NO_FOLD = -1

# MLlib scans every row at each level of each tree, sampled or not, so it only suits small tables.
MAX_MLLIB_ROWS = 10_000

# Forests are split into batches of trees so that at least this many fits can run concurrently.
_MAX_CONCURRENT_FITS = 8


def fit_forest(design: DesignMatrix, spec: ForestSpec = DEFAULT_SPEC) -> Forest:
    """Fit a forest on all labelled rows, or return an empty forest if there are none."""
    labelled_df = design.labelled().rows.withColumn("fold", lit(0))
    return fit_forests(design.with_rows(labelled_df), [NO_FOLD], spec)[NO_FOLD]


def fit_forests(
    design: DesignMatrix, held_out: Sequence[int], spec: ForestSpec = DEFAULT_SPEC
) -> dict[int, Forest]:
    """Fit one forest for each fold in `held_out`, training on all other folds.

    Rows need a label and a zero-based `fold`; `NO_FOLD` holds nothing out. Rows are partitioned and
    sorted by key, so results do not depend on input order or partitioning. Above `MAX_MLLIB_ROWS`,
    `bagging` trains the forests with the same `spec` but its own bootstrap sampling.
    """
    df = materialize(design.rows.select(*DAY_KEY, "fold", "label", "features"))
    fit = _fit_with_mllib if df.count() <= MAX_MLLIB_ROWS else _fit_from_histograms
    return fit(design.with_rows(df), held_out, spec)


def _fit_from_histograms(
    design: DesignMatrix, held_out: Sequence[int], spec: ForestSpec
) -> dict[int, Forest]:
    """Fit one forest per fold concurrently, each with bin edges from its own training rows only."""
    concurrency = min(max(len(held_out), 1), _MAX_CONCURRENT_FITS)

    def fit_fold(fold: int) -> Forest:
        train_set = design.with_rows(design.rows.where(col("fold") != fold))
        forest = fit_bagged_forest(
            train_set, spec, sampled_edges(train_set, spec), concurrency
        )
        # Clip predictions so that rounding errors cannot push them outside the label range.
        bounds = train_set.rows.agg(F.min("label"), F.max("label")).first()
        return replace(
            forest, prediction=forest.prediction.clip(*np.array(bounds, float))
        )

    fit_jobs = [partial(fit_fold, fold) for fold in held_out]
    forests = run_concurrently(design.rows.sparkSession, *fit_jobs, at_once=concurrency)
    return dict(zip(held_out, forests, strict=True))


def _fit_with_mllib(
    design: DesignMatrix, held_out: Sequence[int], spec: ForestSpec
) -> dict[int, Forest]:
    """Fit folds and tree batches concurrently with MLlib, using cores a single fit would leave idle."""
    spark = design.rows.sparkSession
    # MLlib does not support missing values.
    filled_features = transform(
        "features", lambda value: coalesce(finite(value), lit(MISSING_SENTINEL))
    )
    filled_df = design.rows.withColumn("features", filled_features)
    num_partitions = max(math.ceil(filled_df.count() / spec.shard_rows), 1)
    sorted_df = filled_df.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(
        *DAY_KEY
    )
    fits_per_forest = math.ceil(_MAX_CONCURRENT_FITS / max(len(held_out), 1))
    tree_batches = list(
        batched(range(spec.trees), math.ceil(spec.trees / fits_per_forest))
    )

    with cached(
        sorted_df.withColumn("features", array_to_vector(col("features")))
    ) as vectors_df:
        fit_jobs = [
            partial(
                _fit_trees,
                design.with_rows(vectors_df.where(col("fold") != fold)),
                trees,
                spec,
            )
            for fold in held_out
            for trees in tree_batches
        ]
        concurrency = math.ceil(
            2 * spark.sparkContext.defaultParallelism / num_partitions
        )
        fitted = iter(run_concurrently(spark, *fit_jobs, at_once=concurrency))
    return {
        fold: Forest.united(design.features, [next(fitted) for _ in tree_batches])
        for fold in held_out
    }


def _fit_trees(design: DesignMatrix, trees: Sequence[int], spec: ForestSpec) -> Forest:
    """Fit a batch of trees, retrying any whose bootstrap sample is empty (possible on tiny inputs)."""
    forest = Forest.united(design.features, [])
    if design.rows.isEmpty():
        return forest
    seeds = count(spec.seed + trees[0], spec.trees)
    while num_remaining := len(trees) - len(forest.roots):
        regressor = RandomForestRegressor(
            numTrees=num_remaining,
            maxDepth=spec.depth,
            maxBins=spec.bins,
            featureSubsetStrategy="all",
            # MLlib adds the partition index to the seed, so consecutive seeds would share samples.
            seed=int(np.random.default_rng(next(seeds)).integers(1 << 62)),
        )
        nodes = _extract_model_nodes(
            design.rows.sparkSession, regressor.fit(design.rows)
        )
        forest = Forest.united(
            design.features, [forest, _nodes_to_forest(nodes, design.features)]
        )
    return forest


def _extract_model_nodes(
    spark: SparkSession, model: RandomForestRegressionModel
) -> pa.Table:
    """Return the model's non-empty nodes, which MLlib only exposes through a saved model."""
    model_path = new_scratch_path(spark)
    model.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
        "bigint(treeID) AS tree",
        "nodeData.id",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS split_at",
        "nodeData.impurityStats[0] AS cover",
        "nodeData.prediction",
    )
    table = collect_small(nodes_df.where(col("cover") > 0), MAX_NODES, "The forest")
    return table.sort_by([("tree", "ascending"), ("id", "ascending")])


def _nodes_to_forest(nodes: pa.Table, features: Sequence[str]) -> Forest:
    """Build a `Forest`, converting MLlib's node IDs (depth-first from 0 in each tree) to slots."""
    tree, mllib_id, left, right, feature, *node_stats = (
        column.to_numpy() for column in nodes.columns
    )
    root = np.arange(len(tree)) - mllib_id
    slot = np.ones(len(tree), np.int64)
    level = np.flatnonzero(mllib_id == 0)
    while len(splits := level[feature[level] >= 0]):
        level = np.concatenate(
            [root[splits] + left[splits], root[splits] + right[splits]]
        )
        slot[level] = np.concatenate([2 * slot[splits], 2 * slot[splits] + 1])
    node = tree << SLOT_BITS | slot
    order = np.argsort(node)
    return Forest(
        tuple(features), *(column[order] for column in (node, feature, *node_stats))
    )
