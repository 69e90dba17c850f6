"""Batch inference and error metrics for forests."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from paceline.functions.statistics import mean_absolute_error, r_squared
from paceline.models.design import DesignMatrix, to_feature_matrix
from paceline.models.forest import Forest
from paceline.models.spec import ForestSpec
from paceline.models.splits import compute_bootstrap_counts
from paceline.schemas import ATHLETE_KEY

# Keep batches small: several copies of all per-tree predictions are held in memory at once.
_ROWS_PER_BATCH = 2_500


def map_features(
    design: DesignMatrix,
    batch_fn: Callable[[np.ndarray, pa.RecordBatch], dict],
    derived_schema: str,
    max_batch_size: int | None = None,
) -> DataFrame:
    """Replace `features` with the columns `batch_fn` derives from each batch's feature matrix.

    `derived_schema` is the DDL for the new columns, and `label` is renamed to `actual`. Spark
    broadcasts any forests that `batch_fn` captures. Set `max_batch_size` to use smaller batches
    when `batch_fn` needs a lot of memory per row.
    """
    n_features = len(design.features)
    df = design.rows.withColumnRenamed("label", "actual")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(
                max_batch_size
            ):
                passthrough_columns = {
                    name: batch[name]
                    for name in batch.schema.names
                    if name != "features"
                }
                derived_columns = batch_fn(to_feature_matrix(batch, n_features), batch)
                yield pa.RecordBatch.from_pydict(passthrough_columns | derived_columns)

    return df.mapInArrow(
        map_batches, f"{df.drop('features').schema.toDDL()}, {derived_schema}"
    )


def average_tree_predictions(
    tree_predictions: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Average the per-tree predictions selected by `mask`.

    The mean is clipped so that rounding error cannot put it outside the range of the predictions.
    """
    return np.clip(
        tree_predictions.mean(axis=0, where=mask),
        tree_predictions.min(axis=0),
        tree_predictions.max(axis=0),
    )


def predict(design: DesignMatrix, forest: Forest) -> DataFrame:
    """Return `actual`, `predicted` and `tree_spread` for each row.

    `predicted` and `tree_spread` are the mean and standard deviation of the per-tree predictions.
    The result is empty if the forest is empty.
    """

    def predict_batch(feature_matrix: np.ndarray, _: pa.RecordBatch) -> dict:
        tree_predictions = forest.tree_predictions(feature_matrix)
        return {
            "predicted": average_tree_predictions(tree_predictions),
            "tree_spread": tree_predictions.std(axis=0),
        }

    if forest.is_empty:
        design = design.with_rows(design.rows.limit(0))
    return map_features(
        design, predict_batch, "predicted double, tree_spread double", _ROWS_PER_BATCH
    )


def predict_out_of_fold(
    design: DesignMatrix, forests: Mapping[int, Forest]
) -> DataFrame:
    """Predict each row with the forest trained without that row's `fold`."""

    def predict_batch(feature_matrix: np.ndarray, batch: pa.RecordBatch) -> dict:
        folds = batch["fold"].to_numpy()
        predicted = np.empty(len(feature_matrix))
        for fold in np.unique(folds):
            in_fold = folds == fold
            predicted[in_fold] = average_tree_predictions(
                forests[fold].tree_predictions(feature_matrix[in_fold])
            )
        return {"predicted": predicted}

    return map_features(design, predict_batch, "predicted double")


def predict_out_of_bag(
    design: DesignMatrix, forest: Forest, spec: ForestSpec
) -> DataFrame:
    """Predict each training row with the trees whose bootstrap sample excluded it.

    Those trees, about 37% of the forest, were trained only on other rows, so a single fit gives
    leave-one-out predictions for every row. The prediction is null if every tree sampled the row,
    which only happens with very small forests.
    """

    def predict_batch(feature_matrix: np.ndarray, batch: pa.RecordBatch) -> dict:
        is_out_of_bag = (
            compute_bootstrap_counts(batch["row_hash"].to_numpy(), forest.trees) == 0
        )
        always_in_bag = ~is_out_of_bag.any(axis=0)
        predicted = average_tree_predictions(
            forest.tree_predictions(feature_matrix), is_out_of_bag | always_in_bag
        )
        return {"predicted": pa.array(predicted, mask=always_in_bag)}

    hashed_design = design.with_rows(design.rows.select("*", spec.bootstrap_hash()))
    return map_features(
        hashed_design, predict_batch, "predicted double", _ROWS_PER_BATCH
    ).drop("row_hash")


def compute_error_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, MAE, R-squared and combined range of `actual` and `predicted`.

    Metrics are grouped by `keys`, or pooled if no keys are given.
    """
    actual = col("actual")
    predicted = col("predicted")
    return (
        predictions.where(actual.isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            mean_absolute_error(actual, predicted).alias("mae"),
            r_squared(actual, predicted).alias("r2"),
            F.min(least(actual, predicted)).alias("lowest"),
            F.max(greatest(actual, predicted)).alias("highest"),
        )
    )


def compute_errors_by_athlete(predictions: DataFrame) -> DataFrame:
    """Return per-athlete error metrics alongside the pooled metrics. Scans `predictions` twice."""
    pooled_metrics = compute_error_metrics(predictions).first()
    return compute_error_metrics(predictions, *ATHLETE_KEY).withColumns(
        {
            f"pooled_{name}": lit(pooled_metrics[name]).cast("double")
            for name in ("mae", "r2")
        }
    )
