"""What-if analysis: per-athlete partial dependence of the predicted target on individual features."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit, posexplode

from paceline.models.design import DesignMatrix
from paceline.models.forest import Forest
from paceline.models.linear import fit_linear_coefficients, filter_complete_rows
from paceline.models.prediction import map_features, average_tree_predictions
from paceline.operators.ranks import value_bucket, with_cumulative_weight
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import ATHLETE_KEY, DAY_KEY

SLIDER_STEPS = 10


def compute_slider_values(design: DesignMatrix, row_count: int) -> np.ndarray:
    """Compute exact, evenly spaced quantiles from min to max, with shape (features, positions).

    Duplicate values count separately. All of the design's `row_count` rows must be complete.
    """
    value_counts_df = materialize(design.by_value().groupBy("index", "value").count())
    bucket = value_bucket(col("value"), row_count)
    ranked_df = with_cumulative_weight(
        value_counts_df, ["index"], "value", bucket, col("count")
    )
    ranks = [
        (row_count - 1) * position // SLIDER_STEPS
        for position in range(SLIDER_STEPS + 1)
    ]
    candidates_df = ranked_df.select(
        "*", posexplode(lit(ranks)).alias("position", "rank")
    )
    contains_rank = (col("rank") - col("weight_before")).between(0, col("count") - 1)
    values = np.zeros((len(design.features), len(ranks)))
    for row in candidates_df.where(contains_rank).collect():
        values[row["index"], row.position] = row.value
    return values


def compute_partial_dependence(
    daily_df: DataFrame, forest: Forest, slider_features: Sequence[str], target: str
) -> DataFrame:
    """Compute each athlete's mean prediction with one feature fixed at each slider position.

    Only days with complete slider features and target are used. `forest_mean` comes from the forest
    and `linear_mean` from a linear regression on the slider features (null if the fit is not unique).
    """
    complete_df = filter_complete_rows(daily_df, [*slider_features, target])
    intercept, *slopes = fit_linear_coefficients(
        complete_df, slider_features, target
    ).collect()
    grid = compute_slider_values(
        DesignMatrix.of(complete_df, target, slider_features), intercept.n_rows
    )
    feature_indices = [forest.features.index(name) for name in slider_features]
    coefs = np.array([term.coefficient for term in (intercept, *slopes)], float)

    def predict_grid(values: np.ndarray, _: pa.RecordBatch) -> dict:
        forest_preds, linear_preds = np.empty((2, len(values), *grid.shape))
        for slider, position in product(*map(range, grid.shape)):
            modified = values.copy(order="F")
            modified[:, feature_indices[slider]] = grid[slider, position]
            forest_preds[:, slider, position] = average_tree_predictions(
                forest.tree_predictions(modified)
            )
            linear_preds[:, slider, position] = (
                coefs[0] + modified[:, feature_indices] @ coefs[1:]
            )
        fields = {
            "forest": forest_preds.ravel(),
            "line": pa.array(linear_preds.ravel(), from_pandas=True),
        }
        offsets = np.arange(len(values) + 1) * grid.size
        return {
            "cases": pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )
        }

    design = DesignMatrix.of(
        repartition_across_cores(complete_df, *DAY_KEY), target, forest.features
    )
    predictions_df = map_features(
        design, predict_grid, "cases array<struct<forest: double, line: double>>"
    )
    means_df = (
        predictions_df.select(
            *ATHLETE_KEY, posexplode("cases").alias("case", "predicted")
        )
        .groupBy(*ATHLETE_KEY, "case")
        .agg(
            count("*").alias("n_days"),
            avg("predicted.forest").alias("forest_mean"),
            avg("predicted.line").alias("linear_mean"),
        )
    )
    grid_index = col("case")
    num_positions = SLIDER_STEPS + 1
    feature_names = lit(list(slider_features)).cast("array<string>")
    return means_df.select(
        *ATHLETE_KEY,
        get(feature_names, (grid_index / num_positions).cast("int")).alias("feature"),
        (grid_index % num_positions).alias("position"),
        get(lit(grid.ravel().tolist()).cast("array<double>"), grid_index).alias(
            "slider_value"
        ),
        "n_days",
        "forest_mean",
        "linear_mean",
    )
