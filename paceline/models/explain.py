"""Forest explainability: impurity-based feature importances and per-row SHAP values."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    var_pop,
)

from paceline.functions.numbers import finite
from paceline.functions.statistics import pearson
from paceline.models.design import DesignMatrix, row_hash
from paceline.models.forest import Forest
from paceline.models.prediction import map_features, average_tree_predictions
from paceline.models.shapley import Explainer, base_value
from paceline.runtime.sizing import in_tasks_of, create_small_df
from paceline.schemas import DAY_KEY

TOP_FEATURES = 15
FIRST_SAMPLE_ROWS = 2_048

_ROWS_PER_TASK = 50_000
_ROWS_PER_BATCH = 2_500
_STANDARD_ERRORS = 4.5
_SAMPLING_BUCKETS = 2**53


def compute_feature_importances(nodes: DataFrame) -> DataFrame:
    """Compute each feature's mean share of per-tree variance reduction from a node table."""
    cover = col("cover")
    join_keys = ["tree_no", "slot"]
    # Node squared error. If impurity is null, this omits a term that cancels against the children.
    squared_error = cover * coalesce("impurity", -col("prediction") * col("prediction"))
    child_errors = nodes.groupBy("tree_no", shiftright("slot", 1).alias("slot")).agg(
        F.sum(squared_error).alias("error_below")
    )
    gains = (
        nodes.where(col("feature").isNotNull())
        .join(child_errors, join_keys)
        .groupBy("tree_no", "feature")
        .agg(
            F.sum(squared_error - col("error_below")).alias("gain"),
            F.count("*").alias("splits"),
        )
        .withColumn("tree_gain", F.sum("gain").over(Window.partitionBy("tree_no")))
        .where(col("tree_gain") > 0)
    )
    feature_stats = gains.groupBy("feature").agg(
        F.sum(col("gain") / col("tree_gain")).alias("shares"),
        F.sum("splits").alias("split_count"),
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank_window = Window.orderBy(desc("shares"), "feature")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return feature_stats.select(
        "feature",
        (col("shares") / F.sum("shares").over(unbounded_window)).alias("importance"),
        "split_count",
        row_number().over(rank_window).alias("importance_rank"),
    )


def explain_rows(design: DesignMatrix, forest: Forest) -> DataFrame:
    """Return each row's `feature_values` and their SHAP values as `impacts`.

    A row's impacts sum to `predicted` minus `base_value`.
    """
    explainer = Explainer(forest)

    def explain_batch(feature_matrix: np.ndarray, batch: pa.RecordBatch) -> dict:
        shap_values = explainer.shapley_values(feature_matrix)
        expected_value = base_value(forest)
        offsets = np.arange(len(feature_matrix) + 1) * feature_matrix.shape[1]
        return {
            "impacts": pa.ListArray.from_arrays(offsets, shap_values.ravel()),
            "feature_values": batch["features"],
            "base_value": np.full(len(feature_matrix), expected_value),
            "predicted": average_tree_predictions(
                forest.tree_predictions(feature_matrix)
            ),
        }

    if forest.is_empty:
        design = design.with_rows(design.rows.limit(0))
    return map_features(
        design.with_rows(in_tasks_of(design.rows, _ROWS_PER_TASK, *DAY_KEY)),
        explain_batch,
        "impacts array<double>, feature_values array<double>, base_value double, predicted double",
        _ROWS_PER_BATCH,
    )


def unpivot_attributions(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot attributions to one row per athlete, day and feature.

    `features` must match the leading elements of the arrays, in order.
    """
    exploded_features = posexplode(lit(list(features))).alias("index", "feature")
    return explained_df.select("*", exploded_features).select(
        *DAY_KEY,
        "feature",
        get("impacts", "index").alias("impact"),
        finite(get("feature_values", "index")).alias("feature_value"),
        "base_value",
        "predicted",
    )


def summarize_impacts(attributions: DataFrame) -> DataFrame:
    """Aggregate impacts per feature: mean magnitude, range and correlation with feature value."""
    return attributions.groupBy("feature").agg(
        avg(F.abs("impact")).alias("mean_abs_impact"),
        F.min("impact").alias("min_impact"),
        F.max("impact").alias("max_impact"),
        pearson(col("feature_value"), col("impact"), col("predicted")).alias(
            "direction"
        ),
    )


def top_features(
    feature_stats: DataFrame, metric: str, count: int = TOP_FEATURES
) -> DataFrame:
    """Return the top `count` features by `metric`, ranked in `place` with ties broken by name."""
    sort_order = [desc(metric), "feature"]
    rank = row_number().over(Window.orderBy(*sort_order))
    other_columns = feature_stats.drop("feature").columns
    top_df = feature_stats.orderBy(*sort_order).limit(count)
    return top_df.select("feature", rank.alias("place"), *other_columns)


def estimate_mean_abs_impact(
    design: DesignMatrix,
    forest: Forest,
    features: Sequence[str],
    tolerance: float = 0.05,
) -> DataFrame:
    """Estimate each feature's mean absolute impact to within `tolerance` times the largest mean.

    Sampling is hash-based, so it is deterministic. The sample grows until its standard errors
    meet the tolerance or it includes all rows.
    """
    row_count = design.rows.count()
    sample_size, estimates = FIRST_SAMPLE_ROWS, []
    while row_count:
        fraction = min(sample_size / row_count, 1)
        sample_df = design.rows.where(
            pmod(row_hash("sample"), _SAMPLING_BUCKETS) < fraction * _SAMPLING_BUCKETS
        )
        abs_impact = F.abs("impact")
        estimates = (
            unpivot_attributions(
                explain_rows(design.with_rows(sample_df), forest), features
            )
            .groupBy("feature")
            .agg(
                avg(abs_impact).alias("mean"),
                (var_pop(abs_impact) / F.count("*")).alias("variance"),
            )
            .collect()
        )
        margin_of_error = _STANDARD_ERRORS * math.sqrt(
            (1 - fraction) * max(e.variance for e in estimates)
        )
        if margin_of_error <= tolerance * max(e.mean for e in estimates):
            break
        sample_size *= 4
    return create_small_df(
        design.rows.sparkSession,
        [(e.feature, row_count, e.mean) for e in estimates],
        "feature string, n_rows bigint, mean_abs_impact double",
    )
