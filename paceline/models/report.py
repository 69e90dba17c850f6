"""Model reporting: error metrics, feature importances and attributions."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from paceline.models import explain
from paceline.models.correlation import pooled_spearman
from paceline.models.design import DesignMatrix
from paceline.models.forest import Forest
from paceline.models.linear import fit_linear_coefficients
from paceline.models.prediction import compute_error_metrics
from paceline.runtime.concurrency import run_concurrently
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import create_small_df
from paceline.schemas import DAY_KEY
from paceline.sources.exports import export_attributions
from paceline.sources.store import Warehouse

WHAT_IF_FEATURES = 5

_PREVIEW_ROWS = 20

Ranking = list[tuple[str, float]]


def rank_features(forest: Forest, share_without_splits: float = 0.0) -> Ranking:
    """Return (feature, importance) pairs sorted by descending importance, then by name."""
    if forest.is_empty:
        return []
    importances = forest.importances()
    importances = (
        importances
        if importances.any()
        else np.full(len(importances), share_without_splits)
    )
    return sorted(
        zip(forest.features, importances.tolist()), key=lambda pair: (-pair[1], pair[0])
    )


def _store_predictions(predictions: DataFrame, warehouse: Warehouse) -> Row:
    """Write actual and predicted values with their combined range, and return the error metrics."""
    results_df = materialize(predictions.select(*DAY_KEY, "actual", "predicted"))
    metrics = compute_error_metrics(results_df).first()
    range_columns = {
        name: lit(metrics[name]).cast("double") for name in ("lowest", "highest")
    }
    warehouse.replace_all(
        predictions=results_df.withColumns(range_columns),
        prediction_preview=results_df.orderBy(*DAY_KEY).limit(_PREVIEW_ROWS),
    )
    return metrics


def _store_attributions(
    design: DesignMatrix, forest: Forest, warehouse: Warehouse
) -> DataFrame:
    """Export the per-row attributions and return a per-feature summary."""
    explained_df = materialize(explain.explain_rows(design, forest))
    attributions = explain.unpivot_attributions(explained_df, design.features)
    impact_summary, _ = run_concurrently(
        warehouse.spark,
        partial(materialize, explain.summarize_impacts(attributions)),
        partial(export_attributions, attributions, warehouse.table("attributions")),
    )
    return impact_summary


def report_on(
    design: DesignMatrix,
    forest: Forest,
    ranking: Ranking,
    validated: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Build a per-feature report for a forest fitted on `design`, with metrics from `validated`.

    Also writes `predictions`, `prediction_preview`, `top_features`, `top_impacts` and the
    `attributions` export.
    """
    impact_summary, correlations, metrics = run_concurrently(
        warehouse.spark,
        partial(_store_attributions, design, forest, warehouse),
        partial(materialize, pooled_spearman(design).drop("n")),
        partial(_store_predictions, validated, warehouse),
    )
    importances = create_small_df(
        warehouse.spark,
        [(*pair, rank) for rank, pair in enumerate(ranking, start=1)],
        "feature string, importance double, importance_rank int",
    )
    feature_stats = importances.join(correlations, "feature")
    warehouse.replace_all(
        top_features=feature_stats.where(
            col("importance_rank") <= explain.TOP_FEATURES
        ),
        top_impacts=explain.top_features(impact_summary, "mean_abs_impact"),
    )
    shap_importances = impact_summary.select(
        "feature", col("mean_abs_impact").alias("mean_abs_shap")
    )
    return feature_stats.join(shap_importances, "feature").withColumns(
        {
            "n_rows": lit(metrics.n_rows).cast("bigint"),
            "mae": lit(metrics.mae).cast("double"),
            "r2": lit(metrics.r2).cast("double"),
        }
    )


def store_what_if_model(
    days: DataFrame, ranking: Ranking, target: str, warehouse: Warehouse
) -> DataFrame:
    """Fit a linear model on the top-ranked features, then write and return its `coefficients`."""
    top_features = [name for name, _ in ranking[:WHAT_IF_FEATURES]]
    return warehouse.replace(
        "coefficients", fit_linear_coefficients(days, top_features, target).coalesce(1)
    )


def with_coefficients(report: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add the what-if model's `intercept`, and a `coefficient` for each feature it uses."""
    intercept = (
        coefficients.where(col("term") == "intercept").select("coefficient").scalar()
    )
    slopes = coefficients.select(col("term").alias("feature"), "coefficient")
    metric_columns = ("n_rows", "mae", "r2")
    return report.join(slopes, "feature", "left").select(
        *report.drop(*metric_columns).columns,
        "coefficient",
        intercept.alias("intercept"),
        *metric_columns
    )
