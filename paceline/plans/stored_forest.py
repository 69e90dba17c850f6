"""Jobs that apply and explain the race-efficiency forest stored in `forest_nodes`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paceline.models import explain, linear, prediction
from paceline.models.design import RACE_EFFICIENCY, DesignMatrix, select_feature_names
from paceline.models.forest import Forest
from paceline.models.report import WHAT_IF_FEATURES
from paceline.models.what_if import compute_partial_dependence
from paceline.runtime.scratch import materialize
from paceline.schemas import DAY_KEY
from paceline.sources.exports import export_attributions
from paceline.sources.store import Warehouse
from paceline.sources.tables import InputTables


class _StoredModel:
    """A forest loaded from a data directory, with a matching design matrix of training days."""

    def __init__(self, spark: SparkSession, data_dir: str):
        tables = InputTables(spark, data_dir)
        self.features = select_feature_names(
            tables.training_days.columns, RACE_EFFICIENCY
        )
        self.forest = Forest.from_nodes(tables.forest_nodes, self.features)
        self.design = DesignMatrix.of(
            tables.training_days, RACE_EFFICIENCY, self.forest.features
        )

    def explained(self) -> DataFrame:
        return explain.explain_rows(self.design.labelled(), self.forest)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict race efficiency for every training day, with the spread of per-tree predictions.

    Returns one row per day, with or without a target. A large `tree_spread` indicates an uncertain
    prediction.
    """
    model = _StoredModel(spark, data_dir)
    predictions = prediction.predict(model.design, model.forest)
    return predictions.select(*DAY_KEY, "predicted", "tree_spread", "actual")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's error and explained variance, per athlete and pooled.

    Returns one row per athlete with a target. A high pooled R-squared can mask a poor fit for
    individual athletes.
    """
    model = _StoredModel(spark, data_dir)
    predictions = prediction.predict(model.design.labelled(), model.forest)
    return prediction.compute_errors_by_athlete(
        materialize(predictions.drop("date", "tree_spread"))
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forest's features by the variance reduction from their splits.

    Returns one row per feature used in a split. Trees are weighted equally, and the importances sum
    to 1.
    """
    return explain.compute_feature_importances(
        InputTables(spark, data_dir).forest_nodes
    )


def shap_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute SHAP values for each day's prediction and export them to `attributions`.

    Returns one row per feature for each day with a target. A day's impacts are exact Shapley
    values, which together with `base_value` sum to its prediction.
    """
    model = _StoredModel(spark, data_dir)
    attributions = explain.unpivot_attributions(
        materialize(model.explained()), model.features
    )
    export_attributions(attributions, Warehouse(spark, out_dir).table("attributions"))
    return attributions.drop("predicted")


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by mean absolute SHAP value, with the direction of each effect.

    `direction` is positive when higher feature values are associated with higher predictions.
    """
    model = _StoredModel(spark, data_dir)
    attributions = explain.unpivot_attributions(model.explained(), model.features)
    return explain.top_features(
        explain.summarize_impacts(attributions), "mean_abs_impact"
    )


def approx_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mean absolute SHAP value from a sample of days.

    Returns one row per feature. The sample is sized to keep the error within about 5% of the top
    feature's value, so the cost barely grows with the number of days.
    """
    model = _StoredModel(spark, data_dir)
    return explain.estimate_mean_abs_impact(
        model.design.labelled(), model.forest, model.features
    )


def _get_top_features(tables: InputTables) -> list[str]:
    importances = explain.compute_feature_importances(tables.forest_nodes)
    top_features = importances.where(col("importance_rank") <= WHAT_IF_FEATURES)
    return [row.feature for row in top_features.collect()]


def linear_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear what-if model on the forest's five most important features.

    Returns one row per term, in the feature's original units, so a dashboard slider can use it
    directly. Coefficients are null if the fit has no unique solution.
    """
    tables = InputTables(spark, data_dir)
    return linear.fit_linear_coefficients(
        tables.training_days, _get_top_features(tables), RACE_EFFICIENCY
    )


def what_if_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-athlete partial dependence of predicted race efficiency on the top features.

    Returns one row per athlete, top-five feature and slider position from 0 to 10 (the deciles
    across all athletes). With the feature fixed at that value on all of the athlete's days with
    complete data, `forest_ef` is the forest's mean prediction and `linear_ef` is the linear
    model's. Where they diverge, the linear approximation is misleading.
    """
    tables = InputTables(spark, data_dir)
    forest = Forest.from_nodes(tables.forest_nodes)
    curves = compute_partial_dependence(
        tables.training_days, forest, _get_top_features(tables), RACE_EFFICIENCY
    )
    return curves.withColumnsRenamed(
        {"forest_mean": "forest_ef", "linear_mean": "linear_ef"}
    )
