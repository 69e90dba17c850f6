"""Jobs that train, validate and explain random forest models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paceline.models import explain, prediction, report, training, validation
from paceline.models.design import (
    DECOUPLING,
    RACE_EFFICIENCY,
    DesignMatrix,
    select_load_features,
)
from paceline.models.forest import Forest
from paceline.models.per_athlete import cross_validate_per_athlete
from paceline.models.spec import DEFAULT_SPEC, ForestSpec
from paceline.models.training import NO_FOLD
from paceline.plans.inputs import Inputs
from paceline.runtime.concurrency import run_concurrently
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import DAY_KEY
from paceline.sources.store import Warehouse


def _load_design(spark: SparkSession, data_dir: str, target: str) -> DesignMatrix:
    return DesignMatrix.of(Inputs(spark, data_dir).training_days, target)


def fit_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save `efficiency_forest`, then reload it to predict every day.

    Returns one row per day, with or without a target. Predictions for days with a target are
    in-sample, so they overstate the model's accuracy.
    """
    design = _load_design(spark, data_dir, RACE_EFFICIENCY)
    table = Warehouse(spark, out_dir).table("efficiency_forest")
    training.fit_forest(design).save(table)
    scoring_design = design.with_rows(repartition_across_cores(design.rows, *DAY_KEY))
    predictions = prediction.predict(scoring_design, Forest.load(table))
    return predictions.select(*DAY_KEY, "actual", "predicted")


def kfold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily race efficiency using shuffled five-fold cross-validation.

    Returns one out-of-fold prediction per day with a target.
    """
    design = _load_design(spark, data_dir, RACE_EFFICIENCY)
    design_with_folds = validation.with_shuffled_folds(design, DEFAULT_SPEC.seed)
    return validation.cross_validate(design_with_folds).drop("baseline")


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily aerobic decoupling using leave-one-out cross-validation.

    Returns one row per day with a target. These days are scarce, so only one is held out at a time.
    """
    return validation.leave_one_out(_load_design(spark, data_dir, DECOUPLING))


def forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the efficiency forest on a time-based holdout set.

    Returns one row per held-out day: the most recent 20% of each athlete's days with a target.
    """
    return validation.validate_forward(_load_design(spark, data_dir, RACE_EFFICIENCY))


def unseen_athlete_validation(
    spark: SparkSession, data_dir: str, fold_column: str | None = None
) -> DataFrame:
    """Evaluate how well the efficiency forest generalizes to unseen athletes.

    Returns one row per day with a target. Uses five folds grouped by athlete, unless `fold_column`
    names a column of zero-based integer fold IDs for another grouping, such as by club.
    """
    days = Inputs(spark, data_dir).training_days
    if fold_column is None:
        design = validation.with_athlete_folds(DesignMatrix.of(days, RACE_EFFICIENCY))
    else:
        days_with_folds = days.withColumn("fold", days[fold_column])
        design = DesignMatrix.of(days_with_folds, RACE_EFFICIENCY, carried=["fold"])
    return validation.cross_validate(design)


def structure_vs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether training structure explains race efficiency better than load alone.

    Returns one row per athlete with a target day. Two forests are validated on the same five folds:
    one uses only load and conditions, and the other adds the smoothed time per interval label. A
    positive `structure_gain` means the label features reduce the athlete's mean squared error.
    """
    design = _load_design(spark, data_dir, RACE_EFFICIENCY)
    feature_sets = {
        "load": select_load_features(design.features),
        "full": design.features,
    }
    errors = validation.compare_feature_sets(design, feature_sets)
    r2_cols = ("load_r2", "full_r2")
    gain = (errors["load_mse"] - errors["full_mse"]).alias("structure_gain")
    return errors.select(*errors.drop(*r2_cols).columns, gain, *r2_cols)


def athlete_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate an efficiency model per athlete, and report the main drivers of each.

    Returns one row per athlete with at least ten target days. `baseline_mae` is the error of always
    predicting the athlete's mean.
    """
    return cross_validate_per_athlete(_load_design(spark, data_dir, RACE_EFFICIENCY))


def explain_fitted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the decoupling forest and compute feature attributions for each prediction.

    Returns one row per feature for each day with a target. A day's impacts plus `base_value` sum to
    `predicted`.
    """
    design = _load_design(spark, data_dir, DECOUPLING).labelled()
    explained = explain.explain_rows(design, training.fit_forest(design))
    attributions = explain.unpivot_attributions(explained, design.features)
    columns = ("feature", "feature_value", "impact", "base_value", "predicted")
    return attributions.select(*DAY_KEY, *columns)


def efficiency_from_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build features from stored activities and blocks, then train and save `efficiency_forest`.

    Returns one row per calendar day with a target, including fitness, fatigue and the prediction.
    """
    days = Inputs(spark, data_dir).features
    design = DesignMatrix.of(days, RACE_EFFICIENCY, carried=("ctl", "atl")).labelled()
    design = design.with_rows(materialize(design.rows))
    forest = training.fit_forest(design)
    forest.save(Warehouse(spark, out_dir).table("efficiency_forest"))
    return prediction.predict(design, forest).select(
        *DAY_KEY, "ctl", "atl", "actual", "predicted"
    )


def report_decoupling(
    days: DataFrame, warehouse: Warehouse, spec: ForestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the decoupling report from a feature table, using leave-one-out as rows are scarce."""
    design = validation.filter_usable_rows(DesignMatrix.of(days, DECOUPLING))
    forest, cv_predictions = run_concurrently(
        warehouse.spark,
        partial(training.fit_forest, design, spec),
        partial(validation.leave_one_out, design, spec),
    )
    ranking = report.rank_features(forest)
    return report.report_on(
        design, forest, ranking, cv_predictions, warehouse.within("decoupling")
    )


def report_efficiency(
    days: DataFrame, warehouse: Warehouse, spec: ForestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the efficiency report from a feature table, including linear what-if coefficients."""
    warehouse = warehouse.within("efficiency")
    design = validation.with_shuffled_folds(
        DesignMatrix.of(days, RACE_EFFICIENCY), spec.seed
    )
    forests = training.fit_forests(
        design, [NO_FOLD, *range(validation.NUM_FOLDS)], spec
    )
    forest = forests.pop(NO_FOLD)
    cv_predictions = prediction.predict_out_of_fold(design, forests)
    ranking = report.rank_features(
        forest, share_without_splits=1 / len(forest.features)
    )
    report_rows, coefficients = run_concurrently(
        warehouse.spark,
        partial(report.report_on, design, forest, ranking, cv_predictions, warehouse),
        partial(report.store_what_if_model, days, ranking, RACE_EFFICIENCY, warehouse),
    )
    return report.with_coefficients(report_rows, coefficients)


def decoupling_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, fit and explain the aerobic decoupling model, writing its tables to `decoupling/`.

    Returns one row per feature with its importance, rank correlation and mean impact, plus the
    model's leave-one-out errors.
    """
    return report_decoupling(
        Inputs(spark, data_dir).training_days, Warehouse(spark, out_dir)
    )


def efficiency_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, fit and explain the race efficiency model, writing its tables to `efficiency/`.

    Returns one row per feature with its importance, rank correlation, mean impact and, for the top
    five, a what-if coefficient, plus the model's five-fold cross-validation errors.
    """
    return report_efficiency(
        Inputs(spark, data_dir).training_days, Warehouse(spark, out_dir)
    )
