"""Out-of-sample validation strategies for random forests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, pmod, row_number, when

from paceline.functions.statistics import r_squared
from paceline.models.bagging import fit_bagged_forest
from paceline.models.design import DesignMatrix, row_hash
from paceline.models.prediction import predict, predict_out_of_bag, predict_out_of_fold
from paceline.models.spec import DEFAULT_SPEC, ForestSpec
from paceline.models.training import fit_forest, fit_forests
from paceline.operators.ranks import with_ordinal
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import collect_small
from paceline.schemas import ATHLETE_KEY, DAY_KEY

NUM_FOLDS = 5
MAX_FOLDS = 32
MIN_ROWS = 5

_MAX_FOLD_ATTEMPTS = 10


def filter_usable_rows(design: DesignMatrix) -> DesignMatrix:
    """Return the labelled rows, or no rows if there are too few for validation."""
    df = design.labelled().rows
    return design.with_rows(
        df if df.limit(MIN_ROWS).count() == MIN_ROWS else df.limit(0)
    )


def with_shuffled_folds(design: DesignMatrix, seed: int) -> DesignMatrix:
    """Assign usable rows to folds by hashing athlete and date.

    Retry with a new seed if all rows fall into one fold, which can happen on small inputs.
    """
    df = design.labelled().rows
    for attempt in range(_MAX_FOLD_ATTEMPTS):
        assigned_df = df.withColumn(
            "fold", pmod(row_hash("fold", seed + attempt), NUM_FOLDS).cast("int")
        )
        row_count, has_multiple_folds = assigned_df.agg(
            count("*"), F.min("fold") < F.max("fold")
        ).first()
        if row_count < MIN_ROWS:
            return design.with_rows(assigned_df.limit(0))
        if has_multiple_folds:
            return design.with_rows(assigned_df)
    raise ValueError(
        "The rows cannot be dealt into folds: they share one athlete and date"
    )


def with_athlete_folds(design: DesignMatrix) -> DesignMatrix:
    """Assign labelled rows to folds grouped by athlete, round-robin in ascending ID order."""
    df = design.labelled().rows
    athletes_df = with_ordinal(df.select(*ATHLETE_KEY).distinct(), "athlete_id")
    folds_df = athletes_df.select(
        *ATHLETE_KEY, (col("ordinal") % NUM_FOLDS).cast("int").alias("fold")
    )
    return design.with_rows(df.join(materialize(folds_df), ATHLETE_KEY, "left"))


def cross_validate(design: DesignMatrix, spec: ForestSpec = DEFAULT_SPEC) -> DataFrame:
    """Return out-of-fold predictions, with the training folds' mean label as `baseline`.

    Accepts any `fold` column of non-negative integers. The result is empty with fewer than two folds.
    """
    df = design.labelled().rows.withColumn("fold", col("fold").cast("int"))
    totals_df = df.groupBy("fold").agg(
        count("*").alias("rows"), F.sum("label").alias("total")
    )
    fold_stats = collect_small(totals_df, MAX_FOLDS, "The list of folds").to_pydict()
    if any(fold is None or fold < 0 for fold in fold_stats["fold"]):
        raise ValueError("Folds must be whole numbers from 0")

    baseline = lit(None).cast("double")
    if len(fold_stats["fold"]) < 2:
        df = df.limit(0)
    else:
        for fold, row_count, label_sum in zip(*fold_stats.values(), strict=True):
            train_mean = (sum(fold_stats["total"]) - label_sum) / (
                sum(fold_stats["rows"]) - row_count
            )
            baseline = when(col("fold") == fold, train_mean).otherwise(baseline)

    forests = fit_forests(design.with_rows(df), fold_stats["fold"], spec)
    predictions_df = predict_out_of_fold(design.with_rows(df), forests)
    return predictions_df.select(
        *DAY_KEY, "fold", "actual", baseline.alias("baseline"), "predicted"
    )


def compare_feature_sets(
    design: DesignMatrix,
    feature_sets: Mapping[str, tuple[str, ...]],
    spec: ForestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Cross-validate a model for each named feature subset, using the same folds.

    Returns one row per athlete with `n_rows`, the `baseline_mse` from predicting the pooled mean,
    and each model's `<name>_mse` and pooled `<name>_r2`.
    """
    cv_design = with_shuffled_folds(design, spec.seed)
    df = cv_design.rows.select(*DAY_KEY, col("label").alias("actual"))
    for name, features in feature_sets.items():
        predictions_df = cross_validate(cv_design.narrowed(features), spec)
        df = df.join(
            predictions_df.select(*DAY_KEY, col("predicted").alias(name)), DAY_KEY
        )

    df, actual = materialize(df), col("actual")
    r2_exprs = (r_squared(actual, col(name)).alias(name) for name in feature_sets)
    pooled_stats = df.agg(avg(actual).alias("baseline"), *r2_exprs).first()
    pred_cols = {"baseline": lit(pooled_stats.baseline)} | {
        name: col(name) for name in feature_sets
    }
    mse_exprs = (
        avg((actual - pred) ** 2).alias(f"{name}_mse")
        for name, pred in pred_cols.items()
    )
    pooled_r2 = {
        f"{name}_r2": lit(pooled_stats[name]).cast("double") for name in feature_sets
    }
    return (
        df.groupBy(*ATHLETE_KEY)
        .agg(count("*").alias("n_rows"), *mse_exprs)
        .withColumns(pooled_r2)
    )


def leave_one_out(design: DesignMatrix, spec: ForestSpec = DEFAULT_SPEC) -> DataFrame:
    """Return out-of-bag predictions, scoring each usable row with trees that did not sample it."""
    usable = filter_usable_rows(design)
    return predict_out_of_bag(usable, fit_bagged_forest(usable, spec), spec)


def validate_forward(
    design: DesignMatrix, spec: ForestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Predict the latest fifth of each athlete's rows, training on all athletes' earlier rows.

    Adjacent days are autocorrelated, which inflates scores on shuffled folds but not on this
    temporal holdout. `baseline` is the mean label of the athlete's own training rows.
    """
    athlete_window = Window.partitionBy(*ATHLETE_KEY)
    recency_rank = row_number().over(athlete_window.orderBy(desc("date")))
    is_held_out = recency_rank * NUM_FOLDS <= count("*").over(athlete_window)
    baseline = avg(when(~col("is_held_out"), col("label"))).over(athlete_window)
    df = design.labelled().rows.withColumn("is_held_out", is_held_out)
    df = materialize(df.withColumn("baseline", baseline))

    forest = fit_forest(design.with_rows(df.where(~col("is_held_out"))), spec)
    predictions_df = predict(design.with_rows(df.where("is_held_out")), forest)
    return predictions_df.select(*DAY_KEY, "actual", "baseline", "predicted")
