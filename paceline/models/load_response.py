"""Fit per-athlete fitness and fatigue half-lives to race efficiency."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from paceline.models.design import RACE_EFFICIENCY, to_feature_matrix
from paceline.operators.daily import (
    Ewma,
    filter_keys_by_min_days,
    with_ewmas,
    trim_to_active_span,
)
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import ATHLETE_KEY, DAY_KEY
from paceline.settings import FATIGUE_HALFLIFE, FITNESS_HALFLIFE

FITNESS_HALFLIVES = range(20, 61)
FATIGUE_HALFLIVES = range(2, 15)

_MIN_DAYS = 10
_RELATIVE_TOLERANCE = 1e-20
_RESULT_SCHEMA = """
    athlete_id bigint, n_days bigint, fitness_halflife double, fatigue_halflife double,
    intercept double, fitness_gain double, fatigue_gain double, rmse double, default_rmse double
"""


def fit_halflives(daily_load: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit the half-lives and gains that best predict each athlete's efficiency from smoothed load.

    Spark computes the load EWMA for every whole-day half-life. A single task then grid-searches
    all pairs over an athlete's labelled rows, of which there is at most one per date.
    """
    target = col(RACE_EFFICIENCY)
    halflives = (*FITNESS_HALFLIVES, *FATIGUE_HALFLIVES)
    ewmas = [Ewma(f"load_{halflife}", "etrimp", halflife) for halflife in halflives]
    daily_df = daily_load.select(*DAY_KEY, "etrimp").join(
        targets.where(target.isNotNull()).select(*DAY_KEY, target), DAY_KEY, "full"
    )
    daily_df = trim_to_active_span(
        repartition_across_cores(daily_df, *ATHLETE_KEY), ATHLETE_KEY, col("etrimp") > 0
    )
    labelled_df = with_ewmas(daily_df, ATHLETE_KEY, ewmas).where(target.isNotNull())
    feature_array = array(*(ewma.name for ewma in ewmas)).alias("features")
    eligible_df = filter_keys_by_min_days(
        labelled_df.select(*ATHLETE_KEY, target, feature_array), ATHLETE_KEY, _MIN_DAYS
    )
    return eligible_df.groupBy(*ATHLETE_KEY).applyInArrow(
        _find_best_halflife_pair, _RESULT_SCHEMA
    )


def _least_squares_slope(y: np.ndarray, x: np.ndarray, raw_x: np.ndarray) -> np.ndarray:
    """Return least-squares slopes along the last axis.

    The slope is 0 where `x` is only rounding error relative to `raw_x`.
    """
    sum_of_squares = np.vecdot(x, x)
    is_informative = sum_of_squares > _RELATIVE_TOLERANCE * np.vecdot(raw_x, raw_x)
    return (np.vecdot(x, y) / np.where(is_informative, sum_of_squares, np.inf))[
        ..., None
    ]


def _find_best_halflife_pair(days: pa.Table) -> pa.Table:
    """Fit every half-life pair for one athlete and return the fit with the lowest RMSE.

    Vectorized over arrays of shape (n_fitness_halflives, n_fatigue_halflives, n_days).
    """
    target = days[RACE_EFFICIENCY].to_numpy()
    load_ewmas = to_feature_matrix(
        days, len(FITNESS_HALFLIVES) + len(FATIGUE_HALFLIVES)
    ).T
    fitness = load_ewmas[: len(FITNESS_HALFLIVES), None]
    fatigue = load_ewmas[len(FITNESS_HALFLIVES) :]
    y, centred_fitness, centred_fatigue = (
        v - v.mean(axis=-1, keepdims=True) for v in (target, fitness, fatigue)
    )

    # Estimate the fatigue gain from the residual of fatigue regressed on fitness.
    fatigue_gain = _least_squares_slope(
        y,
        centred_fatigue
        - _least_squares_slope(centred_fatigue, centred_fitness, fitness)
        * centred_fitness,
        fatigue,
    )
    fitness_gain = _least_squares_slope(
        y - fatigue_gain * centred_fatigue, centred_fitness, fitness
    )
    residuals = target - fitness_gain * fitness - fatigue_gain * fatigue
    rmse = residuals.std(axis=-1)

    best_idx = np.unravel_index(rmse.argmin(), rmse.shape)
    default_idx = FITNESS_HALFLIVES.index(FITNESS_HALFLIFE), FATIGUE_HALFLIVES.index(
        FATIGUE_HALFLIFE
    )
    fit = {
        "athlete_id": days["athlete_id"][0].as_py(),
        "n_days": days.num_rows,
        "fitness_halflife": float(FITNESS_HALFLIVES[best_idx[0]]),
        "fatigue_halflife": float(FATIGUE_HALFLIVES[best_idx[1]]),
        "intercept": residuals[best_idx].mean(),
        "fitness_gain": fitness_gain[best_idx].item(),
        "fatigue_gain": fatigue_gain[best_idx].item(),
        "rmse": rmse[best_idx],
        "default_rmse": rmse[default_idx],
    }
    return pa.Table.from_pylist([fit])
