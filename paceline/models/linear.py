"""Ordinary least squares using covariances computed in a single pass.

These fits return nulls when the solution is not unique, whereas MLlib's solver silently picks one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, when

from paceline.functions.numbers import finite
from paceline.functions.statistics import varies
from paceline.runtime.sizing import create_small_df
from paceline.schemas import DAY_KEY

# A correlation matrix eigenvalue or a row's (1 - leverage) below this is treated as zero.
_SINGULARITY_TOLERANCE = 1e-10


class _LinearFit(NamedTuple):
    row_count: int
    means: np.ndarray
    target_mean: float
    slopes: np.ndarray
    inverse_covariance: np.ndarray


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double and keep the rows where all of them are finite."""
    finite_columns = {name: finite(col(name).cast("double")) for name in columns}
    return df.withColumns(finite_columns).dropna(subset=list(columns))


def _fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[int, _LinearFit | None]:
    """Return the row count and the OLS fit, which is None if there is no unique solution."""
    columns = [*features, target]
    moments = df.agg(
        count("*").alias("rows"),
        array(*(varies(col(name)) for name in features)).alias("varies"),
        array(*map(avg, columns)).alias("means"),
        array(*(covar_pop(a, b) for a in features for b in columns)).alias(
            "covariances"
        ),
    ).first()
    if moments.rows <= len(features) or not all(moments.varies):
        return moments.rows, None

    covariances = np.reshape(moments.covariances, (len(features), len(columns)))
    stddevs = np.sqrt(covariances.diagonal())
    scale = np.outer(stddevs, stddevs)
    correlations = covariances[:, :-1] / scale
    if np.linalg.eigvalsh(correlations).min(initial=1) < _SINGULARITY_TOLERANCE:
        return moments.rows, None
    inverse_covariance = np.linalg.inv(correlations) / scale
    means = np.array(moments.means)
    slopes = inverse_covariance @ covariances[:, -1]
    return moments.rows, _LinearFit(
        moments.rows, means[:-1], float(means[-1]), slopes, inverse_covariance
    )


def fit_linear_coefficients(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS on the complete rows and return the `intercept` and unstandardized coefficients."""
    row_count, fit = _fit_least_squares(
        filter_complete_rows(df, [*features, target]), features, target
    )
    terms = ["intercept", *features]
    if fit is None:
        coefficients = [None] * len(terms)
    else:
        coefficients = [fit.target_mean - fit.slopes @ fit.means, *fit.slopes]
    return create_small_df(
        df.sparkSession,
        [
            (term, value, row_count)
            for term, value in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, n_rows bigint",
    )


def _dot(values: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    return sum(value * weight for value, weight in zip(values, weights, strict=True))


def predict_leave_one_out_linear(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return the leave-one-out OLS prediction for each complete row.

    Only one fit is needed: a row's leave-one-out residual is its residual / (1 - leverage).
    """
    complete_df = filter_complete_rows(df, [*features, target])
    _, fit = _fit_least_squares(complete_df, features, target)
    actual = col(target)
    predicted = lit(None).cast("double")
    if fit is not None:
        centred = [
            col(name) - float(fit.means[index]) for index, name in enumerate(features)
        ]
        squared_mahalanobis = _dot(
            centred, [_dot(centred, row) for row in fit.inverse_covariance.tolist()]
        )
        one_minus_leverage = 1 - (1 + squared_mahalanobis) / fit.row_count
        residual = actual - fit.target_mean - _dot(centred, fit.slopes.tolist())
        predicted = when(
            one_minus_leverage > _SINGULARITY_TOLERANCE,
            actual - residual / one_minus_leverage,
        )
    return complete_df.select(
        *DAY_KEY, actual.alias("actual"), predicted.alias("predicted")
    )
