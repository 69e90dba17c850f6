"""Correlation, significance tests and regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    try_reflect,
    var_pop,
    when,
)

# Significance labels and their exclusive p-value thresholds.
_SIGNIFICANCE_LEVELS = {"***": 0.001, "**": 0.01, "*": 0.05}

_RELATIVE_TOLERANCE = 1e-12


def varies(value: Column) -> Column:
    """Check whether a group's non-null values differ, without the rounding error of a variance."""
    return F.min(value) < F.max(value)


def _varies_beyond_tolerance(value: Column, source: Column) -> Column:
    max_magnitude = F.max(greatest(F.abs(value), F.abs(source)))
    return F.max(value) - F.min(value) > _RELATIVE_TOLERANCE * max_magnitude


def pearson(x: Column, y: Column, y_source: Column | None = None) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null if either input is constant.

    Values that differ only by rounding error are treated as constant. If `y` is a difference of
    larger numbers, `y_source` supplies their magnitude for the tolerance. The built-in `corr`
    raises on constant input in ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    y_varies = _varies_beyond_tolerance(y, y if y_source is None else y_source)
    return when(_varies_beyond_tolerance(x, x) & y_varies, r)


def incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Spark's bundled Commons Math."""
    java_class = lit("org.apache.commons.math3.special.Beta")
    return try_reflect(java_class, lit("regularizedBeta"), x, a, b).cast("double")


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation over `n` pairs, using Student's t-test."""
    r2 = r * r
    half_dof = (n - 2) / 2
    half = lit(0.5)
    # 1 - r^2 loses precision for a tiny r, so use the complementary tail for weak correlations.
    is_weak = r2 * n < 1
    return (
        when(r2 >= 1, 0.0)
        .when(is_weak, 1 - incomplete_beta(r2, half, half_dof))
        .when(~is_weak, incomplete_beta(1 - r2, half_dof, half))
    )


def significance_stars(p_value: Column) -> Column:
    """Return one to three stars, or `n.s.` if the p-value is null or not significant."""
    labels = [
        when(p_value < alpha, stars) for stars, alpha in _SIGNIFICANCE_LEVELS.items()
    ]
    return coalesce(*labels, lit("n.s."))


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Compute a group's mean absolute error between actual and predicted values."""
    return avg(F.abs(actual - predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute a group's coefficient of determination, or null if `actual` is constant."""
    error = actual - predicted
    return when(varies(actual), 1 - try_divide(avg(error * error), var_pop(actual)))
