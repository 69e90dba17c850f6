"""Helpers for rounding and for handling zero, null and non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def to_number(value: Column) -> Column:
    """Cast the value to a double, returning null if it is not a finite number."""
    return finite(value.try_cast("double"))


def coalesce_nonzero(value: Column, fallback: Column | float) -> Column:
    """Replace null or 0 with `fallback`, since devices write both to mean "not measured"."""
    return when(value != 0, value).otherwise(fallback)


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even using double-precision arithmetic.

    `bround` works on the decimal representation and resolves some ties differently, which is
    enough to move a block across an interval rule's threshold.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def to_sql_double_literal(number: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    number = float(number)
    return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"
