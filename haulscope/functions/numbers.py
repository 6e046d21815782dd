"""Helpers for means and rounding that give the same result regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, try_divide, when

# The low-order bits of a floating-point sum depend on summation order. Rounding to this many
# decimal places first prevents that error from affecting how ties are rounded.
_RELIABLE_PLACES = 10


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return try_divide(numerator, denominator)


def round_half_up(mean: Column) -> Column:
    """Round to two decimal places, with ties away from zero: 0.125 becomes 0.13."""
    return F.round(F.round(mean, _RELIABLE_PLACES), 2)


def round_half_even(mean: Column) -> Column:
    """Round to two decimal places, with ties to even: 0.125 becomes 0.12."""
    return bround(F.round(mean, _RELIABLE_PLACES), 2)
