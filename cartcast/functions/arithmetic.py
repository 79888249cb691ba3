"""Arithmetic column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as an integer percentage, rounded half up: 23/40 gives 58."""
    return integer_divide(200 * numerator + denominator, 2 * denominator)


def harmonic_mean(first: Column, second: Column) -> Column:
    """Return the harmonic mean, or null if either value is null or both are 0."""
    return try_divide(2 * first * second, first + second)


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
