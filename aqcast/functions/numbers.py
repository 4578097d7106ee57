"""Numeric parsing and cleaning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    concat_ws,
    sqrt,
    transform,
    when,
)

from aqcast.functions.arrays import let

_PLAIN_NUMBER_PATTERN = r"\A\d{1,15}(?:\.\d+)?\z"
_ANY_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_NON_NUMERIC_CHAR_PATTERN = r"[^0-9.eE+\- ]"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def finite_max(values: Column) -> Column:
    """Return the largest finite element of an array, or null if there is none."""
    return array_max(F.filter(values, is_finite))


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional sign, point, exponent and surrounding spaces; null if invalid.

    A bare cast would also accept ``1d``, ``0x1p3`` and ``NaN``. Plain numbers, nearly all of the
    input, cannot overflow and so skip the finiteness check.
    """
    number = text.try_cast("double")
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(_ANY_NUMBER_PATTERN), finite(number)
    )


def parse_numbers(texts: Column) -> Column:
    """Apply ``parse_number`` to each element of an array.

    If the array contains only numeric characters and nothing overflows, a cast is equivalent.
    This fast path needs one regex match per array instead of one per element.
    """

    def null_on_overflow(numbers: Column) -> Column:
        return when(
            is_finite(array_min(numbers)) & is_finite(array_max(numbers)), numbers
        )

    def parse(array: Column) -> Column:
        has_only_numeric_chars = ~concat_ws("", array).rlike(_NON_NUMERIC_CHAR_PATTERN)
        fast_path = let(
            when(has_only_numeric_chars, array.try_cast("array<double>")),
            null_on_overflow,
        )
        return coalesce(fast_path, transform(array, parse_number))

    return let(texts, parse)


def snap_to_zero(mean: Column) -> Column:
    """Round a near-zero mean to 0, removing floating-point error caused by summation order."""
    return when(F.abs(mean) <= 1e-12, 0.0).otherwise(mean)


def mean_absolute_error(error: Column) -> Column:
    """Aggregate errors into the mean absolute error (MAE)."""
    return avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE)."""
    return sqrt(avg(error * error))
