"""Exact integer arithmetic for cases where floating-point rounding could change the result."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function

# Two different quotients of 64-bit integers differ within their first 3 * 13 decimal places.
_DIGIT_GROUPS = 3
_DIGIT_GROUP_BASE = 10**13


def to_wide_decimal(value: Column) -> Column:
    """Cast to a 38-digit decimal, wide enough for the product of two 64-bit integers."""
    return value.cast("decimal(38,0)")


def truncating_div(numerator: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", numerator, divisor)


def ceil_div(numerator: Column, divisor: Column) -> Column:
    """Divide a non-negative numerator by a positive divisor, rounding up."""
    return truncating_div(numerator + divisor - 1, divisor)


def fraction_sort_key(numerator: Column, divisor: Column) -> Column:
    """Build an exact sort key for a non-negative fraction using long division."""
    digit_groups = [truncating_div(numerator, divisor)]
    remainder = to_wide_decimal(numerator)
    for _ in range(_DIGIT_GROUPS):
        remainder = to_wide_decimal(remainder % divisor) * _DIGIT_GROUP_BASE
        digit_groups.append(truncating_div(remainder, divisor))
    return array(*digit_groups)
