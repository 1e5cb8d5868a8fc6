"""Exact integer and money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this does not cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)
