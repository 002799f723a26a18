"""Arithmetic that gives the same results with ANSI mode on or off."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, try_divide, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100.0, denominator)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns, lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
