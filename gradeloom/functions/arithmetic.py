"""Integer arithmetic and statistical moments that stay exact on very large tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, try_divide, var_samp, when

_SPLIT_BASE = 2**31


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, using SQL three-valued logic."""
    return reduce(operator.and_, conditions, lit(True))


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return truncating_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def to_wide_decimal(value: Column) -> Column:
    """Cast to ``decimal(38,0)`` to avoid overflow in products of counts and sums."""
    return value.cast("decimal(38,0)")


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether an integer ratio is at least a decimal threshold, without floating-point arithmetic."""
    fraction = Fraction(str(threshold))
    return (
        to_wide_decimal(numerator) * fraction.denominator
        >= to_wide_decimal(denominator) * fraction.numerator
    )


def sum_of_products(x: Column, y: Column) -> Column:
    """Return an aggregate for the exact sum of ``x * y`` over 32-bit integers.

    The high and low halves of each product are summed separately. This keeps per-row arithmetic in
    64-bit integers, which a few extreme values would otherwise overflow.
    """
    product = x.cast("long") * y.cast("long")
    return to_wide_decimal(
        F.sum(truncating_div(product, _SPLIT_BASE))
    ) * _SPLIT_BASE + to_wide_decimal(F.sum(product % _SPLIT_BASE))


def sum_squared_deviations(n: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sum of squared deviations from the mean using exact sums; exactly 0 if all values are equal."""
    return try_divide(
        (
            to_wide_decimal(n) * sum_squares
            - to_wide_decimal(total) * to_wide_decimal(total)
        ).cast("double"),
        n,
    )


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks for more than one distinct value."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Return an aggregate for the sample variance, which is null for fewer than two values.

    Returns exactly 0 when all values are equal, where merging partial aggregates could leave rounding error.
    """
    return when(has_multiple_values(value), var_samp(value)).when(count(value) > 1, 0.0)


def squared_distance(
    point: Iterable[Column], other: Iterable[Column | float]
) -> Column:
    """Return the squared Euclidean distance between two points."""
    return sum_columns((a - b) * (a - b) for a, b in zip(point, other, strict=True))
