"""Safe arithmetic that is defined for all inputs and behaves the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.functions.columns import Operand, column

MIN_DIVISOR = 1e-6


def nan_to_null(value: Operand) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it would pass `> 0` filters."""
    return F.nanvl(column(value), F.lit(None))


def as_double(value: Operand) -> Column:
    """Cast to double, returning null for NaN and non-numeric values."""
    return nan_to_null(column(value).try_cast("double"))


def zero_if_missing(value: Operand) -> Column:
    """Apply `as_double` and replace null with 0."""
    return F.coalesce(as_double(value), F.lit(0.0))


def finite_or_null(value: Operand) -> Column:
    """Replace infinite and NaN values with null."""
    value = column(value)
    return F.when((value > -math.inf) & (value < math.inf), value)


def ratio_or_zero(numerator: Operand, divisor: Operand) -> Column:
    """Divide, returning 0 if the result is null or not finite."""
    return F.coalesce(
        finite_or_null(F.try_divide(column(numerator), column(divisor))), F.lit(0.0)
    )


def floored_ratio(numerator: Operand, divisor: Operand) -> Column:
    """Divide with the divisor clamped to at least `MIN_DIVISOR`. Nulls propagate."""
    divisor = column(divisor)
    return column(numerator) / F.when(divisor < MIN_DIVISOR, MIN_DIVISOR).otherwise(
        divisor
    )


def ratio_if_positive(numerator: Operand, divisor: Operand) -> Column:
    """Divide if the divisor is positive, otherwise return null."""
    return F.when(column(divisor) > 0, column(numerator) / column(divisor))


def round_half_even(value: Operand, decimals: int) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy. Spark's `round` and `bround` use the number's decimal representation and
    give different results for values such as 2.675.
    """
    scale = 10.0**decimals
    return F.rint(column(value) * scale) / scale


def clamp_non_null(value: Operand, lower: Operand, upper: Operand) -> Column:
    """Clamp a value like `clamp`, assuming that no operand is null."""
    return F.least(F.greatest(column(value), column(lower)), column(upper))


def clamp(value: Operand, lower: Operand, upper: Operand) -> Column:
    """Clamp a value to [lower, upper], returning `upper` if `lower > upper`. Nulls propagate."""
    all_non_null = (
        column(value).isNotNull()
        & column(lower).isNotNull()
        & column(upper).isNotNull()
    )
    return F.when(all_non_null, clamp_non_null(value, lower, upper))


def total(value: Operand) -> Column:
    """Return the aggregate sum, with 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column(value)), F.lit(0))
