"""Numeric helpers for non-finite values, percentages and three one-decimal rounding modes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    lit,
    rint,
    signum,
    try_divide,
    try_multiply,
    when,
)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def round_float_noise(value: Column | str) -> Column:
    """Round to six decimals to mask floating-point differences caused by summation order."""
    return F.round(value, 6)


def round_half_even(value: Column | str) -> Column:
    """Round to one decimal with decimal ties to even: 10.25 gives 10.2 and 10.35 gives 10.4."""
    return bround(round_float_noise(value), 1)


def round_half_away(value: Column | str) -> Column:
    """Round to one decimal with decimal ties away from zero, matching SQL warehouses."""
    value = col(value) if isinstance(value, str) else value
    millionths = rint(value * 1e6)
    tenths = rint((millionths + signum(millionths) / 2) / 1e5)
    # Spark's `round` converts via strings and is slow, so use it only where doubles are unreliable.
    is_safe = (F.abs(value) < 1e6) & (F.abs(value * 1e6 - millionths) < 0.499)
    return when(is_safe, tenths.cast("long") / 10).otherwise(
        F.round(round_float_noise(value), 1)
    )


def round_binary(value: Column) -> Column:
    """Round the exact binary value to one decimal: 0.35 is stored as 0.3499... and gives 0.3.

    Multiplying by ten can turn a near-tie into an exact tie. Since 8x and 2x are exact in binary,
    the product's rounding error can be recovered, and its sign breaks the false tie.
    """
    tenths = value * 10
    error = value * 2 - (tenths - value * 8)
    tie_breaker = when(
        F.abs(tenths - rint(tenths)) == 0.5, signum(error) / 4
    ).otherwise(0.0)
    return rint(tenths + tie_breaker) / 10


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(try_multiply(part, lit(100.0)), total)
