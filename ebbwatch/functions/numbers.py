"""Numeric helpers for missing values, monetary amounts, rounding and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_number,
    lit,
    replace,
    signum,
    when,
)

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(28,4)"

# Large aggregations represent money as a fixed-point BIGINT in ten-thousandths of a dollar. This is as
# exact as a wide decimal and several times cheaper; see `Settings.wide_money` for its limit.
UNITS_PER_DOLLAR = 10_000


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = _to_column(number)
    return when(F.abs(number) < float("inf"), number)


def to_money(number: Column | str) -> Column:
    """Cast to `MONEY_TYPE`, rounding half up to four decimals. Returns null on overflow or non-finite input."""
    return _to_column(number).try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum double amounts as decimals, so the result is exact and independent of row order. Returns 0 for no rows."""
    return coalesce(
        F.sum(_to_column(amount).cast(MONEY_TOTAL_TYPE)).cast("double"), lit(0.0)
    )


def denoised(number: Column | str) -> Column:
    """Round to nine decimals so that floating-point error cannot affect comparisons.

    Uses plain arithmetic because `round` converts every double through a decimal string.
    """
    number = _to_column(number)
    magnitude = F.abs(number)
    rounded = signum(number) * floor(magnitude * 1e9 + 0.5) / 1e9 + 0.0
    # At 2**22 and above, adjacent doubles are already about 1e-9 apart, so skip rounding.
    return when(magnitude < 2.0**22, rounded).otherwise(number)


def least_reaching(bound: float) -> float:
    """Binary search for the smallest float whose `denoised` value is at least the finite `bound`.

    Comparing raw values against this threshold is equivalent to applying `denoised` to each one first.
    """

    def meets_bound(number: float) -> bool:
        magnitude = abs(number)
        return (
            math.copysign(math.floor(magnitude * 1e9 + 0.5), number) / 1e9
            if magnitude < 2.0**22
            else number
        ) >= bound

    low, high = bound - 1e-8, bound + 1e-8
    while low < (mid := (low + high) / 2) < high:
        low, high = (low, mid) if meets_bound(mid) else (mid, high)
    return high


def format_decimal(number: Column, decimals: int = 0) -> Column:
    """Format a number with fixed decimals and no thousands separators, rounding half to even."""
    half_step = float(f"5e-{decimals + 1}")
    if decimals >= 3 and round(half_step, decimals):
        # Java formats a value like 0.0005 as zero even though the double is slightly above the midpoint.
        number = when(F.abs(number) == half_step, number * 2).otherwise(number)
    return replace(format_number(number, decimals), lit(","))


def format_dollars(number: Column | str) -> Column:
    """Format a number as whole dollars with thousands separators, e.g. $50,000."""
    return concat(lit("$"), format_number(number, 0))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
