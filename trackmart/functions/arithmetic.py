"""Exact ratio arithmetic. Published figures are rounded once, half away from zero (HALF_UP).

Spark's `avg` and decimal division round to an intermediate scale first, so double rounding can
incorrectly round up a value just below the midpoint. These functions use integer division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PERCENT = DecimalType(27, 2)


def widen_to_decimal(column: Column | str) -> Column:
    """Cast a bigint to decimal, for sums and differences that could overflow 64 bits."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def exact_sum(value: Column) -> Column:
    """Sum an integer or decimal column, preserving its scale and avoiding overflow."""
    # Adding a decimal zero promotes the column to a decimal with one extra digit of precision.
    return F.sum(value + F.lit(Decimal(0)))


def exact_mean(column: str, dtype: DecimalType) -> Column:
    """Average an integer or decimal column as `dtype`; null on overflow."""
    return rounded_quotient(exact_sum(F.col(column)), F.count(column), dtype)


def rounded_quotient(
    numerator: Column, denominator: Column, dtype: DecimalType
) -> Column:
    """Divide a decimal by an integer and round to `dtype`; null on division by zero or overflow."""
    if dtype.precision + dtype.scale > 38:
        raise ValueError(
            f"Spark's 38 digits are too few to compute {dtype.simpleString()} exactly"
        )
    scale_factor = F.lit(Decimal(10**dtype.scale))
    dividend = numerator * scale_factor
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(30,0)")
    # Doubling the remainder reaches the next multiple exactly when it is at least half the divisor.
    adjusted = dividend + dividend % divisor
    unscaled_type = DecimalType(dtype.precision, 0)
    decimal_quotient = ((adjusted - adjusted % divisor) / divisor).try_cast(
        unscaled_type
    )
    # Decimal division is slow, so it is only a fallback for values that do not fit in 64 bits.
    doubled = F.when(
        F.abs(dividend) < 2**61, (dividend * F.lit(Decimal(2))).cast("long")
    )
    half_units = integer_divide(
        doubled, F.nullif(denominator.try_cast("long"), F.lit(0))
    )
    unscaled = F.coalesce(
        _round_half_units(half_units).try_cast(unscaled_type), decimal_quotient
    )
    return (unscaled / scale_factor).cast(dtype)


def _round_half_units(half_units: Column) -> Column:
    """Convert half units to whole units, rounding half away from zero."""
    return half_units - integer_divide(half_units, 2)


def percentage(part: Column, total: Column, dtype: DecimalType = PERCENT) -> Column:
    """Return 100 * part / total for two integers; null when `total` is null or 0."""
    return rounded_quotient(widen_to_decimal(part) * 100, total, dtype)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change to two decimal places; null when `previous` is null or 0."""
    return percentage(widen_to_decimal(current) - previous, previous)


def fraction(part: Column, total: Column) -> Column:
    """Return part / total as a double; null when `total` is null or 0."""
    return F.try_divide(part.cast("double"), total.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def duration_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes, rounded to two decimal places (300 ms is 0.005 minutes)."""
    hundredths = _round_half_units(integer_divide(milliseconds, 300))
    return (widen_to_decimal(hundredths) * F.lit(Decimal("0.01"))).cast(
        DecimalType(22, 2)
    )
