"""Strict numeric parsing. Unlike Spark's casts, it rejects `1d`, `0x1p3` and `NaN`."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from trackmart.functions.binding import let
from trackmart.functions.text import strip_padding

_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Small enough to round to zero at the scale of every decimal column.
_UNDERFLOW_THRESHOLD = 1e-20
_SHORT_NUMBER_LENGTH = 7


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal string as a double; null for any other input."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(number) <= sys.float_info.max), number
    )


def format_double(number: Column) -> Column:
    """Format a double as Python prints it: 150.0, -15000000.0, 1e-05, 2.5e+20."""
    fixed_point = F.regexp_replace(
        number.cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    scientific = number.cast("string")
    for pattern, replacement in (
        (r"(\.0)?E", "e"),
        (r"e(?=\d)", "e+"),
        (r"e-(?=\d$)", "e-0"),
    ):
        scientific = F.regexp_replace(scientific, pattern, replacement)
    magnitude = F.abs(number)
    return F.when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point).otherwise(
        scientific
    )


def cast_number(text: Column, dtype: DataType) -> Column:
    """Cast a string accepted by `parse_number` to an integer or decimal; null if it does not fit.

    Integers must have no decimal point or exponent. Decimals are rounded once from the
    original digits, half away from zero.
    """
    if isinstance(dtype, DecimalType):
        # The cast infers precision from the exponent, so it rejects zeros such as 0e50 and 1e-9999.
        text = F.when(
            F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD, "0"
        ).otherwise(text)
    return text.try_cast(dtype)


def cast_padded_number(raw: Column, dtype: DataType) -> Column:
    """Cast a validated but untrimmed field, following the rules of `cast_number`."""
    # A direct cast handles nearly all values. Long decimals skip it, as they may have a huge exponent.
    fast_path = (
        F.when(F.length(raw) <= _SHORT_NUMBER_LENGTH, raw)
        if isinstance(dtype, DecimalType)
        else raw
    )
    return F.coalesce(
        fast_path.try_cast(dtype),
        let(strip_padding(raw), lambda text: cast_number(text, dtype)),
    )
