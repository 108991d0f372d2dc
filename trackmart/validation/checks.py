"""Validation checks for field rules. Each returns an error message, or null for a valid value."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from trackmart.functions.numbers import cast_number, format_double


@dataclass(frozen=True)
class Field:
    """A single field of a raw row, passed as input to a check."""

    name: str
    text: Column
    """The trimmed field text; empty if the field is missing."""
    value: Column
    """The parsed value; null if the text cannot be parsed."""
    as_of: Column
    """The date of the run that validates the row."""

    def fails(
        self, condition: Column, message: str, display_value: Column | None = None
    ) -> Column:
        """Return `<name> <message>[: <display_value>]` where the condition is true, else null."""
        if display_value is None:
            return F.when(condition, f"{self.name} {message}")
        return F.when(
            condition, F.concat(F.lit(f"{self.name} {message}: "), display_value)
        )

    def number_fails(self, condition: Column, message: str) -> Column:
        """Call `fails` with the parsed number as the display value."""
        return self.fails(condition, message, format_double(self.value))


Check = Callable[[Field], Column]


def check_required(field: Field) -> Column:
    """Check that the field is not null, empty or whitespace-only."""
    return field.fails(field.text == "", "is null or empty")


def check_date_format(field: Field) -> Column:
    """Check that the field is a date in one of the accepted formats."""
    return field.fails(field.value.isNull(), "unrecognized format", field.text)


def check_numeric(field: Field) -> Column:
    """Check that the field is a finite number."""
    return field.fails(field.value.isNull(), "is not numeric")


def check_date_bounds(min_year: int) -> Check:
    """Build a check that the date is between the start of `min_year` and the run date."""
    return lambda field: F.coalesce(
        field.fails(field.value > field.as_of, "is in the future", field.text),
        field.fails(F.year(field.value) < min_year, "unrealistic", field.text),
    )


def check_lower_bound(min_value: int, *, strict: bool) -> Check:
    """Build a check that the number is at least `min_value`, or greater than it if `strict`."""
    if strict:
        return lambda field: field.number_fails(
            field.value <= min_value, f"must be > {min_value}"
        )
    return lambda field: field.number_fails(
        field.value < min_value, f"must be >= {min_value}"
    )


def check_range(min_value: int, max_value: int, description: str) -> Check:
    """Build a check that the number is between `min_value` and `max_value`, inclusive."""
    message = f"out of range ({description})"
    return lambda field: field.number_fails(
        ~field.value.between(min_value, max_value), message
    )


def check_int_domain(allowed: Sequence[int], description: str) -> Check:
    """Build a check that the number, truncated toward zero, is in `allowed`."""

    def check(field: Field) -> Column:
        is_allowed = F.coalesce(
            field.value.try_cast("int").isin(list(allowed)), F.lit(False)
        )
        return field.number_fails(~is_allowed, f"must be {description}")

    return check


def check_allowed_values(allowed: Sequence[str], description: str) -> Check:
    """Build a check that the text exactly matches a value in `allowed` (case-sensitive)."""
    message = f"must be {description}"
    return lambda field: field.fails(
        ~field.text.isin(list(allowed)), message, field.text
    )


def check_fits(dtype: DataType) -> Check:
    """Build a check that the number fits in `dtype`, so one row cannot fail the whole load."""

    def check(field: Field) -> Column:
        overflows = field.value.isNotNull() & cast_number(field.text, dtype).isNull()
        return field.fails(overflows, f"does not fit {dtype.simpleString()}")

    return check
