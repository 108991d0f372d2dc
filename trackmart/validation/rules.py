"""Field validation rules for raw tracks. Each row is validated as of its `drop_date`."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmart.functions.binding import let
from trackmart.functions.dates import parse_date
from trackmart.functions.numbers import parse_number
from trackmart.functions.text import FIELD_PADDING, strip_padding
from trackmart.schemas import TRACK_TYPES
from trackmart.validation.checks import (
    Check,
    Field,
    check_allowed_values,
    check_date_bounds,
    check_date_format,
    check_fits,
    check_int_domain,
    check_lower_bound,
    check_numeric,
    check_range,
    check_required,
)


@dataclass(frozen=True)
class FieldRule:
    """The parser and checks for one text field. Only the first failing check is reported."""

    field: str
    checks: tuple[Check, ...]
    parse: Callable[[Column], Column] | None = None
    plainly_valid: str | None = None
    """Fast-path regex: text containing a match is known to be valid and is not parsed."""

    @cached_property
    def message(self) -> Column:
        """The field's error message, or null if it is valid."""

        def get_first_error(text: Column, value: Column) -> Column:
            field = Field(self.field, text, value, F.col("drop_date"))
            return F.coalesce(*(check(field) for check in self.checks))

        def validate(text: Column) -> Column:
            value = self.parse(text) if self.parse else text
            return let(value, lambda parsed: get_first_error(text, parsed))

        message = let(strip_padding(self.field), validate)
        if self.plainly_valid is None:
            return message
        return F.when(F.col(self.field).rlike(self.plainly_valid), None).otherwise(
            message
        )


def name_rule(field: str) -> FieldRule:
    """Build a rule for a field that must not be blank."""
    return FieldRule(field, (check_required,), plainly_valid=f"[^{FIELD_PADDING}]")


def number_rule(field: str, bounds_check: Check, usual: str) -> FieldRule:
    """Build a rule for a number that must be within bounds and fit its staging type.

    `usual` is the fast-path regex and must match only valid values.
    """
    checks = (check_numeric, bounds_check, check_fits(TRACK_TYPES[field]))
    return FieldRule(field, checks, parse_number, plainly_valid=rf"^(?:{usual})\z")


EARLIEST_RELEASE_YEAR = 1900

# Accepted values of the `explicit` flag.
FLAG_TOKENS = ("0", "1", "true", "false", "True", "False")

# Track rules with their bounds and message text, in the order that errors are reported.
NAME_RULES = (name_rule("track_id"), name_rule("track_name"), name_rule("artist_name"))
DATE_RULE = FieldRule(
    "release_date",
    (check_date_format, check_date_bounds(EARLIEST_RELEASE_YEAR)),
    parse_date,
)
NUMBER_RULES = (
    number_rule(
        "duration_ms", check_lower_bound(0, strict=True), usual=r"[1-9]\d{0,17}+"
    ),
    number_rule("popularity", check_range(0, 100, "0-100"), usual=r"\d\d?"),
    number_rule("danceability", check_range(0, 1, "0-1"), usual=r"0\.\d++"),
    number_rule("energy", check_range(0, 1, "0-1"), usual=r"0\.\d++"),
    number_rule("instrumentalness", check_range(0, 1, "0-1"), usual=r"0\.\d++"),
    number_rule(
        "loudness", check_range(-60, 0, "-60 to 0 dBFS"), usual=r"-[1-5]?\d\.\d++"
    ),
    number_rule("tempo", check_lower_bound(0, strict=True), usual=r"[1-9]\d\d?\.\d++"),
    number_rule("key", check_int_domain(range(12), "0-11"), usual=r"\d|1[01]"),
    number_rule("mode", check_int_domain((0, 1), "0 or 1"), usual="[01]"),
    number_rule("stream_count", check_lower_bound(0, strict=False), usual=r"\d{1,18}+"),
)
FLAG_RULE = FieldRule(
    "explicit",
    (check_allowed_values(FLAG_TOKENS, "0 or 1"),),
    plainly_valid=rf"^(?:{'|'.join(FLAG_TOKENS)})\z",
)
TRACK_RULES = (*NAME_RULES, DATE_RULE, *NUMBER_RULES, FLAG_RULE)


def rules_for(*fields: str) -> list[FieldRule]:
    """Return the track rules for the given fields."""
    rules_by_field = {rule.field: rule for rule in TRACK_RULES}
    return [rules_by_field[field] for field in fields]
