"""Parse supplier date formats and derive calendar periods."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackmart.functions.binding import let
from trackmart.functions.text import strip_padding

# Accepted release date formats, in order of precedence: day-first is tried before month-first.
DATE_FORMATS = ("Y-M-D", "D/M/Y", "M/D/Y", "D-M-Y", "Y/M/D")

_PART_PATTERNS = {"Y": r"(?!0000)\d{4}", "M": r"\d\d?", "D": r"\d\d?"}


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse `text` with the first format that fully matches and yields a valid date.

    Spark's datetime patterns accept signed, overlong and zero years, and incur an exception on each
    mismatch, so the format is matched with a regex and Spark only validates the calendar date.
    """
    candidates = []
    for fmt in formats:
        pattern = (
            "^" + "".join(_PART_PATTERNS.get(part, f"[{part}]") for part in fmt) + r"\z"
        )
        candidates.append(
            F.when(text.rlike(pattern), _reorder_year_first(text, fmt).try_cast("date"))
        )
    return F.coalesce(*candidates)


def _reorder_year_first(text: Column, fmt: str) -> Column:
    if fmt == "Y-M-D":
        return text
    separator = fmt[1]
    positions = (fmt.split(separator).index(part) + 1 for part in "YMD")
    parts = (
        F.substring_index(F.substring_index(text, separator, n), separator, -1)
        for n in positions
    )
    return F.concat_ws("-", *parts)


def normalize_date_string(raw: Column) -> Column:
    """Normalize a raw date string to YYYY-MM-DD, leaving unparseable values unchanged."""
    normalized = F.coalesce(let(strip_padding(raw), parse_date).cast("string"), raw)
    return F.when(raw.rlike(r"^\d{4}-\d\d-\d\d\z"), raw).otherwise(normalized)


def date_parts(date_col: Column | str) -> tuple[Column, Column]:
    """Return the first day of a date's month and its calendar year."""
    return F.trunc(date_col, "month"), F.year(date_col)


def month_index(date_col: Column | str) -> Column:
    """Return the months since January of year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")
