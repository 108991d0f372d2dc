"""Whitespace handling and name normalization. By default, Spark's `trim` only strips ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters trimmed from field values: whitespace and the four ASCII separator controls.
FIELD_PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing padding; null becomes an empty string."""
    return F.trim(F.coalesce(text, F.lit("")), F.lit(FIELD_PADDING))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def is_padded(text: Column | str) -> Column:
    """Check whether the text has leading or trailing whitespace."""
    return F.length(F.btrim(text, F.lit(WHITE_SPACE))) < F.length(text)


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing each run of whitespace to a single space."""
    return F.lower(F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")))
