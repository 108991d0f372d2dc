"""Deterministic surrogate keys. They depend only on their inputs, so are stable across runs and jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Never change the separator or the null placeholder: persisted ids depend on both.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the columns, cast to strings and joined by the separator."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART)) for name in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def foreign_key(*columns: str) -> Column:
    """Return the surrogate key of the referenced dimension row; null if any column is null."""
    all_not_null = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    return F.when(all_not_null, surrogate_key(*columns))
