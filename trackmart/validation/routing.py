"""Split raw rows into valid and rejected sets, and cast valid rows to the staging schema."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType

from trackmart.clock import run_time_column, utc_date
from trackmart.functions.dates import normalize_date_string
from trackmart.functions.numbers import cast_padded_number
from trackmart.functions.text import empty_as_null, strip_padding
from trackmart.schemas import TRACK_COLUMNS, TRACK_TYPES
from trackmart.validation.rules import TRACK_RULES, FieldRule

REASON_SEPARATOR = "; "
MALFORMED_REASON = "malformed row"


def collect_errors(
    raw_df: DataFrame, rules: Sequence[FieldRule] = TRACK_RULES
) -> DataFrame:
    """Add `error_reason`: all of a row's error messages in rule order, or null if the row is valid.

    Parseable release dates are normalized to YYYY-MM-DD, even in rejected rows. A row with a
    `record_text` could not be split into fields, so its only reason is `MALFORMED_REASON`.
    """
    reason = (
        record_error_reason(rules)
        if "record_text" in raw_df.columns
        else _error_reason(rules)
    )
    # Wrap the reason in a generator (explode) so it is evaluated once. As a plain column, it
    # would be re-evaluated in every filter on it that the optimizer pushes down.
    checked_df = raw_df.withColumn("error_reason", reason).withColumn(
        "error_reason", F.explode(F.array(empty_as_null("error_reason")))
    )
    return checked_df.withColumn("release_date", _iso_release_date())


def record_error_reason(rules: Sequence[FieldRule] = TRACK_RULES) -> Column:
    """Build the `error_reason` to store with a CSV record's raw fields; empty if it is valid."""
    return F.when(F.isnotnull("record_text"), MALFORMED_REASON).otherwise(
        _error_reason(rules)
    )


def to_checked_rows(records: DataFrame) -> DataFrame:
    """Convert records stored with `record_error_reason` to the `collect_errors` output format."""
    return records.withColumns(
        {
            "error_reason": empty_as_null("error_reason"),
            "release_date": _iso_release_date(),
        }
    )


def _error_reason(rules: Sequence[FieldRule]) -> Column:
    return F.concat_ws(REASON_SEPARATOR, *(rule.message for rule in rules))


@cache
def _iso_release_date() -> Column:
    return normalize_date_string(F.col("release_date"))


def split_valid_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the rejected rows with their error reason and run timestamp."""
    valid_df = checked_df.filter("error_reason IS NULL").drop("error_reason")
    rejected_df = checked_df.filter("error_reason IS NOT NULL")
    return valid_df, rejected_df.withColumn(
        "ingestion_timestamp", run_time_column("drop_date")
    )


def outcome_counts() -> list[Column]:
    """Return the `total_rows`, `valid_rows` and `rejected_rows` aggregates for checked rows."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("error_reason")).alias("valid_rows"),
        F.count("error_reason").alias("rejected_rows"),
    ]


@cache
def _typed_columns() -> dict[str, Column]:
    casts = {}
    for name, dtype in TRACK_TYPES.items():
        if dtype == StringType():
            casts[name] = empty_as_null(name)
        elif dtype == DateType():
            casts[name] = F.col(name).try_cast(dtype)
        elif dtype == BooleanType():
            casts[name] = F.coalesce(
                F.col(name).try_cast(dtype), strip_padding(name).try_cast(dtype)
            )
        else:
            casts[name] = cast_padded_number(F.col(name), dtype)
    return casts


def to_staging(valid_df: DataFrame) -> DataFrame:
    """Cast valid rows to the staging types and add the run timestamp as `_loaded_at`."""
    return valid_df.withColumns(
        {**_typed_columns(), "_loaded_at": run_time_column("drop_date")}
    )


def loadable_tracks(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass validation, cast to staging types and keeping `drop_date`."""
    valid_df, _ = split_valid_rejected(collect_errors(raw_df))
    return to_staging(valid_df)


def to_resubmitted_rows(corrected_df: DataFrame) -> DataFrame:
    """Convert corrected dead-letter rows back to raw rows with their original `drop_date`."""
    return corrected_df.select(
        *TRACK_COLUMNS, utc_date("ingestion_timestamp").alias("drop_date")
    )
