"""Quality gate: six table-level checks that staging must pass before anything is published."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.operators.aggregates import sum_or_zero


@dataclass(frozen=True)
class RangeCheck:
    """A check that counts the rows matching a SQL predicate. Nulls are not violations."""

    name: str
    violation: str
    complaint: str


# Public check names and error messages, in the order of precedence for failing a load.
NULL_KEYS_CHECK = "null_track_ids"
NULL_KEYS_MESSAGE = "Found NULL track_id values"
DUPLICATE_KEYS_CHECK = "duplicate_track_ids"
DUPLICATE_KEYS_MESSAGE = "Found duplicate track_ids"
RANGE_CHECKS = (
    RangeCheck(
        "invalid_duration", "duration_ms <= 0", "Found rows with duration_ms <= 0"
    ),
    RangeCheck(
        "invalid_popularity",
        "popularity NOT BETWEEN 0 AND 100",
        "Found rows with popularity outside 0–100",
    ),
    RangeCheck(
        "invalid_danceability",
        "danceability NOT BETWEEN 0 AND 1",
        "Found rows with danceability outside 0–1",
    ),
)
ROW_COUNT_CHECK = "row_count_match"
ROW_COUNT_MESSAGE = "Row count mismatch (expected {expected})"
FAILURE_MESSAGE = "DQ FAILED [%s]: %s — got %s"


class QualityGateError(ValueError):
    """Raised when staging fails a quality check, which blocks all downstream builds."""

    def __init__(self, check_name: str, message: str):
        super().__init__(message)
        self.check_name = check_name


def count_null_keys() -> Column:
    """Return an aggregate expression that counts rows with a null `track_id`."""
    return F.count_if(F.isnull("track_id")).alias(NULL_KEYS_CHECK)


def count_range_violations(among: Column | None = None) -> list[Column]:
    """Return a violation count aggregate for each range check, optionally filtered by `among`."""
    row_filter = F.lit(True) if among is None else among
    return [
        F.count_if(row_filter & F.expr(check.violation)).alias(check.name)
        for check in RANGE_CHECKS
    ]


def check_row_count(staging_df: DataFrame, expected_rows: int) -> DataFrame:
    """Run only the row count check, which needs no shuffle.

    Returns one row with `actual`, `expected` and `passed`.
    """
    actual = F.count("*")
    expected = F.lit(expected_rows).cast("long")
    return staging_df.agg(
        actual.alias("actual"),
        expected.alias("expected"),
        (actual == expected).alias("passed"),
    )


def compute_gate_metrics(
    staging_df: DataFrame, unique_key: tuple[str, ...] = ("track_id",)
) -> DataFrame:
    """Return one row with a metric column per check, computed in a single scan of staging.

    The duplicate check counts duplicated keys rather than extra rows, and treats null as one key.
    """
    key_metrics = staging_df.groupBy(*unique_key).agg(
        F.count("*").alias("copies"), count_null_keys(), *count_range_violations()
    )
    return key_metrics.agg(
        sum_or_zero(NULL_KEYS_CHECK).alias(NULL_KEYS_CHECK),
        F.count_if(F.col("copies") > 1).alias(DUPLICATE_KEYS_CHECK),
        *(sum_or_zero(check.name).alias(check.name) for check in RANGE_CHECKS),
        sum_or_zero("copies").alias(ROW_COUNT_CHECK),
    )


def build_gate_report(
    staging_df: DataFrame,
    expected_rows: int,
    unique_key: tuple[str, ...] = ("track_id",),
) -> DataFrame:
    """Return one row per check, in order. Only the first failing check has a `message`."""
    checks = [
        (NULL_KEYS_CHECK, 0, NULL_KEYS_MESSAGE),
        (DUPLICATE_KEYS_CHECK, 0, DUPLICATE_KEYS_MESSAGE),
        *((check.name, 0, check.complaint) for check in RANGE_CHECKS),
        (
            ROW_COUNT_CHECK,
            expected_rows,
            ROW_COUNT_MESSAGE.format(expected=expected_rows),
        ),
    ]
    results = [
        F.struct(
            F.lit(order).alias("check_order"),
            F.lit(name).alias("check_name"),
            F.col(name).alias("actual"),
            F.lit(expected).cast("long").alias("expected"),
            F.lit(error_message).alias("complaint"),
        )
        for order, (name, expected, error_message) in enumerate(checks, start=1)
    ]
    first_failure = F.coalesce(
        *(
            F.when(F.col(name) != expected_value, name)
            for name, expected_value, _ in checks
        )
    )
    message = F.format_string(FAILURE_MESSAGE, "check_name", "complaint", "actual")
    return (
        compute_gate_metrics(staging_df, unique_key)
        .select(F.inline(F.array(*results)), first_failure.alias("first_failure"))
        .withColumns(
            {
                "passed": F.col("actual") == F.col("expected"),
                "message": F.when(
                    F.col("check_name") == F.col("first_failure"), message
                ),
            }
        )
        .drop("complaint", "first_failure")
    )


def enforce_gate(
    staging_df: DataFrame,
    expected_rows: int,
    unique_key: tuple[str, ...] = ("track_id",),
) -> dict[str, int]:
    """Raise `QualityGateError` for the first failing check, or return each check's metric."""
    report = build_gate_report(staging_df, expected_rows, unique_key).collect()
    for check in report:
        if check.message:
            raise QualityGateError(check.check_name, check.message)
    return {check.check_name: check.actual for check in report}
