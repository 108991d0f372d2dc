"""Report the resolution status of tracks rejected by pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.functions.text import strip_padding
from trackmart.operators.aggregates import union_all
from trackmart.validation.routing import (
    collect_errors,
    to_resubmitted_rows,
    split_valid_rejected,
)


def rejection_backlog(
    dead_letter_df: DataFrame,
    corrected_df: DataFrame,
    latest_drop_df: DataFrame,
    latest_date: date | None,
) -> DataFrame:
    """Return one row per rejected track ID, with a rejection summary and the first matching `status`.

    - `no_id`: all rows with a missing ID, grouped together.
    - `withdrawn`: the ID is no longer in the latest drop.
    - `fixed_at_source`: all rows for the ID in the latest drop are valid.
    - `recovered`: a correction of the latest rejection passes validation.
    - `rejected_again`: only a correction of an earlier rejection passes validation.
    - `open`: the rejection is unresolved.
    """
    recovered_df, _ = split_valid_rejected(
        collect_errors(to_resubmitted_rows(corrected_df))
    )
    non_blank_id = F.when(strip_padding("track_id") != "", F.col("track_id")).alias(
        "track_id"
    )
    # Union all three sources and aggregate once to avoid a skewed join on hot IDs.
    combined_df = union_all(
        dead_letter_df.select(
            non_blank_id, F.col("drop_date").alias("rejected_on"), "error_reason"
        ),
        recovered_df.select("track_id", F.col("drop_date").alias("recovered_on")),
        latest_drop_df.select("track_id", F.lit(True).alias("listed")),
    )
    latest_date_col = F.lit(latest_date).cast("date")
    status = (
        F.when(F.isnull("track_id"), "no_id")
        .when(F.count("listed") == 0, "withdrawn")
        .when(F.max("rejected_on") < latest_date_col, "fixed_at_source")
        .when(F.bool_or(F.col("recovered_on") == latest_date_col), "recovered")
        .when(F.bool_or(F.col("recovered_on") < latest_date_col), "rejected_again")
        .otherwise("open")
    )
    recency_key = F.struct(-F.unix_date("rejected_on"), "error_reason")
    last_rejection = F.min(F.when(F.isnotnull("rejected_on"), recency_key))
    backlog_df = combined_df.groupBy("track_id").agg(
        status.alias("status"),
        F.count("rejected_on").alias("rejected_rows"),
        F.min("rejected_on").alias("first_rejected"),
        F.max("rejected_on").alias("last_rejected"),
        last_rejection["error_reason"].alias("last_reason"),
    )
    return backlog_df.filter("rejected_rows > 0")
