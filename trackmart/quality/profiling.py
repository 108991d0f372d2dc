"""Profiling of supplier data: raw column statistics and change feed latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.clock import utc_date
from trackmart.functions.text import empty_as_null, is_padded
from trackmart.operators.aggregates import sum_or_zero
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import RunningMax, with_window_measures
from trackmart.schemas import STREAM_KEY, TRACK_COLUMNS


def profile_columns(raw_tracks: DataFrame) -> DataFrame:
    """Compute missing, padded and distinct counts, max length and mode per drop and raw column."""
    frequencies = (
        raw_tracks.unpivot("drop_date", list(TRACK_COLUMNS), "column_name", "value")
        .groupBy("drop_date", "column_name", empty_as_null("value").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    row_count = F.col("rows")
    has_value = F.isnotnull("value")
    return frequencies.groupBy("drop_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(F.when(~has_value, row_count)).alias("missing_rows"),
        sum_or_zero(F.when(is_padded("value"), row_count)).alias("padded_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min_by("value", F.when(has_value, F.struct(-row_count, "value"))).alias(
            "top_value"
        ),
        F.max(F.when(has_value, row_count).otherwise(0)).alias("top_rows"),
    )


def feed_lateness(
    changes: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count duplicate, late and out-of-order (within their key) change events per UTC day."""
    distinct_changes = changes.groupBy(
        *STREAM_KEY, "change_id", "changed_at", "published_at"
    ).agg(F.count("*").alias("deliveries"))
    with_running_max = with_window_measures(
        distinct_changes,
        STREAM_KEY,
        ["change_id"],
        measure_skew(changes, STREAM_KEY),
        newest_so_far=RunningMax("changed_at"),
    )
    delay_micros = F.unix_micros("published_at") - F.unix_micros("changed_at")
    return with_running_max.groupBy(utc_date("changed_at").alias("change_date")).agg(
        F.count("*").alias("changes"),
        F.sum(F.col("deliveries") - 1).alias("repeats"),
        F.count_if(delay_micros > late_threshold // timedelta(microseconds=1)).alias(
            "late_changes"
        ),
        F.count_if(F.col("newest_so_far") > F.col("changed_at")).alias("out_of_order"),
        (F.max(delay_micros) / 1e6).alias("max_delay_seconds"),
    )
