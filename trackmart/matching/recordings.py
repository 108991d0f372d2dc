"""Detect duplicate recordings listed under multiple track ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.functions.text import normalize_name
from trackmart.operators.rows import filter_not_null
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import Lag, RunningMax, with_window_measures
from trackmart.sources.scratch import checkpoint_dataframe

_TITLE_KEY = ("folded_artist", "folded_title")


def find_duplicate_recordings(
    tracks_df: DataFrame, max_gap_ms: int = 2000
) -> DataFrame:
    """Find groups of track ids with the same normalized artist and title and similar durations.

    Uses gaps-and-islands grouping to avoid pairwise comparisons: tracks are sorted by duration, and
    a new group starts wherever the gap to the previous track exceeds `max_gap_ms`.
    """
    normalized_df = checkpoint_dataframe(
        filter_not_null(tracks_df, "track_id", "artist_name", "track_name")
        .filter("duration_ms > 0")
        .select(
            normalize_name("artist_name").alias("folded_artist"),
            normalize_name("track_name").alias("folded_title"),
            "duration_ms",
            "track_id",
        )
    ).filter("folded_artist <> '' AND folded_title <> ''")
    skew = measure_skew(normalized_df, _TITLE_KEY)
    duration = F.col("duration_ms")
    prev_duration = F.col("shorter")
    lagged_df = with_window_measures(
        normalized_df, _TITLE_KEY, [duration], skew, shorter=Lag("duration_ms")
    )
    is_group_start = prev_duration.isNull() | (duration - prev_duration > max_gap_ms)
    flagged_df = lagged_df.withColumn("start", F.when(is_group_start, duration))
    sort_keys = [duration, F.asc_nulls_last("start")]
    return (
        with_window_measures(
            flagged_df, _TITLE_KEY, sort_keys, skew, min_duration_ms=RunningMax("start")
        )
        .groupBy(*_TITLE_KEY, "min_duration_ms")
        .agg(
            F.max(duration).alias("max_duration_ms"),
            F.count_distinct("track_id").alias("track_count"),
            F.min("track_id").alias("first_track_id"),
        )
        .filter("track_count > 1")
    )
