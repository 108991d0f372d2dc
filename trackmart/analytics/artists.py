"""Artist catalog summaries and stream concentration metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.functions.arithmetic import fraction, integer_divide, widen_to_decimal
from trackmart.operators.aggregates import sum_or_zero, sums
from trackmart.operators.rows import filter_not_null
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import RunningSum, GroupTotal, with_window_measures


def catalog_summary(tracks: DataFrame) -> DataFrame:
    """Summarize each artist's catalog size, reach, release date range, top genre and top track."""
    # Aggregating by artist and facet value yields every metric in two shuffles, without a join.
    facet_totals = (
        filter_not_null(tracks, "artist_name")
        .unpivot(
            ["artist_name", "release_date", "stream_count"],
            ["track_id", "album_name", "country", "genre"],
            "facet",
            "value",
        )
        .groupBy("artist_name", "facet", "value")
        .agg(
            sum_or_zero("stream_count").alias("plays"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )

    def has_facet_value(facet: str) -> Column:
        return (F.col("facet") == facet) & F.isnotnull("value")

    def get_top_value(facet: str) -> Column:
        return F.min_by(
            "value", F.when(has_facet_value(facet), F.struct(-F.col("plays"), "value"))
        )

    return facet_totals.groupBy("artist_name").agg(
        F.count_if(has_facet_value("track_id")).alias("track_count"),
        F.count_if(has_facet_value("album_name")).alias("album_count"),
        F.count_if(has_facet_value("country")).alias("country_reach"),
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
        F.sum(F.when(F.col("facet") == "genre", F.col("plays"))).alias("total_streams"),
        get_top_value("genre").alias("main_genre"),
        get_top_value("track_id").alias("top_track_id"),
        F.max(F.when(has_facet_value("track_id"), F.col("plays"))).alias(
            "top_track_streams"
        ),
    )


def stream_concentration(tracks: DataFrame) -> DataFrame:
    """Measure how concentrated each genre's streams are among its artists.

    Report the share of the top 1% of artists, the minimum number of artists that account for half
    of the streams, and the Gini coefficient.
    """
    streamed_tracks = filter_not_null(tracks, "genre", "artist_name").filter(
        "stream_count > 0"
    )
    # Group artists with equal totals into one row, so ties add no work to the window.
    tie_groups = (
        streamed_tracks.groupBy("genre", "artist_name")
        .agg(*sums(plays_each="stream_count"))
        .groupBy("genre", "plays_each")
        .agg(F.count("*").alias("tied"))
        .withColumn("plays", F.col("plays_each") * F.col("tied"))
    )
    cumulative_totals = with_window_measures(
        tie_groups,
        ["genre"],
        [F.desc("plays_each")],
        measure_skew(streamed_tracks, ["genre"]),
        artists_so_far=RunningSum("tied"),
        plays_so_far=RunningSum("plays"),
        artists=GroupTotal("tied"),
        total_streams=GroupTotal("plays"),
    )
    num_artists, total, num_tied, artist_streams = map(
        F.col, ("artists", "total_streams", "tied", "plays_each")
    )
    num_above = F.col("artists_so_far") - num_tied
    num_below = num_artists - F.col("artists_so_far")

    def clamp_to_group_size(count: Column) -> Column:
        return F.least(num_tied, F.greatest(count, F.lit(0)))

    num_in_top_1pct = clamp_to_group_size(
        integer_divide(num_artists + 99, 100) - num_above
    )
    streams_to_half = (
        total - integer_divide(total, 2) - (F.col("plays_so_far") - F.col("plays"))
    )
    artists_for_half = clamp_to_group_size(
        integer_divide(
            widen_to_decimal(streams_to_half) + artist_streams - 1, artist_streams
        )
    )
    # Across all pairs, each total is added once per smaller total and subtracted once per larger.
    pairwise_diffs = widen_to_decimal("plays") * (num_below - num_above)
    return cumulative_totals.groupBy("genre", "artists", "total_streams").agg(
        fraction(F.sum(num_in_top_1pct * artist_streams), total).alias(
            "top_1pct_share"
        ),
        F.sum(artists_for_half).alias("artists_for_half"),
        fraction(F.sum(pairwise_diffs), widen_to_decimal(total) * num_artists).alias(
            "gini"
        ),
    )
