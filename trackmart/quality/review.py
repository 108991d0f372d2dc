"""Row selection for manual review: stream count outliers and a deterministic audit sample."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.functions.arithmetic import widen_to_decimal
from trackmart.operators.joins import join_on
from trackmart.operators.quantiles import with_cumulative_counts, quantile
from trackmart.operators.rows import filter_not_null, first_rows_per_key
from trackmart.operators.skew import measure_skew


def inflated_stream_counts(tracks: DataFrame, factor: int = 100) -> DataFrame:
    """Return rows whose stream count exceeds `factor` times the median for their popularity."""
    valid_tracks = tracks.filter("popularity BETWEEN 0 AND 100 AND stream_count > 0")
    histogram = valid_tracks.groupBy("popularity", "stream_count").agg(
        F.count("*").alias("rows")
    )
    medians = (
        with_cumulative_counts(
            histogram,
            ["popularity"],
            "stream_count",
            measure_skew(valid_tracks, ["popularity"]),
        )
        .groupBy("popularity")
        .agg(quantile("stream_count", Fraction(1, 2)).alias("median_streams"))
    )
    # Safe to broadcast: the filter above leaves at most 101 popularity values.
    return (
        valid_tracks.join(F.broadcast(medians), "popularity")
        .filter(F.col("stream_count") > widen_to_decimal("median_streams") * factor)
        .select("track_id", "country", "popularity", "stream_count", "median_streams")
        .withColumn("ratio", F.col("stream_count") / F.col("median_streams"))
    )


def audit_sample(
    tracks: DataFrame, tracks_per_genre: int = 20, salt: str = "audit"
) -> DataFrame:
    """Return a deterministic sample of tracks, stratified by genre, with sampling weights.

    Tracks are selected by a salted hash of their id; change the salt to get a different sample.
    """
    population = (
        filter_not_null(tracks, "track_id").select("genre", "track_id").distinct()
    )
    hashed = population.withColumn(
        "draw", F.md5(F.concat(F.lit(f"{salt}-"), "track_id"))
    )
    sample = first_rows_per_key(
        hashed, ["genre"], ["draw", "track_id"], tracks_per_genre
    ).drop("rank")
    genre_size = F.count("*")
    weights = population.groupBy("genre").agg(
        (genre_size / F.least(genre_size, F.lit(tracks_per_genre))).alias("weight")
    )
    return join_on(sample, weights, ["genre"], "inner", null_safe=True)
