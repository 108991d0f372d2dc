"""Predefined listing and summary queries over the track catalogue in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from trackmart.clock import DEFAULT_BUILD_TIME
from trackmart.functions.arithmetic import duration_minutes, percent_change
from trackmart.functions.dates import date_parts
from trackmart.functions.keys import surrogate_key
from trackmart.operators.aggregates import distinct_counts, sum_or_zero, sums
from trackmart.operators.joins import salted_join, left_lookup
from trackmart.operators.rows import (
    cast_columns,
    distinct_values,
    filter_not_null,
    first_row_per_key,
    sort_rows,
    top_k,
)
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import (
    lag_previous,
    rank_within_group,
    share_of_total,
    top_n_per_group,
)
from trackmart.schemas import ALBUM_KEY, AUDIO_FEATURES, STREAM_KEY, TRACK_COLUMNS
from trackmart.sources.inputs import staged_tracks, track_changes
from trackmart.warehouse.marts import GENRE_MONTH_MEAN_COLUMNS, rounded_means
from trackmart.warehouse.star import album_dimension, artist_dimension, stream_facts


def _sum_plays_by(tracks: DataFrame, *keys: str) -> DataFrame:
    """Sum streams by the given keys, excluding rows with a null key."""
    grouped = filter_not_null(tracks, *keys).groupBy(*keys)
    return grouped.agg(sum_or_zero("stream_count").alias("total_streams"))


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast features to doubles and integers for tools without decimal support."""
    column_types = {
        "track_id": StringType(),
        **dict.fromkeys(AUDIO_FEATURES, DoubleType()),
        **dict.fromkeys(("popularity", "key", "mode", "explicit"), IntegerType()),
    }
    return cast_columns(staged_tracks(spark, data_dir), column_types)


def tracks_with_complete_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-null artist, album and genre, which every model includes."""
    tracks = staged_tracks(spark, data_dir).select(*TRACK_COLUMNS)
    return filter_not_null(tracks, "artist_name", "album_name", "genre")


def track_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by track duration in minutes."""
    minutes = duration_minutes(F.col("duration_ms")).alias("duration_min")
    return (
        staged_tracks(spark, data_dir)
        .groupBy(minutes)
        .agg(F.count("*").alias("row_count"))
    )


def releases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by release month."""
    month, year = date_parts("release_date")
    grouped = staged_tracks(spark, data_dir).groupBy(
        month.alias("release_month"), year.alias("release_year")
    )
    return grouped.agg(F.count("*").alias("row_count"))


def stream_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct track and country pair with its warehouse surrogate key."""
    keys = staged_tracks(spark, data_dir).select(*STREAM_KEY).distinct()
    return keys.withColumn("stream_id", surrogate_key(*STREAM_KEY))


def plays_per_market_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streams by country and release year."""
    grouped = staged_tracks(spark, data_dir).groupBy(
        "country", F.year("release_date").alias("release_year")
    )
    return grouped.agg(*sums(total_streams="stream_count"))


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streams by country and release year, with growth over the previous year with data."""
    yearly_totals = filter_not_null(
        plays_per_market_and_year(spark, data_dir), "release_year"
    )
    previous_streams = lag_previous("total_streams", ["country"], "release_year")
    return yearly_totals.withColumn("prev_year_streams", previous_streams).withColumn(
        "growth_pct", percent_change(F.col("total_streams"), F.col("prev_year_streams"))
    )


def market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of streams per release year."""
    yearly_totals = plays_per_market_and_year(spark, data_dir)
    return yearly_totals.withColumn(
        "share", share_of_total("total_streams", ["release_year"])
    )


def market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of tracks, artists and labels per country."""
    counts = distinct_counts(tracks="track_id", artists="artist_name", labels="label")
    return staged_tracks(spark, data_dir).groupBy("country").agg(*counts)


def label_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean popularity, danceability, energy and tempo per label."""
    return (
        staged_tracks(spark, data_dir)
        .groupBy("label")
        .agg(*rounded_means(*GENRE_MONTH_MEAN_COLUMNS))
    )


def label_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct label and artist pairs."""
    return distinct_values(staged_tracks(spark, data_dir), "label", "artist_name")


def artist_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's earliest track."""
    order_by = ("release_date", "track_id", "track_name")
    tracks = filter_not_null(staged_tracks(spark, data_dir), "artist_name")
    return first_row_per_key(
        tracks.select("artist_name", *order_by), ["artist_name"], order_by
    )


def artist_release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's release dates with the days since their previous release."""
    releases = distinct_values(
        staged_tracks(spark, data_dir), "artist_name", "release_date"
    )
    with_previous = releases.withColumn(
        "previous_release",
        lag_previous("release_date", ["artist_name"], "release_date"),
    )
    return with_previous.withColumn(
        "days_since", F.date_diff("release_date", "previous_release")
    )


def artist_ranks_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by total streams within each country."""
    tracks = staged_tracks(spark, data_dir)
    totals = _sum_plays_by(tracks, "country", "artist_name")
    return rank_within_group(
        totals, ["country"], "total_streams", skew=measure_skew(tracks, ["country"])
    )


def most_played_artists(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top `k` artists by total streams."""
    totals = _sum_plays_by(staged_tracks(spark, data_dir), "artist_name")
    return top_k(totals, k, ["total_streams"], ["artist_name"])


def top_albums_per_genre(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` albums by total streams in each genre, including ties."""
    tracks = staged_tracks(spark, data_dir)
    totals = _sum_plays_by(tracks, "genre", *ALBUM_KEY)
    return top_n_per_group(
        totals, ["genre"], "total_streams", n, measure_skew(tracks, ["genre"])
    )


def albums_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all albums sorted by release date descending, nulls first."""
    albums = album_dimension(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
    return sort_rows(
        albums.select("release_date", *ALBUM_KEY, "label"), ["release_date"], ALBUM_KEY
    )


def changes_with_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the artist id for each change feed record; null if the artist is not known yet."""
    artists = artist_dimension(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
    changes = track_changes(spark, data_dir).select("change_id", "op", "artist_name")
    return left_lookup(
        changes, artists.select("artist_name", "artist_id"), ["artist_name"]
    )


def tracks_with_album_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's album id and label; null if the album or artist is missing."""
    tracks = staged_tracks(spark, data_dir)
    albums = album_dimension(tracks, DEFAULT_BUILD_TIME).select(
        *ALBUM_KEY, "album_id", "label"
    )
    return left_lookup(tracks.select(*STREAM_KEY, *ALBUM_KEY), albums, ALBUM_KEY)


def facts_with_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stream facts to artist names, dropping rows without an artist."""
    tracks = staged_tracks(spark, data_dir)
    fact = stream_facts(tracks, DEFAULT_BUILD_TIME).select(
        "stream_id", "artist_id", "stream_count"
    )
    artists = artist_dimension(tracks, DEFAULT_BUILD_TIME).select(
        "artist_id", "artist_name"
    )
    return salted_join(fact, artists, ["artist_id"])
