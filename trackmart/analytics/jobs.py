"""Entry points for analytics jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.analytics import artists, charts, cube, drops, genres, sketches
from trackmart.clock import DEFAULT_BUILD_TIME
from trackmart.sources.inputs import landing_tracks, staged_tracks
from trackmart.warehouse.star import album_dimension
from trackmart.warehouse.store import Warehouse


def top_tracks_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tracks for each country and genre, including ties."""
    return charts.top_tracks_per_market(staged_tracks(spark, data_dir))


def sorted_catalog_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the full catalog sorted by streams, with positions and running totals."""
    path = Warehouse(spark, warehouse_dir).path("exports/all_time_chart")
    return charts.export_all_time_chart(staged_tracks(spark, data_dir), path)


def artist_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly artist rankings with each artist's rank movement."""
    return charts.artist_rank_movement(staged_tracks(spark, data_dir))


def artist_chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's streaks of consecutive days in the daily top five."""
    return charts.artist_chart_streaks(staged_tracks(spark, data_dir))


def label_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank record labels by their share of streams per release year."""
    tracks = staged_tracks(spark, data_dir)
    return charts.label_market_share(
        tracks, album_dimension(tracks, DEFAULT_BUILD_TIME)
    )


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's catalog in one row."""
    return artists.catalog_summary(staged_tracks(spark, data_dir))


def stream_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each genre's streams are among its artists."""
    return artists.stream_concentration(staged_tracks(spark, data_dir))


def genre_calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly genre trends, filling missing months with zero streams."""
    return genres.calendar_trends(staged_tracks(spark, data_dir))


def market_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's share of streams per country with its global share."""
    return genres.market_affinity(staged_tracks(spark, data_dir))


def genre_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audio feature statistics per genre, including correlation with popularity."""
    return genres.audio_profile(staged_tracks(spark, data_dir))


def streams_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of streams and distinct counts by year, genre and country."""
    return cube.streams_cube(staged_tracks(spark, data_dir))


def compare_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks added, removed or changed between consecutive drops."""
    return drops.compare_drops(landing_tracks(spark, data_dir))


def daily_play_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by streams gained between consecutive drops."""
    return drops.daily_play_gains(landing_tracks(spark, data_dir))


def drop_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in genre, country, label and popularity between drops."""
    return drops.distribution_drift(landing_tracks(spark, data_dir))


def approx_genre_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct tracks and artists per genre."""
    sketch_table = sketches.genre_reach_table(Warehouse(spark, warehouse_dir))
    sketch_table.replace(sketches.genre_reach_sketches(staged_tracks(spark, data_dir)))
    return sketches.genre_reach(sketch_table.read())


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stream count percentiles for each genre and release year."""
    return sketches.stream_quantiles(staged_tracks(spark, data_dir))


def approx_dominant_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists with a large share of total streams (heavy hitters)."""
    return sketches.dominant_artists(staged_tracks(spark, data_dir))


def approx_market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the artist overlap between each pair of countries."""
    return sketches.market_overlap(staged_tracks(spark, data_dir))
