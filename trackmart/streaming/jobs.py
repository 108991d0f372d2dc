"""Entry points for streaming jobs over the tables in a data directory.

Each job processes the available files and stops. When rerun with the same `warehouse_dir`, it
resumes from its checkpoint; without one, it starts afresh in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmart.clock import DEFAULT_BUILD_TIME
from trackmart.session import run_concurrently
from trackmart.sources.inputs import staged_tracks, stream_input
from trackmart.streaming.current_state import CurrentTracks, LiveGenreTrends
from trackmart.streaming.enrichment import ChangeEnricher
from trackmart.streaming.landing import LandingValidator
from trackmart.streaming.monitor import QualityMonitor
from trackmart.streaming.plays import PlayGains, TrendingArtists
from trackmart.warehouse.build import build_monthly_mart, store_dimensions
from trackmart.warehouse.star import star_schema, stream_facts
from trackmart.warehouse.store import Warehouse


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "track_changes")


def stream_validate_landing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Route incoming landing rows to staging or the dead-letter table, and count by reason."""
    job = LandingValidator(Warehouse(spark, warehouse_dir))
    return job.catch_up(stream_input(spark, data_dir, "landing_tracks"))


def stream_apply_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of the tracks in the change feed."""
    return CurrentTracks(Warehouse(spark, warehouse_dir)).catch_up(
        _read_change_stream(spark, data_dir)
    )


def stream_genre_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the monthly genre mart from `staged_tracks` and update it from the change feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = LiveGenreTrends(warehouse)
    if not job.has_started():
        facts_df = stream_facts(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
        run_concurrently(
            spark,
            lambda: warehouse.fact_streams.replace(facts_df),
            lambda: build_monthly_mart(warehouse, facts_df),
        )
    return job.catch_up(_read_change_stream(spark, data_dir))


def stream_enrich_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate changes and add surrogate keys from dimensions built on `staged_tracks`."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = ChangeEnricher(warehouse)
    if not job.has_started():
        store_dimensions(
            warehouse, star_schema(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
        )
    return job.catch_up(_read_change_stream(spark, data_dir))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the quality gate's range checks to the change feed in hourly windows."""
    return QualityMonitor(Warehouse(spark, warehouse_dir)).catch_up(
        _read_change_stream(spark, data_dir)
    )


def stream_play_gains(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert the feed's cumulative play counts into per-change deltas."""
    return PlayGains(Warehouse(spark, warehouse_dir)).catch_up(
        _read_change_stream(spark, data_dir)
    )


def stream_trending_artists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the top five artists by plays gained in sliding 24-hour windows."""
    return TrendingArtists(Warehouse(spark, warehouse_dir)).catch_up(
        _read_change_stream(spark, data_dir)
    )
