"""Data quality, repair and audit jobs for the tables in a data directory.

Jobs that persist data write to `warehouse_dir`, or to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmart.clock import DEFAULT_BUILD_TIME
from trackmart.quality import audits, gate, profiling, repair, review
from trackmart.schemas import STREAM_KEY
from trackmart.sources.inputs import landing_tracks, staged_tracks, track_changes
from trackmart.warehouse import build, marts
from trackmart.warehouse.star import artist_dimension, stream_facts
from trackmart.warehouse.store import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write staging and report all six checks. Use `gate.enforce_gate` to raise on failure."""
    return gate.build_gate_report(*_store_staging(spark, data_dir, warehouse_dir))


def stored_row_count_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the staging table and check that its row count matches the source."""
    return gate.check_row_count(*_store_staging(spark, data_dir, warehouse_dir))


def _store_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[DataFrame, int]:
    staging_table = Warehouse(spark, warehouse_dir).staging
    tracks = staged_tracks(spark, data_dir)
    staging_table.replace(tracks)
    return staging_table.read(), tracks.count()


def quality_gate_per_market(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the quality gate for catalogues with one row per track and country."""
    return gate.build_gate_report(
        *_store_staging(spark, data_dir, warehouse_dir), STREAM_KEY
    )


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows with a null track id."""
    return staged_tracks(spark, data_dir).agg(gate.count_null_keys())


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track ids that occur more than once in staging."""
    return gate.compute_gate_metrics(staged_tracks(spark, data_dir)).select(
        gate.DUPLICATE_KEYS_CHECK
    )


def range_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range duration, popularity and danceability values in staging."""
    return staged_tracks(spark, data_dir).agg(*gate.count_range_violations())


def duplicate_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate track ids as exact copies, one row per market, or conflicts."""
    return repair.duplicate_track_ids(staged_tracks(spark, data_dir))


def quarantine_gate_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail a gate check so the valid rows can be published."""
    warehouse = Warehouse(spark, warehouse_dir)
    repair.quarantine_violations(warehouse, staged_tracks(spark, data_dir))
    return repair.quarantine_table(warehouse).read()


def dedupe_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep the row with the highest stream count per track and quarantine the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    repair.deduplicate_by_play_count(warehouse, staged_tracks(spark, data_dir))
    return repair.deduplicated_staging_table(warehouse).read().drop("_loaded_at")


def warehouse_integrity_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema and run uniqueness, not-null and referential integrity tests."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_star(warehouse, staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
    return audits.run_integrity_tests(build.read_star(warehouse))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streams per release year across staging, the fact table and both marts."""
    tracks = staged_tracks(spark, data_dir)
    fact = stream_facts(tracks, DEFAULT_BUILD_TIME)
    daily_mart = marts.daily_top_artists(
        fact, artist_dimension(tracks, DEFAULT_BUILD_TIME)
    )
    return audits.reconcile_layers(
        tracks, fact, daily_mart, marts.monthly_genre_trends(fact)
    )


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct albums or track markets that share a surrogate key and would join wrongly."""
    return audits.surrogate_key_collisions(staged_tracks(spark, data_dir))


def album_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums whose tracks have conflicting labels or genres."""
    return audits.album_attribute_conflicts(staged_tracks(spark, data_dir))


def profile_landing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw landing column by drop date."""
    return profiling.profile_columns(landing_tracks(spark, data_dir))


def change_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, duplicate and out-of-order change events per day."""
    return profiling.feed_lateness(track_changes(spark, data_dir))


def inflated_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stream counts that are valid but are high outliers for the track's popularity."""
    return review.inflated_stream_counts(staged_tracks(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to twenty tracks per genre for manual review."""
    return review.audit_sample(staged_tracks(spark, data_dir))
