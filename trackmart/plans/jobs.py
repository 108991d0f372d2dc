"""Batch jobs over the `landing_tracks` input of a data directory, with one run per drop.

Each job writes to `warehouse_dir`, which defaults to a new folder in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.clock import run_time_for_date
from trackmart.operators.aggregates import union_all
from trackmart.operators.rows import distinct_periods
from trackmart.plans import backfill, backlog, intake
from trackmart.sources.inputs import corrected_tracks, landing_tracks
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.sources.tables import full_refresh
from trackmart.validation.routing import (
    collect_errors,
    loadable_tracks,
    split_valid_rejected,
)
from trackmart.warehouse import incremental
from trackmart.warehouse.store import Warehouse


def cleansed_tracks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each drop's valid rows as CSV with ISO dates, then read them back."""
    warehouse = Warehouse(spark, warehouse_dir)
    intake.write_cleansed(warehouse, landing_tracks(spark, data_dir))
    return warehouse.cleansed.read()


def cleansed_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleansed CSV and return its row count per drop."""
    cleansed_df = cleansed_tracks(spark, data_dir, warehouse_dir)
    return cleansed_df.groupBy("drop_date").agg(F.count("*").alias("row_count"))


def dead_letter_tracks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each drop's rejected rows as CSV with their error reasons, then read them back."""
    warehouse = Warehouse(spark, warehouse_dir)
    intake.write_dead_letter(warehouse, landing_tracks(spark, data_dir))
    return warehouse.dead_letter.read()


def dead_letter_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the dead-letter CSV and return its row count per run and error reason."""
    dead_letter_df = dead_letter_tracks(spark, data_dir, warehouse_dir)
    return dead_letter_df.groupBy("ingestion_timestamp", "error_reason").agg(
        F.count("*").alias("row_count")
    )


def load_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage each drop's cleansed CSV in turn and return the union of the post-load snapshots."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = [warehouse.staging.no_rows()]
    for drop_date in intake.write_cleansed(warehouse, landing_tracks(spark, data_dir)):
        intake.load_staging(warehouse, drop_date)
        snapshots.append(checkpoint_dataframe(warehouse.staging.read()))
    return union_all(*snapshots)


def archive_snapshots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive every drop under its run date and return the archive's row count per run date."""
    warehouse = Warehouse(spark, warehouse_dir)
    intake.archive_snapshots(warehouse, landing_tracks(spark, data_dir))
    return (
        warehouse.archive.read()
        .groupBy("run_date")
        .agg(F.count("*").alias("row_count"))
    )


def replay_rejected(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Revalidate the corrected tracks and return them with the originally valid rows."""
    valid_df, _ = split_valid_rejected(collect_errors(landing_tracks(spark, data_dir)))
    corrected_df = corrected_tracks(spark, data_dir)
    return intake.replay_rejected(
        Warehouse(spark, warehouse_dir), valid_df, corrected_df
    )


def dead_letter_backlog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the status of each rejected track: fixed, withdrawn, recovered or still unresolved."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = landing_tracks(spark, data_dir)
    (latest_date,) = raw_df.agg(F.max("drop_date")).first()
    backlog_df = backlog.rejection_backlog(
        dead_letter_tracks(spark, data_dir, warehouse.root),
        corrected_tracks(spark, data_dir),
        raw_df.filter(F.col("drop_date") == latest_date),
        latest_date,
    )
    return full_refresh(backlog_df, warehouse.path("dead_letter_backlog"))


def append_new_releases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each drop, append the tracks released after the fact table's latest release date."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = landing_tracks(spark, data_dir)
    for drop_date in distinct_periods(raw_df, "drop_date"):
        tracks = loadable_tracks(raw_df.filter(F.col("drop_date") == drop_date))
        incremental.append_new_releases(warehouse, tracks, run_time_for_date(drop_date))
    return warehouse.fact_streams.or_empty().read()


def backfill_genre_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the monthly genre mart for each historical drop, storing one snapshot per drop."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill.backfill_genre_trends(warehouse, landing_tracks(spark, data_dir))
    return backfill.genre_trends_by_run_table(warehouse).read()
