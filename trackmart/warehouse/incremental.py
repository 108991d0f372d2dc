"""Incremental warehouse updates that avoid a full rebuild. Every step is idempotent."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.operators.joins import join_on
from trackmart.operators.key_sets import KeySet, RowSet
from trackmart.operators.rows import is_in_periods, distinct_periods
from trackmart.schemas import ALBUM_KEY, STREAM_KEY, build_schema
from trackmart.session import run_concurrently
from trackmart.sources.scratch import cached, checkpoint_dataframe
from trackmart.sources.tables import FILE, ROW, Table
from trackmart.warehouse import marts
from trackmart.warehouse.build import (
    build_monthly_mart,
    with_release_year,
    get_partition_years,
)
from trackmart.warehouse.catalog import register_tables
from trackmart.warehouse.changes import CHANGE_ORDER, is_delete, winning_changes
from trackmart.warehouse.star import (
    Star,
    album_dimension,
    artist_dimension,
    star_schema,
)
from trackmart.warehouse.store import Warehouse


def upsert_artists(
    warehouse: Warehouse, changes: DataFrame, merge_time: datetime
) -> DataFrame:
    """Upsert the feed's artists, refreshing `updated_at` on existing ones. None are ever deleted.

    Returns the new dimension with each row's `action`: inserted, replaced or kept.
    """
    incoming_df = artist_dimension(changes.filter(~is_delete()), merge_time)
    action = (
        F.when(F.bool_and("incoming"), "inserted")
        .when(F.bool_or("incoming"), "replaced")
        .otherwise("kept")
    )

    def merge_artists(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.withColumn("incoming", F.lit(False))
            .unionByName(incoming_df.withColumn("incoming", F.lit(True)))
            .groupBy("artist_id", "artist_name")
            .agg(
                F.max_by("updated_at", "incoming").alias("updated_at"),
                action.alias("action"),
            )
        )

    return warehouse.dim_artist.rewrite(merge_artists)


def upsert_albums(
    warehouse: Warehouse, changes: DataFrame, merge_time: datetime
) -> None:
    """Upsert albums by `album_id` from the latest change per key, excluding deleted keys."""
    incoming_df = album_dimension(
        winning_changes(changes).filter(~is_delete()), merge_time
    )
    with cached(incoming_df):
        warehouse.dim_album.rewrite(
            lambda existing_df: existing_df.join(
                incoming_df, "album_id", "left_anti"
            ).unionByName(incoming_df)
        )


def append_new_dimension_rows(warehouse: Warehouse, incoming_star: Star) -> None:
    """Append artists and albums missing from the dimensions, so new facts' foreign keys resolve."""

    def append_missing_rows(
        table: Table, incoming_df: DataFrame, join_keys: Sequence[str]
    ) -> None:
        with cached(incoming_df):
            existing_keys = KeySet(incoming_df, join_keys).matching(
                table.or_empty().read().select(*join_keys)
            )
            table.append(
                join_on(
                    incoming_df, existing_keys, join_keys, "left_anti", null_safe=True
                )
            )

    run_concurrently(
        warehouse.spark,
        lambda: append_missing_rows(
            warehouse.dim_artist, incoming_star.artists, ["artist_name"]
        ),
        lambda: append_missing_rows(
            warehouse.dim_album, incoming_star.albums, ALBUM_KEY
        ),
    )


def _stale_dates_table(warehouse: Warehouse) -> Table:
    """Return the table of release dates affected by merges since the last daily mart refresh."""
    return warehouse.table(
        "stale_release_dates", build_schema("release_date"), starts_empty=True
    )


def _applied_changes_table(warehouse: Warehouse) -> Table:
    """Return the log of changes applied to the fact table, including deletes.

    A full rebuild clears it along with the fact table.
    """
    path = f"{warehouse.fact_streams.path}/_merges/applied"
    return Table(warehouse.spark, path, build_schema(*STREAM_KEY, *CHANGE_ORDER))


def _filter_newer_changes(latest_changes: DataFrame, applied_table: Table) -> DataFrame:
    if not applied_table.exists():
        return latest_changes
    change_order = F.struct(*CHANGE_ORDER)
    applied_changes = KeySet(latest_changes, STREAM_KEY).matching(applied_table.read())
    last_applied_df = applied_changes.groupBy(*STREAM_KEY).agg(
        F.max(change_order).alias("applied")
    )
    joined_df = join_on(
        latest_changes, last_applied_df, STREAM_KEY, "left", null_safe=True
    )
    newer_changes = joined_df.filter(
        F.isnull("applied") | (change_order > F.col("applied"))
    )
    return checkpoint_dataframe(newer_changes.drop("applied"))


def merge_into_fact(
    warehouse: Warehouse, changes: DataFrame, merge_time: datetime
) -> None:
    """Merge the latest change per key into the fact table, rewriting only the affected files.

    All existing rows for a changed key are removed and, unless the change is a delete, replaced by
    one new row. Changes no newer than the last one applied for their key are ignored, so the feed
    can be split into arbitrary batches and merged in any order.
    """
    fact_table = warehouse.fact_streams
    applied_table = _applied_changes_table(warehouse)
    existing_df = fact_table.read_placed().select(
        *STREAM_KEY, "release_date", *fact_table.folder_columns, FILE, ROW
    )
    latest_changes = _filter_newer_changes(
        checkpoint_dataframe(winning_changes(changes)), applied_table
    )
    incoming_star = star_schema(latest_changes.filter(~is_delete()), merge_time)
    changed_keys = KeySet(latest_changes, STREAM_KEY)
    rows_to_delete, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_dataframe(
            changed_keys.matching(existing_df).drop(*STREAM_KEY)
        ),
        lambda: append_new_dimension_rows(warehouse, incoming_star),
    )
    # Record stale dates first: after the merge, there is no way to tell which dates lost rows.
    affected_dates = rows_to_delete.select("release_date").union(
        incoming_star.fact.select("release_date")
    )
    _stale_dates_table(warehouse).append(affected_dates.distinct())
    # Only key columns were matched to the feed. Delete by file position to avoid shuffling full rows.
    delete_positions = RowSet(rows_to_delete, fact_table.folder_columns, FILE, ROW)
    fact_table.patch(
        fact_table.segments_of(rows_to_delete),
        delete_positions.others,
        incoming_star.fact,
    )
    # Record applied changes last, so a failed merge is fully reapplied on retry.
    applied_table.append(latest_changes)


def refresh_daily_mart(warehouse: Warehouse) -> list[date | None]:
    """Recompute rankings for only the release dates affected by merges, and return those dates."""
    stale_table = _stale_dates_table(warehouse)
    mart = warehouse.daily_top_artists
    stale_dates = distinct_periods(stale_table.read(), "release_date")
    years = get_partition_years(stale_dates)
    is_stale = is_in_periods("release_date", stale_dates)
    fact_df = warehouse.fact_streams.read_partitions(years).filter(is_stale)
    refreshed_df = with_release_year(
        marts.daily_top_artists(fact_df, warehouse.dim_artist.read())
    )
    stale_df = mart.read_segments().filter(
        is_in_periods("release_year", years) & is_stale
    )
    mart.patch(
        mart.segments_of(stale_df), lambda df: df.filter(~is_stale), refreshed_df
    )
    stale_table.replace(stale_table.no_rows())
    return stale_dates


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, merge_time: datetime
) -> None:
    """Merge changes into the fact table, then refresh both marts and the catalog entries."""
    merge_into_fact(warehouse, changes, merge_time)
    run_concurrently(
        warehouse.spark,
        lambda: refresh_daily_mart(warehouse),
        lambda: build_monthly_mart(warehouse, warehouse.fact_streams.read()),
    )
    register_tables(warehouse)


def get_latest_release_date(warehouse: Warehouse) -> date | None:
    """Return the fact table's latest release date, scanning only the newest non-empty partition."""
    fact_table = warehouse.fact_streams
    for year in sorted(map(int, fact_table.partition_names()), reverse=True):
        (latest_date,) = (
            fact_table.read_partitions([year]).agg(F.max("release_date")).first()
        )
        if latest_date is not None:
            return latest_date
    return None


def append_new_releases(
    warehouse: Warehouse, tracks: DataFrame, run_time: datetime
) -> None:
    """Append valid tracks released after the fact table's latest release date.

    Existing files are not modified. Late-arriving tracks with an older release date are skipped
    until the next full rebuild.
    """
    high_watermark = get_latest_release_date(warehouse)
    if high_watermark is not None:
        tracks = tracks.filter(F.col("release_date") > high_watermark)
    with cached(tracks):
        incoming_star = star_schema(tracks, run_time)
        append_new_dimension_rows(warehouse, incoming_star)
        warehouse.fact_streams.append(incoming_star.fact)
