"""Build, upsert and report jobs over the `staged_tracks` dataset in a data directory.

These jobs skip the data quality gates. Jobs that persist data write to `warehouse_dir`, or to a
new directory in the shared scratch space, and return the persisted rows.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackmart.clock import DEFAULT_BUILD_TIME, DEFAULT_MERGE_TIME
from trackmart.functions.arithmetic import widen_to_decimal
from trackmart.operators.aggregates import sum_or_zero
from trackmart.operators.rows import (
    is_in_periods,
    with_audit_timestamp,
    filter_not_null,
    top_k,
)
from trackmart.session import run_concurrently
from trackmart.sources.inputs import staged_tracks, track_changes
from trackmart.sources.tables import full_refresh
from trackmart.warehouse import (
    build,
    catalog,
    changes,
    incremental,
    marts,
    reports,
    star,
)
from trackmart.warehouse.lookups import FactLookup
from trackmart.warehouse.store import CORE, Warehouse


def _build_artist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.artist_dimension(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)


def _build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.stream_facts(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)


def _build_star_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_time: datetime = DEFAULT_BUILD_TIME,
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_star(warehouse, staged_tracks(spark, data_dir), run_time)
    return warehouse


def refresh_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create or overwrite the staging table."""
    staging = Warehouse(spark, warehouse_dir).staging
    staging.replace(staged_tracks(spark, data_dir))
    return staging.read()


def restamp_staging(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_MERGE_TIME
) -> DataFrame:
    """Return the staged rows with `_loaded_at` set to `run_time`, simulating a later reload."""
    return with_audit_timestamp(staged_tracks(spark, data_dir), "_loaded_at", run_time)


def stg_tracks_typed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the staging table and read its typed view from the catalog.

    The view adds the duration in minutes, release month and release year.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.staging.replace(staged_tracks(spark, data_dir))
    catalog.register_tables(warehouse)
    return catalog.read_catalog_table(warehouse, catalog.TYPED_VIEW)


def dim_artist(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_BUILD_TIME,
) -> DataFrame:
    """Rebuild the artist dimension."""
    table = Warehouse(spark, warehouse_dir).dim_artist
    table.replace(star.artist_dimension(staged_tracks(spark, data_dir), run_time))
    return table.read()


def dim_album(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_BUILD_TIME,
) -> DataFrame:
    """Rebuild the album dimension."""
    table = Warehouse(spark, warehouse_dir).dim_album
    table.replace(star.album_dimension(staged_tracks(spark, data_dir), run_time))
    return table.read()


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension over a contiguous date range."""
    table = Warehouse(spark, warehouse_dir).dim_date
    table.replace(star.date_dimension(staged_tracks(spark, data_dir)))
    return table.read()


def fact_streams(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_BUILD_TIME,
) -> DataFrame:
    """Rebuild the artist and album dimensions and the fact table, and return the fact table."""
    return _build_star_warehouse(
        spark, data_dir, warehouse_dir, run_time
    ).fact_streams.read()


def daily_top_artists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart that ranks all artists for each release date."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_daily_mart(
        warehouse,
        _build_fact(spark, data_dir),
        _build_artist_dimension(spark, data_dir),
    )
    catalog.register_tables(warehouse)
    return build.read_daily_mart(warehouse)


def monthly_genre_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of streams, audio features, reach, share and growth per month and genre."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_monthly_mart(warehouse, _build_fact(spark, data_dir))
    catalog.register_tables(warehouse)
    return build.read_monthly_mart(warehouse)


def layer_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all layers and return their row counts to verify the load."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_all_layers(
        warehouse, staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME
    )
    return build.layer_row_counts(warehouse)


def query_named_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and register all layers, then use SQL to find artists who topped the daily chart."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_all_layers(
        warehouse, staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME
    )
    return catalog.run_sql(warehouse, reports.CHART_LEADERS_SQL)


def named_artist_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the artist dimension, register it in the catalog and read it by table name."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.dim_artist.replace(_build_artist_dimension(spark, data_dir))
    catalog.register_tables(warehouse)
    return catalog.read_catalog_table(warehouse, "dim_artist")


def write_clustered_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table and return a summary of each partition.

    The table is partitioned by release year and clustered by release date and artist.
    """
    table = Warehouse(spark, warehouse_dir).fact_streams
    table.replace(_build_fact(spark, data_dir))
    return reports.release_year_summary(table.read())


def write_fact_lookups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write two fact table copies for data skipping, one clustered by artist and one by album."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = _build_fact(spark, data_dir)
    artist_lookup = FactLookup(warehouse, "artist_id")
    album_lookup = FactLookup(warehouse, "album_id")
    run_concurrently(
        spark, lambda: artist_lookup.replace(fact), lambda: album_lookup.replace(fact)
    )
    return artist_lookup.table.read()


def lookup_album_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    album_ids: Collection[str] | None = None,
) -> DataFrame:
    """Write the fact table clustered by album and return the rows for `album_ids`.

    Defaults to the ten most streamed albums.
    """
    album_lookup = FactLookup(Warehouse(spark, warehouse_dir), "album_id")
    album_lookup.replace(_build_fact(spark, data_dir))
    if album_ids is None:
        album_groups = filter_not_null(album_lookup.table.read(), "album_id").groupBy(
            "album_id"
        )
        totals = album_groups.agg(
            sum_or_zero(widen_to_decimal("stream_count")).alias("plays")
        )
        album_ids = [
            row.album_id for row in top_k(totals, 10, ["plays"], ["album_id"]).collect()
        ]
    return album_lookup.rows_of(album_ids)


def star_join(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the fact rows with their artist and album attributes as a denormalized table."""
    denormalized = reports.star_join(
        star.star_schema(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
    )
    return full_refresh(
        denormalized, Warehouse(spark, warehouse_dir).path("exports/wide_streams")
    )


def fk_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of fact rows with a match in the artist dimension."""
    return reports.fk_match_rate(
        _build_fact(spark, data_dir), _build_artist_dimension(spark, data_dir)
    )


def top_tracks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most streamed tracks with their artist and album."""
    return reports.top_tracks(
        star.star_schema(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
    )


def top_artists_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists for each of the latest release dates."""
    fact = reports.filter_latest_chart_dates(_build_fact(spark, data_dir))
    return reports.top_artists(
        marts.daily_top_artists(fact, _build_artist_dimension(spark, data_dir))
    )


def genre_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream share and growth of the top genres in the latest months."""
    return reports.genre_growth(
        marts.monthly_genre_trends(_build_fact(spark, data_dir))
    )


def genre_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's percentage of monthly streams, with the month formatted as YYYY-MM."""
    totals = marts.genre_month_totals(_build_fact(spark, data_dir))
    return reports.format_genre_shares(totals).select("month", "genre", "share_pct")


def upsert_dim_artist(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MERGE_TIME,
) -> DataFrame:
    """Write the artist dimension, then upsert the artists from the `track_changes` dataset."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.dim_artist.replace(_build_artist_dimension(spark, data_dir))
    return incremental.upsert_artists(
        warehouse, track_changes(spark, data_dir), run_time
    )


def upsert_dim_album(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MERGE_TIME,
) -> DataFrame:
    """Write the album dimension, then upsert the albums from the `track_changes` dataset."""
    warehouse = Warehouse(spark, warehouse_dir)
    dim_album(spark, data_dir, warehouse.root)
    incremental.upsert_albums(warehouse, track_changes(spark, data_dir), run_time)
    return warehouse.dim_album.read()


def upsert_fact_streams(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MERGE_TIME,
) -> DataFrame:
    """Write the star schema, then upsert the `track_changes` dataset by track and country."""
    warehouse = _build_star_warehouse(spark, data_dir, warehouse_dir)
    incremental.merge_into_fact(warehouse, track_changes(spark, data_dir), run_time)
    return warehouse.fact_streams.read()


def update_daily_top_artists(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MERGE_TIME,
) -> DataFrame:
    """Write the daily mart, merge the `track_changes` dataset and refresh only affected dates."""
    warehouse = _build_star_warehouse(spark, data_dir, warehouse_dir)
    build.build_daily_mart(
        warehouse, warehouse.fact_streams.read(), warehouse.dim_artist.read()
    )
    incremental.merge_into_fact(warehouse, track_changes(spark, data_dir), run_time)
    refreshed_dates = incremental.refresh_daily_mart(warehouse)
    return build.read_daily_mart(warehouse).withColumn(
        "refreshed", is_in_periods("release_date", refreshed_dates)
    )


def track_attribute_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each changed track's artist, album, genre and label."""
    history = changes.attribute_history(track_changes(spark, data_dir))
    return full_refresh(
        history, Warehouse(spark, warehouse_dir).path(f"{CORE}/track_history")
    )
