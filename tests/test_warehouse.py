"""Tests for warehouse models (on a small, hand-verifiable catalogue), storage and merges."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CLUSTER_PLAN_CONF,
    RUN_TIME,
    SIXTEEN_PARTITIONS_CONF,
    make_change_row,
    make_changes_df,
    generate_tracks_df,
    read_rows,
    session_settings,
    make_staging_df,
    make_staging_row,
)
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    rows_of,
    run_in_duckdb,
    read_warehouse_rows,
)
from tests.traffic import traffic
from trackmart.clock import DEFAULT_MERGE_TIME
from trackmart.operators.joins import left_lookup
from trackmart.operators.key_sets import MAX_BROADCAST_SETTING
from trackmart.quality.audits import run_integrity_tests
from trackmart.schemas import ALBUM_KEY
from trackmart.sources.inputs import staged_tracks
from trackmart.specifications import load_specification
from trackmart.warehouse import build, catalog, incremental, jobs, marts, reports
from trackmart.warehouse.lookups import FactLookup
from trackmart.warehouse.star import star_schema, typed_tracks
from trackmart.warehouse.store import Warehouse

JANUARY = date(2023, 1, 15)
MARCH = date(2023, 3, 10)
APRIL = date(2023, 4, 1)
COLUMNS = "track_id artist_name album_name release_date genre popularity stream_count country label"
CATALOGUE = [
    ("S1", "A", "X", JANUARY, "Pop", 75, 100, "TH", "L2"),
    ("S2", "A", "X", JANUARY, "Rock", 80, 200, "US", "L1"),
    ("S3", "B", "X", JANUARY, "Pop", 60, 300, "US", "L3"),
    ("S4", "C", None, JANUARY, None, 50, 50, None, "L3"),
    ("S5", "A", "X", MARCH, "Pop", 70, 600, "TH", "L9"),
    ("S6", "B", "Y", MARCH, "Jazz", 40, 0, "JP", "L3"),
    ("S7", "B", "Y", APRIL, "Jazz", 41, 10, "JP", "L3"),
    ("S8", "C", "Z", APRIL, "Pop", 55, 200, "DE", "L4"),
]


@pytest.fixture(scope="module")
def staging(spark):
    return make_staging_df(
        spark,
        [make_staging_row(**dict(zip(COLUMNS.split(), row))) for row in CATALOGUE],
    )


@pytest.fixture(scope="module")
def star(staging):
    return star_schema(staging, RUN_TIME)


def test_album_attributes_come_from_earliest_track(star):
    assert rows_of(star.albums, *ALBUM_KEY, "label", "genre", "release_date") == [
        ("X", "A", "L2", "Pop", JANUARY),
        ("X", "B", "L3", "Pop", JANUARY),
        ("Y", "B", "L3", "Jazz", MARCH),
        ("Z", "C", "L4", "Pop", APRIL),
    ]


def test_daily_mart(star):
    assert rows_of(
        marts.daily_top_artists(star.fact, star.artists).drop("artist_id")
    ) == [
        (JANUARY, "A", 300, Decimal("77.50"), 2, 2, 1),
        (JANUARY, "B", 300, 60, 1, 1, 1),
        (JANUARY, "C", 50, 50, 1, 0, 3),
        (MARCH, "A", 600, 70, 1, 1, 1),
        (MARCH, "B", 0, 40, 1, 1, 2),
        (APRIL, "B", 10, 41, 1, 1, 2),
        (APRIL, "C", 200, 55, 1, 1, 1),
    ]


def test_daily_mart_shuffles_each_fact_and_aggregate_row_once(spark, warehouse):
    build.build_star(warehouse, generate_tracks_df(spark, 8000), RUN_TIME)
    stored_star = build.read_star(warehouse)
    mart_df = marts.daily_top_artists(stored_star.fact, stored_star.artists)
    with traffic(spark) as metrics:
        assert len(mart_df.collect()) == 8000
    assert metrics["shuffled"] <= 2 * 8000


def test_distinct_counts_ignore_duplicates_and_nulls_regardless_of_skew(
    spark, cluster_plans
):
    keys = [
        ("T1", "TH"),
        ("T1", "US"),
        ("T2", "US"),
        ("T3", None),
        (None, None),
        ("T1", "TH"),
    ]
    rows = [
        make_staging_row(track_id, country=country, artist_name=artist)
        for artist in ["Ordinary", *["Hot"] * 9]
        for track_id, country in keys
    ]
    rows.append(make_staging_row(None, country=None, artist_name="Blank"))
    star = star_schema(make_staging_df(spark, rows), RUN_TIME)
    mart_df = marts.daily_top_artists(star.fact, star.artists)
    assert rows_of(
        mart_df, "artist_name", "total_streams", "track_count", "country_reach"
    ) == [
        ("Blank", 1000, 0, 0),
        ("Hot", 54000, 3, 2),
        ("Ordinary", 6000, 3, 2),
    ]


def test_genre_growth_skips_missing_months_and_zero_baselines(star):
    assert reports.genre_growth(marts.monthly_genre_trends(star.fact)).collect() == [
        ("2023-04", "Pop", 200, Decimal("95.24"), Decimal("-66.67")),
        ("2023-04", "Jazz", 10, Decimal("4.76"), None),
        ("2023-03", "Pop", 600, 100, 50),
        ("2023-03", "Jazz", 0, 0, None),
        ("2023-01", "Pop", 400, Decimal("66.67"), None),
        ("2023-01", "Rock", 200, Decimal("33.33"), None),
    ]


def test_computed_surrogate_keys_match_dimension_lookups(spark, awkward_dir):
    tracks_df = staged_tracks(spark, awkward_dir)
    star = star_schema(tracks_df, RUN_TIME)
    joined_df = left_lookup(
        tracks_df, star.artists.select("artist_name", "artist_id"), ["artist_name"]
    )
    joined_df = left_lookup(
        joined_df, star.albums.select(*ALBUM_KEY, "album_id"), ALBUM_KEY
    )
    keys = ("track_id", "artist_id", "album_id")
    assert_same_rows(star.fact.select(*keys), joined_df.select(*keys))


def test_reports_reflect_artists_missing_from_dimension(star):
    incomplete_star = replace(star, artists=star.artists.filter("artist_name <> 'A'"))
    assert reports.fk_match_rate(
        incomplete_star.fact, incomplete_star.artists
    ).collect() == [(8, 5, Decimal("62.50"))]
    top_tracks = reports.top_tracks(incomplete_star, 2).collect()
    assert [(row.artist_name, row.stream_count) for row in top_tracks] == [
        ("B", 300),
        ("C", 200),
    ]


def test_fact_files_are_sorted_and_date_range_prunes_year_partitions(
    spark, awkward_dir, warehouse
):
    fact_df = star_schema(staged_tracks(spark, awkward_dir), RUN_TIME).fact
    warehouse.fact_streams.replace(fact_df)
    stored_files = list(
        Path(warehouse.fact_streams.path).glob("release_year=*/*/*.parquet")
    )
    assert stored_files
    for file in stored_files:
        keys = pq.ParquetFile(file).read(["release_date", "artist_id"])
        sort_order = [(name, "ascending") for name in keys.column_names]
        assert keys == keys.sort_by(sort_order, null_placement="at_start")

    filtered_df = build.read_facts_released_between(
        warehouse, date(2023, 1, 2), date(2023, 12, 31)
    )
    assert {Path(file).parents[1].name for file in filtered_df.inputFiles()} == {
        "release_year=2023"
    }
    assert_same_rows(
        filtered_df,
        fact_df.filter("release_date BETWEEN '2023-01-02' AND '2023-12-31'"),
    )


def test_catalog_tables_reflect_rebuild(spark, staging, warehouse):
    query = "SELECT release_year, count(*) FROM {core}.fact_streams GROUP BY 1"
    build.build_all_layers(warehouse, staging, RUN_TIME)
    assert catalog.run_sql(warehouse, query).collect() == [(2023, 8)]
    assert_same_rows(
        catalog.read_catalog_table(warehouse, catalog.TYPED_VIEW), typed_tracks(staging)
    )

    build.build_all_layers(
        warehouse,
        make_staging_df(spark, [make_staging_row(release_date=None)]),
        RUN_TIME,
    )
    assert catalog.run_sql(warehouse, query).collect() == [(None, 1)]
    assert catalog.read_catalog_table(warehouse, "daily_top_artists").count() == 1
    assert catalog.read_catalog_table(warehouse, catalog.TYPED_VIEW).count() == 1


def test_register_tables_rejects_namespace_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    catalog.register_tables(warehouse)
    with pytest.raises(ValueError, match="already belongs to"):
        catalog.register_tables(
            Warehouse(spark, str(tmp_path / "other"), warehouse.namespace)
        )


def test_merge_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    old_date = date(1990, 1, 1)
    unchanged_date = date(2000, 1, 1)
    new_date = date(2010, 1, 1)
    unchanged_row = make_staging_row("kept", release_date=unchanged_date)
    initial_rows = [
        unchanged_row,
        make_staging_row("moved", release_date=old_date, country=None),
        make_staging_row("gone"),
        make_staging_row("gone"),
    ]
    updated_fields = {"release_date": new_date, "country": None, "artist_name": "New"}
    changes = [
        make_change_row(1, 5, "moved", **updated_fields),
        make_change_row(2, 4, "moved", country=None, op="delete"),
        make_change_row(3, 1, "gone"),
        make_change_row(4, 1, "gone", op="delete"),
        make_change_row(5, 1, "unknown", op="delete"),
    ]
    build.build_all_layers(warehouse, make_staging_df(spark, initial_rows), RUN_TIME)
    untouched_files = warehouse.fact_streams.read_partitions([2000]).inputFiles()

    def merge_and_refresh():
        incremental.merge_into_fact(
            warehouse, make_changes_df(spark, changes), RUN_TIME
        )
        return incremental.refresh_daily_mart(warehouse)

    assert merge_and_refresh() == [old_date, new_date, JANUARY]
    rebuilt = star_schema(
        make_staging_df(
            spark, [unchanged_row, make_staging_row("moved", **updated_fields)]
        ),
        RUN_TIME,
    )
    assert_same_rows(warehouse.fact_streams.read(), rebuilt.fact)
    assert_same_rows(
        build.read_daily_mart(warehouse),
        marts.daily_top_artists(rebuilt.fact, rebuilt.artists),
    )
    assert (
        warehouse.fact_streams.read_partitions([2000]).inputFiles() == untouched_files
    )
    assert (
        run_integrity_tests(build.read_star(warehouse)).filter("NOT passed").collect()
        == []
    )

    snapshot = read_warehouse_rows(warehouse)
    merge_and_refresh()
    assert read_warehouse_rows(warehouse) == snapshot


def test_single_key_change_rewrites_one_file_in_year_partition(spark, warehouse):
    tables = (warehouse.fact_streams, warehouse.daily_top_artists)
    with session_settings(spark, SIXTEEN_PARTITIONS_CONF):
        build.build_star(warehouse, generate_tracks_df(spark, 8000), RUN_TIME)
        build.build_marts(warehouse)
    files_before = [set(table.read().inputFiles()) for table in tables]
    with traffic(spark) as metrics:
        incremental.merge_into_fact(
            warehouse, make_changes_df(spark, [make_change_row(1, 1, "T7")]), RUN_TIME
        )
    incremental.refresh_daily_mart(warehouse)
    for table, old_files in zip(tables, files_before):
        assert (len(old_files), len(old_files - set(table.read().inputFiles()))) == (
            16,
            1,
        )
        assert table.read().count() == 8000
    assert 0 < max(metrics.values()) < 1000


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffles_per_row"),
    # Without broadcast, the fact keys and both dimensions are shuffled once and fact rows twice.
    [(1_000_000, 0), (20_000, 1), (0, 5)],
    ids=["keys fit", "only places fit", "nothing fits"],
)
def test_merge_shuffles_existing_rows_only_when_required(
    spark, warehouse, broadcast_bytes, shuffles_per_row
):
    row_count = 30_000
    build.build_star(warehouse, generate_tracks_df(spark, row_count), RUN_TIME)
    changes = [
        make_change_row(n, 1, f"T{n}", stream_count=7) for n in range(0, row_count, 60)
    ]
    settings = {MAX_BROADCAST_SETTING: str(broadcast_bytes)}
    with session_settings(spark, CLUSTER_PLAN_CONF | settings), traffic(
        spark
    ) as metrics:
        incremental.merge_into_fact(
            warehouse, make_changes_df(spark, changes), RUN_TIME
        )
    assert metrics["shuffled"] < (shuffles_per_row + 0.75) * row_count
    merged_rows = (
        warehouse.fact_streams.read().select("track_id", "stream_count").collect()
    )
    assert sorted(merged_rows) == sorted(
        (f"T{n}", 1000 if n % 60 else 7) for n in range(row_count)
    )


def test_merging_out_of_order_batches_matches_single_merge(
    spark, awkward_dir, warehouse
):
    changes = read_rows(awkward_dir, "track_changes")
    random.Random(4).shuffle(changes)
    build.build_star(warehouse, staged_tracks(spark, awkward_dir), RUN_TIME)
    for batch_index in range(3):
        incremental.merge_into_fact(
            warehouse,
            make_changes_df(spark, changes[batch_index::3]),
            DEFAULT_MERGE_TIME,
        )
    expected = run_in_duckdb(load_specification(jobs.upsert_fact_streams), awkward_dir)
    assert_same_table(warehouse.fact_streams.read(), expected)


def test_stale_update_to_deleted_track_is_ignored_until_full_rebuild(spark, warehouse):
    def merge_and_read(*changes) -> list[tuple]:
        incremental.merge_into_fact(
            warehouse, make_changes_df(spark, changes), RUN_TIME
        )
        return rows_of(warehouse.fact_streams.read(), "stream_count")

    stale_update = make_change_row(2, 1, stream_count=7)
    build.build_star(warehouse, make_staging_df(spark, [make_staging_row()]), RUN_TIME)
    assert (
        merge_and_read(make_change_row(1, 5, op="delete"))
        == merge_and_read(stale_update)
        == []
    )
    build.build_star(warehouse, make_staging_df(spark, [make_staging_row()]), RUN_TIME)
    assert merge_and_read(stale_update) == [(7,)]


@pytest.mark.parametrize("column", ["album_id", "artist_id"])
def test_lookup_by_id_scans_at_most_two_of_sixteen_files(spark, warehouse, column):
    fact_df = star_schema(generate_tracks_df(spark, 800), RUN_TIME).fact
    lookup = FactLookup(warehouse, column)
    with session_settings(spark, SIXTEEN_PARTITIONS_CONF):
        lookup.replace(fact_df.union(fact_df))
    assert len(lookup.table.read().inputFiles()) == 16
    for row in fact_df.take(3):
        matched_df = lookup.rows_of([row[column]] * 2)
        assert matched_df.collect() == [row] * 2 and len(matched_df.inputFiles()) <= 2
    assert lookup.rows_of(["unknown"]).collect() == lookup.rows_of([]).collect() == []


def test_dimension_upserts_are_idempotent(spark, star, warehouse):
    changes_df = make_changes_df(
        spark,
        [
            make_change_row(1, 1, artist_name="A", album_name="X", label=None),
            make_change_row(2, 1, "T2"),
        ],
    )
    build.store_dimensions(warehouse, star)
    snapshots = []
    for _ in range(2):
        incremental.upsert_artists(warehouse, changes_df, DEFAULT_MERGE_TIME)
        incremental.upsert_albums(warehouse, changes_df, DEFAULT_MERGE_TIME)
        snapshots.append(read_warehouse_rows(warehouse))
    assert snapshots[0] == snapshots[1]
    assert rows_of(warehouse.dim_album.read().filter("artist_name = 'A'"), "label") == [
        (None,)
    ]


def test_append_skips_late_arrivals_and_preserves_existing_files(spark, warehouse):
    first_batch_df = make_staging_df(
        spark, [make_staging_row("T1", release_date=MARCH)]
    )
    second_batch_df = make_staging_df(
        spark,
        [
            make_staging_row(str(day), release_date=day, artist_name="New")
            for day in (JANUARY, MARCH, APRIL)
        ],
    )
    incremental.append_new_releases(warehouse, first_batch_df, RUN_TIME)
    first_batch_files = set(warehouse.fact_streams.read().inputFiles())
    for _ in range(2):
        incremental.append_new_releases(warehouse, second_batch_df, RUN_TIME)
    assert rows_of(warehouse.fact_streams.read(), "track_id") == [
        (str(APRIL),),
        ("T1",),
    ]
    assert rows_of(warehouse.dim_artist.read(), "artist_name") == [
        ("Artist",),
        ("New",),
    ]
    assert first_batch_files < set(warehouse.fact_streams.read().inputFiles())
