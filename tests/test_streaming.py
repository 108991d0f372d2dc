"""Tests that streaming results are independent of batching, arrival order, restarts and crashes."""

import itertools
import os
import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    RUN_TIME,
    make_change_row,
    make_changes_df,
    generate_tracks_df,
    read_rows,
    make_staging_df,
    write_parquet,
)
from tests.compare import assert_same_table, rows_of, run_in_duckdb
from tests.together import run_checks_concurrently
from tests.traffic import traffic
from trackmart.clock import DEFAULT_BUILD_TIME
from trackmart.sources.inputs import INPUT_SCHEMAS, staged_tracks, stream_input
from trackmart.specifications import load_specification
from trackmart.streaming import jobs
from trackmart.streaming.current_state import CurrentTracks, LiveGenreTrends
from trackmart.streaming.enrichment import ChangeEnricher
from trackmart.streaming.landing import LandingValidator
from trackmart.streaming.monitor import QualityMonitor
from trackmart.streaming.plays import PlayGains, TrendingArtists
from trackmart.warehouse import build
from trackmart.warehouse.store import Warehouse

STREAMS = {
    jobs.stream_validate_landing: LandingValidator,
    jobs.stream_apply_changes: partial(CurrentTracks, max_deltas=1),
    jobs.stream_genre_trends: partial(LiveGenreTrends, max_deltas=1),
    jobs.stream_enrich_changes: ChangeEnricher,
    jobs.stream_quality_monitor: QualityMonitor,
    jobs.stream_play_gains: PlayGains,
    jobs.stream_trending_artists: TrendingArtists,
}
JOBS_REQUIRING_STAR_SCHEMA = (jobs.stream_genre_trends, jobs.stream_enrich_changes)


def fail_before_commit(job):
    """Patch a job to fail after writing a micro-batch but before Spark commits it."""
    apply_batch = job.apply_batch

    def apply_and_crash(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise OSError("power cut")

    job.apply_batch = apply_and_crash
    return job


def check_in_shuffled_batches(spark, awkward_dir, folder, ready_made):
    input_dir = folder / ready_made.__name__
    warehouse = Warehouse(spark)
    source = (
        "landing_tracks"
        if ready_made is jobs.stream_validate_landing
        else "track_changes"
    )
    rows = read_rows(awkward_dir, source)
    random.Random(11).shuffle(rows)
    if ready_made in JOBS_REQUIRING_STAR_SCHEMA:
        build.build_star(
            warehouse, staged_tracks(spark, awkward_dir), DEFAULT_BUILD_TIME
        )
        build.build_monthly_mart(warehouse, warehouse.fact_streams.read())

    # The last batch is tiny so that most of the existing state must be carried over.
    for batch_index, batch_rows in enumerate([rows[:150], rows[150:-3], rows[-3:]]):
        file = input_dir / f"{source}.parquet" / f"{batch_index}.parquet"
        write_parquet(file, batch_rows, INPUT_SCHEMAS[source])
        backdated_mtime = file.stat().st_mtime - batch_index * 30 * 86_400
        os.utime(file, (backdated_mtime, backdated_mtime))
        stream_df = stream_input(spark, str(input_dir), source)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                fail_before_commit(STREAMS[ready_made](warehouse)).catch_up(stream_df)
        else:
            result_df = STREAMS[ready_made](warehouse).catch_up(stream_df)
    assert_same_table(
        result_df, run_in_duckdb(load_specification(ready_made), awkward_dir)
    )


@pytest.fixture(scope="module")
def in_shuffled_batches(request, spark, awkward_dir, tmp_path_factory):
    check = partial(
        check_in_shuffled_batches, spark, awkward_dir, tmp_path_factory.mktemp("feed")
    )
    return run_checks_concurrently(request, "job", check)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_batches_match_specification_after_crash(in_shuffled_batches, job):
    in_shuffled_batches[job].result()


@pytest.fixture(scope="module")
def with_a_large_state(request, spark):
    def check(job_class):
        warehouse = Warehouse(spark)
        tracks_df = generate_tracks_df(spark, 5000)
        build.build_star(warehouse, tracks_df, DEFAULT_BUILD_TIME)
        job = job_class(warehouse)
        track_index = F.expr("bigint(substring(track_id, 2))")
        initial_changes_df = tracks_df.withColumn(
            "nth", F.explode(F.lit([0, 1]))
        ).withColumns(
            {
                "change_id": 10 + 2 * track_index + F.col("nth"),
                "op": F.lit("update"),
                "changed_at": F.lit(RUN_TIME - timedelta(hours=1)),
                "stream_count": track_index * F.col("nth"),
            }
        )
        job.apply_batch(initial_changes_df, 0)
        with traffic(spark) as metrics:
            job.apply_batch(
                make_changes_df(
                    spark, [make_change_row(n, n, f"T{n}") for n in range(3)]
                ),
                1,
            )
        assert 0 < metrics["shuffled"] < 500 and 0 < metrics["written"] < 100

    return run_checks_concurrently(request, "kind", check)


@pytest.mark.parametrize(
    "kind", [CurrentTracks, LiveGenreTrends, ChangeEnricher, PlayGains, TrendingArtists]
)
def test_small_batch_does_not_shuffle_or_rewrite_full_state(with_a_large_state, kind):
    with_a_large_state[kind].result()


def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(spark, warehouse):
    job = CurrentTracks(warehouse, max_deltas=1)
    batches = [
        [make_change_row(1, 9, "kept"), make_change_row(2, 9, "gone", op="delete")],
        [],
        [make_change_row(3, 1, "kept"), make_change_row(4, 1, "gone")],
    ]
    for batch_id, changes in enumerate(batches):
        job.apply_batch(make_changes_df(spark, changes), batch_id)
        assert rows_of(job.result(), "track_id", "change_id") == [("kept", 1)]


def test_late_reading_corrects_next_gain_without_rewriting_earlier_files(
    spark, warehouse
):
    job = TrendingArtists(warehouse)
    job.apply_batch(
        make_changes_df(
            spark,
            [
                make_change_row(1, 0, stream_count=10),
                make_change_row(2, 120, stream_count=50),
            ],
        ),
        0,
    )
    first_batch_files = job.gains.table.read().inputFiles()

    job.apply_batch(
        make_changes_df(spark, [make_change_row(3, 48, stream_count=45)]), 1
    )
    assert rows_of(job.gains.read(), "change_id", "plays_gained") == [
        (1, None),
        (2, 5),
        (3, 35),
    ]
    assert [
        gain for _, gain in rows_of(job.result(), "window_start", "plays_gained")
    ] == [35] * 4 + [5] * 4
    assert job.gains.table.read_partitions([0]).inputFiles() == first_batch_files
    assert rows_of(job.gains.table.read_partitions([1]), "change_id") == [(2,), (3,)]


def test_unranked_artist_enters_chart_when_top_artists_gains_decrease(spark, warehouse):
    job = TrendingArtists(warehouse, chart_size=1)
    change_ids = itertools.count()

    def apply_and_get_top_artists(
        batch_id: int, *readings: tuple[str, int]
    ) -> set[tuple]:
        changes = [
            make_change_row(
                next(change_ids), 1, artist, artist_name=artist, stream_count=count
            )
            for artist, count in readings
        ]
        for _ in range(2):
            job.apply_batch(make_changes_df(spark, changes), batch_id)
        return set(rows_of(job.result(), "artist_name", "plays_gained"))

    assert apply_and_get_top_artists(
        0, ("A", 0), ("B", 0), ("C", 0), ("A", 9), ("B", 5)
    ) == {("A", 9)}
    assert apply_and_get_top_artists(1, ("C", 9)) == {("A", 9), ("C", 9)}
    assert apply_and_get_top_artists(2, ("A", 1), ("C", 2)) == {("B", 5)}


def test_late_reading_corrects_gains_in_compacted_batches(spark, warehouse):
    job = PlayGains(warehouse, max_deltas=1)
    readings = [(0, 10), (4 * 24, 50), (2 * 24, 30), (4 * 24 + 1, 51), (8 * 24, 60)]
    for batch_id, (hour, count) in enumerate(readings):
        job.apply_batch(
            make_changes_df(
                spark, [make_change_row(batch_id, hour, stream_count=count)]
            ),
            batch_id,
        )
    partition_dirs = {Path(file).parent.name for file in job.result().inputFiles()}
    assert partition_dirs == {"batch_id=3", "batch_id=4"}
    gains = rows_of(job.result(), "change_id", "plays_gained")
    assert gains == [(0, None), (1, 20), (2, 20), (3, 1), (4, 9)]


def test_unknown_artist_change_is_emitted_and_recorded_as_unmatched_once(
    spark, warehouse
):
    build.build_star(warehouse, make_staging_df(spark, []), DEFAULT_BUILD_TIME)
    job = ChangeEnricher(warehouse)
    for batch_id in range(2):
        job.apply_batch(
            make_changes_df(
                spark, [make_change_row(1, 0), make_change_row(2, 0, op="delete")]
            ),
            batch_id,
        )
    assert rows_of(job.result(), "change_id", "artist_id") == [(1, None)]
    assert rows_of(job.unknown_artists.read(), "change_id", "artist_name") == [
        (1, "Artist")
    ]
