"""Test physical plan properties that matter at scale but are not visible in query results."""

import pytest

from tests.builders import RUN_DATE, RUN_TIME, write_landing_csv, make_landing_row
from tests.traffic import get_physical_plan
from trackmart.registry import JOBS
from trackmart.sources.inputs import landing_tracks, staged_tracks
from trackmart.sources.landing import find_drop_path, parse_drop, read_landing_csv
from trackmart.validation.routing import loadable_tracks
from trackmart.warehouse.star import album_dimension, stream_facts


def test_fact_table_is_built_without_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        stream_facts(staged_tracks(spark, sample_dir), RUN_TIME)
    )


def test_validation_runs_each_rule_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(loadable_tracks(landing_tracks(spark, sample_dir)))
    assert plan.count("tempo is not numeric") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_downstream_reads_do_not_reparse_csv_files(spark, tmp_path):
    records_df = read_landing_csv(
        spark,
        write_landing_csv(
            tmp_path,
            RUN_DATE,
            [make_landing_row(), make_landing_row(track_name="a\nb")],
        ),
    )
    assert len(records_df.collect()) == 2
    assert not any(
        node in get_physical_plan(records_df)
        for node in ("FileScan text", "from_csv", "hashpart")
    )


def test_parsed_file_stores_path_once_per_split(spark, tmp_path):
    landing_dir = write_landing_csv(
        tmp_path / "landing", RUN_DATE, [make_landing_row(f"T{n}") for n in range(5)]
    )
    parsed = parse_drop(
        spark, find_drop_path(spark, landing_dir, RUN_DATE), str(tmp_path / "parsed")
    )
    lines_df = spark.read.parquet(f"{parsed.folder}/lines")
    assert lines_df.filter("path IS NOT NULL OR location IS NOT NULL").count() == 1
    assert parsed.records().filter("location LIKE '%/landing/%'").count() == 6


def test_album_deduplication_uses_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        album_dimension(staged_tracks(spark, sample_dir), RUN_TIME)
    )
    assert (
        "SortAggregate" not in plan
        and "WindowGroupLimit" in plan.partition("Exchange")[2]
    )


def test_validation_outcomes_are_counted_in_single_scan(spark, sample_dir):
    assert (
        get_physical_plan(JOBS["tracks_per_outcome"](spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(JOBS["label_rosters"](spark, sample_dir))
    assert "PushedFilters: [IsNotNull(label), IsNotNull(artist_name)]" in plan
    assert "ReadSchema: struct<artist_name:string,label:string>" in plan


@pytest.mark.parametrize("name", ["audit_sample", "top_tracks_per_market"])
def test_window_group_limits_apply_before_shuffle(spark, sample_dir, name):
    plan_lines = get_physical_plan(JOBS[name](spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_market_overlap",
        "genre_calendar_trends",
        "market_genre_affinity",
        "similar_artist_names",
        "similar_tracks",
    ],
)
def test_pairwise_jobs_avoid_cross_joins(spark, larger_sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, larger_sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_cube_does_not_expand_distinct_values_per_grouping_set(spark, sample_dir):
    plan_lines = get_physical_plan(JOBS["streams_cube"](spark, sample_dir)).splitlines()
    grouping_aggregates = [
        line for line in plan_lines if "Aggregate" in line and "rolled_up" in line
    ]
    assert grouping_aggregates
    assert not any(
        "track_id" in line or "artist_name" in line for line in grouping_aggregates
    )
