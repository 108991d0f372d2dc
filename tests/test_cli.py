"""Tests for the CLI, run in the shared test Spark session."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    make_change_row,
    write_landing_csv,
    make_landing_row,
    make_staging_df,
    make_staging_row,
    write_parquet,
)
from trackmart.cli import REPORTS, main
from trackmart.registry import JOBS
from trackmart.schemas import TRACK_CHANGES_SCHEMA
from trackmart.sources.tables import MissingTableError
from trackmart.warehouse.build import build_all_layers


def test_corrected_row_can_be_published_and_queried(warehouse, tmp_path, capsys):
    rows = [
        make_landing_row(),
        make_landing_row("T2", artist_name="Headliner", mode="major"),
    ]
    daily_args = [
        "daily",
        write_landing_csv(tmp_path / "landing", RUN_DATE, rows),
        warehouse.root,
        str(RUN_DATE),
    ]
    assert main([*daily_args, "--stop-after", "extract_and_validate"]) == 0
    assert json.loads(capsys.readouterr().out)["rejected_rows"] == 1

    (dead_letter_path,) = Path(warehouse.dead_letter.partition_path(RUN_DATE)).glob(
        "*.csv"
    )
    corrected_path = tmp_path / "corrected.csv"
    corrected_path.write_text(dead_letter_path.read_text().replace("major", "1"))
    assert main([*daily_args, "--corrected", str(corrected_path)]) == 0
    assert json.loads(capsys.readouterr().out)["fact_rows"] == 2
    assert (
        main(
            ["sql", warehouse.root, "SELECT artist_name FROM {marts}.daily_top_artists"]
        )
        == 0
    )
    assert "Headliner" in capsys.readouterr().out


def test_failed_quality_check_returns_nonzero_exit_code(warehouse, tmp_path, caplog):
    landing_path = write_landing_csv(
        tmp_path / "landing", RUN_DATE, [make_landing_row(), make_landing_row()]
    )
    assert main(["daily", landing_path, warehouse.root, str(RUN_DATE)]) == 1
    assert "DQ FAILED [duplicate_track_ids]" in caplog.text


def test_job_writes_to_warehouse_and_output_path(
    spark, sample_dir, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "job",
                "dim_artist",
                sample_dir,
                "--warehouse",
                warehouse.root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).count()
        == warehouse.dim_artist.read().count()
        > 0
    )


def test_play_totals_report_shows_stale_downstream_layers(spark, warehouse, tmp_path):
    build_all_layers(warehouse, make_staging_df(spark, []), RUN_TIME)
    warehouse.staging.replace(make_staging_df(spark, [make_staging_row()]))
    output_path = str(tmp_path / "totals")
    assert main(["report", warehouse.root, "play_totals", "--output", output_path]) == 0
    assert spark.read.parquet(output_path).collect() == [(2023, 1000, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("name", REPORTS)
def test_report_raises_when_warehouse_is_missing(warehouse, name):
    with pytest.raises(MissingTableError):
        main(["report", warehouse.root, name])


def test_merge_propagates_to_reports(spark, warehouse, tmp_path, capsys):
    build_all_layers(warehouse, make_staging_df(spark, [make_staging_row()]), RUN_TIME)
    changes_path = tmp_path / "changes.parquet"
    write_parquet(
        changes_path, [make_change_row(1, 1, stream_count=424242)], TRACK_CHANGES_SCHEMA
    )
    assert main(["merge", warehouse.root, str(changes_path), "2026-05-16"]) == 0

    updated_reports = set()
    for name in REPORTS:
        assert main(["report", warehouse.root, name]) == 0
        if "424242" in capsys.readouterr().out:
            updated_reports.add(name)
    assert updated_reports == {
        "top_tracks",
        "top_artists",
        "genre_growth",
        "play_totals",
    }


def test_rejects_unsupported_job_option(sample_dir):
    with pytest.raises(SystemExit, match="fk_match_rate takes no run_time"):
        main(["job", "fk_match_rate", sample_dir, "--date", "2026-05-16"])


def test_jobs_command_lists_all_registered_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
