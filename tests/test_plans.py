"""Test the daily pipeline and the other load jobs. The invalid rows are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    build_csv_text,
    write_landing_csv,
    make_landing_df,
    make_landing_row,
    make_staging_df,
    make_staging_row,
)
from tests.compare import rows_of, read_warehouse_rows
from trackmart.plans import backfill, daily, intake
from trackmart.plans.journal import RunJournal
from trackmart.plans.supplier_files import SupplierIngest
from trackmart.quality.gate import QualityGateError
from trackmart.schemas import CORRECTED_TRACKS_SCHEMA, TRACK_COLUMNS
from trackmart.sources.tables import create_local_dataframe
from trackmart.warehouse.catalog import read_catalog_table
from trackmart.warehouse.store import Warehouse

EARLIER = date(2026, 5, 14)
LATER = date(2026, 5, 16)
LANDING_ROWS = [
    make_landing_row("T1", track_name=' a,"b"\nc ', release_date="15/01/2023"),
    make_landing_row("T2", artist_name="Other", album_name=None, stream_count="5"),
    make_landing_row("T3", popularity="150"),
    "T4,too short",
]


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory) -> str:
    landing_path = tmp_path_factory.mktemp("landing")
    write_landing_csv(
        landing_path, EARLIER, [make_landing_row("OLD", release_date="1999-01-01")]
    )
    write_landing_csv(
        landing_path, LATER, [make_landing_row("T1"), make_landing_row("T1")]
    )
    return write_landing_csv(landing_path, RUN_DATE, LANDING_ROWS)


@pytest.fixture(scope="module")
def finished(spark, landing_dir) -> Warehouse:
    """Return a warehouse populated by one uninterrupted daily run."""
    warehouse = Warehouse(spark)
    daily.run_daily(spark, landing_dir, warehouse.root, RUN_DATE)
    return warehouse


@pytest.fixture
def run(spark, landing_dir, warehouse):
    def run_pipeline(run_date=RUN_DATE, **options):
        daily.run_daily(spark, landing_dir, warehouse.root, run_date, **options)

    return run_pipeline


def test_daily_run_publishes_valid_rows_and_records_rejected_rows(
    finished, landing_dir
):
    report = daily.build_run_report(finished, RUN_DATE)
    assert list(report.values()) == [
        RUN_DATE,
        4,
        2,
        2,
        2,
        None,
        2,
        1,
        2,
        2,
        1,
        1005,
        True,
    ]
    assert rows_of(
        read_catalog_table(finished, "fact_streams"), "track_name", "loaded_at"
    ) == [
        (' a,"b"\nc ', RUN_TIME),
        ("Song", RUN_TIME),
    ]
    assert rows_of(
        finished.dead_letter.read(), "error_reason", "ingestion_timestamp"
    ) == [
        ("malformed row", RUN_TIME),
        ("popularity out of range (0-100): 150.0", RUN_TIME),
    ]
    assert rows_of(finished.malformed.read()) == [("T4,too short", RUN_DATE)]
    assert rows_of(finished.archive.read(), "track_id", "release_date", "run_date")[
        0
    ] == (
        "T1",
        "15/01/2023",
        "20260515",
    )
    assert finished.archive.read().count() == len(LANDING_ROWS)
    assert finished.cleansed.partition_names() == []
    assert Path(landing_dir, f"drop_date={RUN_DATE}", "tracks.csv").exists()


def test_rerun_is_idempotent_and_failed_quality_gate_blocks_publishing(
    run, warehouse, finished
):
    run()
    run()
    assert read_warehouse_rows(warehouse) == read_warehouse_rows(finished)

    alerts = []
    with pytest.raises(QualityGateError):
        run(
            LATER,
            on_failure=lambda task, run_date, error: alerts.append((task, run_date)),
        )
    assert alerts == [("quality_gate", LATER)]
    before = read_warehouse_rows(finished)
    after = read_warehouse_rows(warehouse)
    assert {name for name in after if after[name] != before[name]} == {
        "cleansed",
        "staging",
    }


def test_refresh_overwrites_earlier_drops_and_reports_each_run(
    spark, landing_dir, warehouse, finished
):
    reports_df = daily.refresh_warehouse(spark, landing_dir, warehouse.root)
    assert rows_of(
        reports_df, "drop_date", "failed_check", "fact_rows", "archived"
    ) == [
        (EARLIER, None, 1, True),
        (RUN_DATE, None, 2, True),
        (LATER, "duplicate_track_ids", 2, False),
    ]
    assert rows_of(read_catalog_table(warehouse, "fact_streams")) == rows_of(
        read_catalog_table(finished, "fact_streams")
    )
    assert warehouse.archive.partition_names() == ["20260514", "20260515"]


def test_resume_skips_completed_tasks_and_matches_uninterrupted_run(
    run, warehouse, finished
):
    files = set()
    for task in daily.TASKS:
        run(resume=True, stop_after=task)
        assert list(RunJournal(warehouse, RUN_DATE).outcomes)[-1] == task
        assert warehouse.archive.exists() == (task == "archive")
        files_before, files = files, set(Path(warehouse.root).rglob("*.parquet"))
        cleaned_dirs = {str(file.parents[1]) for file in files_before - files}
        working_dir = intake.parsed_folder(warehouse, RUN_DATE)
        assert cleaned_dirs == ({working_dir} if task == "archive" else set())
    assert read_warehouse_rows(warehouse) == read_warehouse_rows(finished)


@pytest.mark.parametrize("stop", ["load_staging", "quality_gate"])
def test_resume_validates_staging_against_recorded_row_count(
    spark, run, warehouse, stop
):
    run(stop_after=stop)
    warehouse.staging.replace(make_staging_df(spark, [make_staging_row()]))
    with pytest.raises(QualityGateError, match=r"expected 2\) — got 1"):
        run(resume=True)
    assert not warehouse.fact_streams.exists()


def test_resume_reloads_staging_truncated_by_run_with_no_valid_rows(
    spark, run, warehouse, tmp_path
):
    run(stop_after="quality_gate")
    invalid_landing_dir = write_landing_csv(
        tmp_path / "landing", LATER, [make_landing_row("")]
    )
    daily.run_daily(
        spark, invalid_landing_dir, warehouse.root, LATER, stop_after="load_staging"
    )
    run(resume=True, stop_after="star_schema")
    assert rows_of(warehouse.fact_streams.read(), "track_id") == [("T1",), ("T2",)]


def test_undated_drop_stays_pending_only_until_published(spark, warehouse, tmp_path):
    (landing_path := tmp_path / "landing").mkdir()
    run_dates = [date(2026, 6, day) for day in range(1, 6)]
    alerts = []

    def publish_drop(run_date: date) -> tuple:
        options = {"on_failure": lambda task, run_date, error: alerts.append(run_date)}
        report = daily.publish_pending_drop(
            spark, str(landing_path), warehouse.root, run_date, **options
        )
        return tuple(report[name] for name in daily.DELIVERY_REPORT_SCHEMA.names[1:])

    assert publish_drop(run_dates[0]) == ("no_delivery", None, None, 0, 0)
    (landing_path / "tracks.csv").write_text(
        build_csv_text([make_landing_row(), make_landing_row()])
    )
    assert (
        publish_drop(run_dates[1])
        == publish_drop(run_dates[2])
        == ("gate_failed", 2, None, 0, 0)
    )
    (landing_path / "tracks.csv").write_text(
        build_csv_text([make_landing_row(), make_landing_row("")])
    )
    assert publish_drop(run_dates[3]) == ("published", 1, run_dates[3], 1, 2)
    published_rows = read_warehouse_rows(warehouse)
    assert publish_drop(run_dates[4]) == ("no_delivery", None, run_dates[3], 1, 2)
    assert read_warehouse_rows(warehouse) == published_rows and alerts == [
        *run_dates[:3],
        run_dates[4],
    ]


def test_archive_uses_parsed_records_without_rereading_source_files(
    spark, warehouse, tmp_path
):
    landing_path = write_landing_csv(
        tmp_path / "landing", RUN_DATE, [make_landing_row("judged")]
    )
    daily.run_daily(
        spark, landing_path, warehouse.root, RUN_DATE, stop_after="extract_and_validate"
    )
    write_landing_csv(
        tmp_path / "landing", RUN_DATE, [make_landing_row("delivered later")]
    )
    for _ in range(2):
        daily.DailyRun(warehouse, landing_path, RUN_DATE).archive()
        assert rows_of(warehouse.archive.read(), "track_id") == [("judged",)]


def test_resume_reloads_staging_overwritten_by_another_run_date(run, warehouse):
    run(stop_after="quality_gate")
    run(EARLIER, stop_after="load_staging")
    run(resume=True, stop_after="star_schema")
    assert rows_of(warehouse.fact_streams.read(), "track_id") == [("T1",), ("T2",)]


def test_task_is_retried_after_transient_failure(run, warehouse, monkeypatch):
    original_load, attempts = intake.load_staging, []

    def flaky_load(*args):
        attempts.append(args)
        if len(attempts) == 1:
            raise OSError("storage hiccup")
        return original_load(*args)

    monkeypatch.setattr(intake, "load_staging", flaky_load)
    run(stop_after="load_staging")
    assert len(attempts) == warehouse.staging.read().count() == 2


def test_exhausted_retries_report_task_name_and_run_date(run, warehouse, caplog):
    missing_date = date(2020, 1, 1)
    with pytest.raises(
        daily.TaskFailedError,
        match="extract_and_validate failed in the run of 2020-01-01",
    ):
        run(missing_date)
    assert [record.levelno for record in caplog.records] == [
        logging.WARNING,
        logging.ERROR,
    ]
    assert RunJournal(warehouse, missing_date).failure["task"] == "extract_and_validate"


def test_archiving_missing_drop_only_logs_warning(warehouse, landing_dir, caplog):
    assert not intake.archive_drop(warehouse, landing_dir, date(2020, 1, 1))
    assert "nothing archived" in caplog.text


def test_empty_csv_outputs_include_header(spark, warehouse, landing_dir):
    def read_partition_files(table, drop_date):
        return [
            file.read_text()
            for file in Path(table.partition_path(drop_date)).glob("*.csv")
        ]

    header = ",".join(TRACK_COLUMNS)
    counts_df = daily.validate_drops(spark, landing_dir, warehouse.root)
    assert rows_of(counts_df)[0] == (EARLIER, 1, 1, 0)
    assert read_partition_files(warehouse.dead_letter, EARLIER) == [
        f"{header},error_reason,ingestion_timestamp\n"
    ]
    intake.write_cleansed(warehouse, make_landing_df(spark, [make_landing_row("")]))
    assert read_partition_files(warehouse.cleansed, RUN_DATE) == [f"{header}\n"]


def test_replay_adds_recovered_rows_to_cleansed_table(spark, warehouse, landing_dir):
    intake.extract_and_validate(warehouse, landing_dir, RUN_DATE)
    audit_fields = {"error_reason": "checked by hand", "ingestion_timestamp": RUN_TIME}
    corrected_df = create_local_dataframe(
        spark,
        [
            make_landing_row("T3", **audit_fields),
            make_landing_row("T4", mode="2", **audit_fields),
        ],
        CORRECTED_TRACKS_SCHEMA,
    )
    intake.replay_rejected(warehouse, warehouse.cleansed.read(), corrected_df)
    assert rows_of(warehouse.cleansed.read(), "track_id") == [("T1",), ("T2",), ("T3",)]
    rejected_df = intake.replay_dead_letter_table(warehouse).read()
    assert rows_of(rejected_df, "track_id", "error_reason") == [
        ("T4", "mode must be 0 or 1: 2.0")
    ]
    assert warehouse.dead_letter.read().count() == 2


def test_backfill_from_archive_overwrites_only_input_dates(spark, warehouse, finished):
    rows = [
        make_landing_row(drop_date=drop_date, stream_count="7")
        for drop_date in (EARLIER, RUN_DATE, LATER)
    ]
    backfill.backfill_genre_trends(warehouse, make_landing_df(spark, rows))
    backfill.backfill_genre_trends(
        warehouse, intake.read_archived_drops(finished, [RUN_DATE])
    )
    backfill.backfill_genre_trends(
        warehouse, make_landing_df(spark, [make_landing_row("", drop_date=LATER)])
    )
    trends_df = backfill.genre_trends_by_run_table(warehouse).read()
    assert rows_of(trends_df, "drop_date", "total_streams") == [
        (EARLIER, 7),
        (RUN_DATE, 1005),
    ]


def test_supplier_files_are_ingested_exactly_once(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    write_landing_csv(
        inbox,
        EARLIER,
        [*LANDING_ROWS, make_landing_row("T5", release_date=str(RUN_DATE))],
        name="a.csv",
    )
    write_landing_csv(
        inbox, RUN_DATE, [make_landing_row()], name="b.csv", header=TRACK_COLUMNS[1:]
    )
    first_report = [("a.csv", True, 5, 1, 2, 2, 1005), ("b.csv", False, 1, 0, 0, 0, 0)]
    for _ in range(2):
        assert rows_of(SupplierIngest(warehouse).ingest(str(inbox))) == first_report

    write_landing_csv(inbox, RUN_DATE, [], name="c.csv")
    (inbox / "d.csv").write_text(build_csv_text([make_landing_row("T9")]))
    job = SupplierIngest(warehouse, undated_as_of=RUN_DATE)
    assert rows_of(job.ingest(str(inbox))) == [
        *first_report,
        ("c.csv", True, 0, 0, 0, 0, 0),
        ("d.csv", True, 1, 0, 1, 0, 1000),
    ]
    assert rows_of(job.staging.read(), "file_name", "track_id") == [
        ("a.csv", "T1"),
        ("a.csv", "T2"),
        ("d.csv", "T9"),
    ]
    assert rows_of(
        job.rejected_rows.read(), "record_number", "error_reason", "record_text"
    )[1] == (
        4,
        "malformed row",
        "T4,too short",
    )
    assert rows_of(job.rejected_files.read(), "file_name", "record_number") == [
        ("b.csv", 0),
        ("b.csv", 1),
    ]


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("order", [(0, 1), (1, 0)], ids=["in order", "last part first"])
def test_multipart_file_is_reassembled_across_ingest_runs(warehouse, tmp_path, order):
    inbox = tmp_path / "in box"
    parts_dir = inbox / f"drop_date={RUN_DATE}" / "file_name=[é].csv"
    parts_dir.mkdir(parents=True)
    text = build_csv_text(
        [
            make_landing_row("T1"),
            make_landing_row("T2", track_name="across\nparts"),
            make_landing_row("T3"),
            make_landing_row(""),
        ]
    )
    parts = text[: text.index("parts")], text[text.index("parts") :]
    job = SupplierIngest(warehouse)
    for part_index in order:
        (parts_dir / f"part-{part_index}").write_text(parts[part_index])
        write_landing_csv(
            inbox,
            RUN_DATE,
            [make_landing_row(f"beside {part_index}")],
            name=f"{part_index}.csv",
        )
        report_df = job.ingest(str(inbox))
    assert rows_of(report_df) == [
        ("0.csv", True, 1, 0, 1, 0, 1000),
        ("1.csv", True, 1, 0, 1, 0, 1000),
        ("[é].csv", True, 4, 0, 3, 1, 3000),
    ]
    loaded_ids = [track_id for (track_id,) in rows_of(job.staging.read(), "track_id")]
    assert loaded_ids == ["T1", "T2", "T3", "beside 0", "beside 1"]
    assert (job.rejected_rows.read().count(), job.rejected_files.read().count()) == (
        1,
        0,
    )
