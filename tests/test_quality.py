"""Test the data quality gate, remediation of failed checks, and star schema integrity audits."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.builders import RUN_TIME, make_staging_df, make_staging_row
from tests.compare import assert_same_rows, rows_of
from trackmart.quality import audits, repair, review
from trackmart.quality.gate import QualityGateError, enforce_gate
from trackmart.quality.jobs import quality_gate_per_market
from trackmart.schemas import STREAM_KEY, TRACK_COLUMNS
from trackmart.sources.inputs import staged_tracks
from trackmart.sources.tables import Table
from trackmart.warehouse.star import star_schema

THREE_MARKETS = [make_staging_row(country=country) for country in ("TH", "US", "JP")]


@pytest.mark.parametrize(
    ("rows", "expected_rows", "check", "complaint"),
    [
        (
            [make_staging_row(None)],
            1,
            "null_track_ids",
            "Found NULL track_id values — got 1",
        ),
        (THREE_MARKETS, 3, "duplicate_track_ids", "Found duplicate track_ids — got 1"),
        (
            [make_staging_row(duration_ms=0, popularity=101)],
            1,
            "invalid_duration",
            "Found rows with duration_ms <= 0 — got 1",
        ),
        (
            [make_staging_row(popularity=101)],
            1,
            "invalid_popularity",
            "Found rows with popularity outside 0–100 — got 1",
        ),
        (
            [make_staging_row(danceability=Decimal("1.001"))],
            1,
            "invalid_danceability",
            "Found rows with danceability outside 0–1 — got 1",
        ),
        (
            [make_staging_row("T1"), make_staging_row("T2")],
            3,
            "row_count_match",
            "Row count mismatch (expected 3) — got 2",
        ),
    ],
)
def test_quality_gate_raises_on_first_failed_check(
    spark, rows, expected_rows, check, complaint
):
    with pytest.raises(QualityGateError) as exc_info:
        enforce_gate(make_staging_df(spark, rows), expected_rows)
    assert exc_info.value.check_name == check
    assert str(exc_info.value) == f"DQ FAILED [{check}]: {complaint}"


def test_nulls_pass_range_checks(spark):
    staging_df = make_staging_df(
        spark, [make_staging_row(duration_ms=None, popularity=None, danceability=None)]
    )
    assert list(enforce_gate(staging_df, 1).values()) == [0, 0, 0, 0, 0, 1]


def test_quality_gate_allows_one_row_per_market_with_stream_key(spark):
    assert (
        enforce_gate(make_staging_df(spark, THREE_MARKETS), 3, STREAM_KEY)[
            "duplicate_track_ids"
        ]
        == 0
    )


def test_quarantine_preserves_all_rows_and_clean_rows_pass_quality_gate(
    spark, awkward_dir, warehouse
):
    staging_df = staged_tracks(spark, awkward_dir).union(
        make_staging_df(spark, [make_staging_row("only once")])
    )
    repair.quarantine_violations(warehouse, staging_df)
    clean_df = repair.clean_staging_table(warehouse).read().select(*TRACK_COLUMNS)
    quarantined_df = repair.quarantine_table(warehouse).read().select(*TRACK_COLUMNS)
    assert_same_rows(clean_df.union(quarantined_df), staging_df.select(*TRACK_COLUMNS))
    assert enforce_gate(clean_df, clean_df.count())["row_count_match"] > 0


@pytest.mark.usefixtures("cluster_plans")
def test_deduplication_accounts_for_all_rows_and_is_order_independent(
    spark, awkward_dir, new_warehouse
):
    staging_df = staged_tracks(spark, awkward_dir)
    warehouse_a = new_warehouse()
    warehouse_b = new_warehouse()
    repair.deduplicate_by_play_count(warehouse_a, staging_df)
    repair.deduplicate_by_play_count(warehouse_b, staging_df.repartition(5))
    deduplicated_df = repair.deduplicated_staging_table(warehouse_a).read()
    assert_same_rows(
        repair.deduplicated_staging_table(warehouse_b).read(), deduplicated_df
    )
    quarantined_df = repair.quarantine_table(warehouse_a).read().select(*TRACK_COLUMNS)
    assert_same_rows(
        deduplicated_df.select(*TRACK_COLUMNS).union(quarantined_df),
        staging_df.select(*TRACK_COLUMNS),
    )


def test_integrity_checks_count_orphaned_rows_and_key_violations(spark):
    tracks = [
        make_staging_row("T1"),
        make_staging_row("T2"),
        make_staging_row("T3", artist_name="Other", album_name=None),
    ]
    star = star_schema(make_staging_df(spark, tracks), RUN_TIME)
    other_artist_df = star.artists.filter("artist_name = 'Other'")
    results_df = audits.run_integrity_tests(
        replace(star, artists=other_artist_df.union(other_artist_df))
    )
    assert rows_of(results_df.filter("NOT passed").drop("passed")) == [
        ("dim_album", "artist_id", "relationship", 1),
        ("dim_artist", "artist_id", "unique", 1),
        ("fact_streams", "album_id", "not_null", 1),
        ("fact_streams", "artist_id", "relationship", 2),
    ]


def test_audit_sample_varies_with_salt_and_preserves_total_weight(spark):
    tracks_df = make_staging_df(spark, [make_staging_row(f"T{n}") for n in range(90)])
    sample_a, sample_b = (
        review.audit_sample(tracks_df, 4, salt).collect() for salt in ("a", "b")
    )
    assert {row.track_id for row in sample_a} != {row.track_id for row in sample_b}
    assert (
        sum(row.weight for row in sample_a) == sum(row.weight for row in sample_b) == 90
    )


def test_quality_gate_per_market_detects_rows_lost_on_write(
    spark, sample_dir, monkeypatch
):
    original_replace = Table.replace
    monkeypatch.setattr(
        Table, "replace", lambda table, df: original_replace(table, df.limit(5))
    )
    report_df = quality_gate_per_market(spark, sample_dir).filter(
        "check_name = 'row_count_match'"
    )
    assert rows_of(report_df, "actual", "passed") == [(5, False)]
