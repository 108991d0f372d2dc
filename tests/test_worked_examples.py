"""Test analytics jobs against hand-computed results on small inputs with ties and nulls."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.builders import (
    RUN_TIME,
    make_change_row,
    make_landing_row,
    make_staging_row,
    write_inputs,
)
from tests.compare import rows_of
from trackmart.functions.keys import NULL_KEY_PART
from trackmart.registry import JOBS

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))
FIRST = date(2026, 5, 10)
SECOND = date(2026, 5, 12)
THIRD = date(2026, 5, 13)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables."""
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_inputs(tmp_path, **tables)
    )


def make_staging_rows(columns: str, *rows: tuple) -> list[dict]:
    return [make_staging_row(**dict(zip(columns.split(), row))) for row in rows]


def make_landing_rows(columns: str, *rows: tuple) -> list[dict]:
    return [make_landing_row(**dict(zip(columns.split(), row))) for row in rows]


def hours_after_run(hours: float):
    return RUN_TIME + timedelta(hours=hours)


def test_artist_catalog_summary(run):
    rows = make_staging_rows(
        "artist_name track_id album_name country genre release_date stream_count",
        ("A", "t2", "X", "US", "Rock", MAR, 30),
        ("A", "t1", "X", "US", "Pop", JAN, 10),
        ("A", "t1", None, "DE", "Pop", None, 20),
        ("A", None, "Y", None, None, FEB, 99),
        ("B", None, None, None, None, None, None),
        (None, "t9", "X", "US", "Pop", JAN, 5),
    )
    assert rows_of(run("artist_catalog_summary", staged_tracks=rows)) == [
        ("A", 2, 2, 2, JAN, MAR, 159, "Pop", "t1", 30),
        ("B", 0, 0, 0, None, None, 0, None, None, None),
    ]


def test_stream_concentration(run):
    rows = make_staging_rows(
        "genre artist_name stream_count",
        *[("Pop", "A", 25)] * 2,
        *[("Pop", "B", 20), ("Pop", "C", 20), ("Pop", "D", 10)],
        *[
            ("Pop", "E", 0),
            ("Pop", None, 9),
            (None, "A", 9),
            ("Solo", "A", 7),
            ("Solo", "B", None),
        ],
    )
    # The six pairwise differences for Pop's Gini coefficient are 30, 30, 40, 0, 10 and 10.
    assert rows_of(run("stream_concentration", staged_tracks=rows)) == [
        ("Pop", 4, 100, 0.5, 1, approx(120 / 400)),
        ("Solo", 1, 7, 1.0, 1, 0.0),
    ]


def test_genre_calendar_trends(run):
    next_january = date(2024, 1, 1)
    rows = make_staging_rows(
        "genre release_date stream_count",
        *[("Pop", JAN, 800), ("Pop", FEB, 801), ("Pop", next_january, 200)],
        *[
            ("Pop", None, 5),
            ("New", date(2023, 12, 31), None),
            (None, date(2025, 1, 1), 5),
        ],
    )
    actual = rows_of(run("genre_calendar_trends", staged_tracks=rows))
    assert len(actual) == 2 + 13
    assert actual[:6] + actual[-1:] == [
        ("New", date(2023, 12, 1), 0, 0, None, None),
        ("New", next_january, 0, 0, None, None),
        ("Pop", JAN, 800, 800, None, None),
        ("Pop", FEB, 801, 1601, Decimal("0.13"), None),
        ("Pop", MAR, 0, 1601, -100, None),
        ("Pop", APR, 0, 1601, None, None),
        ("Pop", next_january, 200, 1001, None, -75),
    ]


def test_market_genre_affinity(run):
    rows = make_staging_rows(
        "country genre stream_count",
        *[("DE", "Pop", 15), ("DE", "Pop", 15), ("DE", "Rock", 30), ("NA", "Pop", 20)],
        *[("NA", "Rock", 0), (None, "Pop", 9), ("DE", None, 9), ("DE", "Pop", None)],
    )
    assert rows_of(run("market_genre_affinity", staged_tracks=rows)) == [
        ("DE", "Pop", 30, 0.5, approx(0.8)),
        ("DE", "Rock", 30, 0.5, approx(4 / 3)),
        ("NA", "Pop", 20, 1.0, approx(1.6)),
    ]


def test_genre_audio_profile(run):
    rows = make_staging_rows(
        "genre tempo popularity",
        *[("Pop", 100, 10), ("Pop", 100, 20), ("Pop", 130, 30), ("Pop", 150, None)],
        *[("Pop", None, 99), ("Solo", 90, 5), (None, 1, 1)],
    )
    stats = {
        row[:2]: row[2:]
        for row in rows_of(run("genre_audio_profile", staged_tracks=rows))
    }
    assert len(stats) == 10
    assert stats["Pop", "tempo"] == approx(
        (4, 120, math.sqrt(600), 100, 100, 130, math.sqrt(0.75))
    )
    assert stats["Pop", "energy"] == approx((5, 0.8, 0, 0.8, 0.8, 0.8, None))
    assert stats["Solo", "tempo"] == (1, 90, None, 90, 90, 90, None)


def test_streams_cube(run):
    rows = make_staging_rows(
        "track_id artist_name genre country stream_count",
        *[("t1", "A", "Pop", "US", 5)] * 2,
        ("t2", None, None, "US", None),
    )
    pop = (2, 10, 1, 1)
    null_genre = (1, None, 1, 0)
    all_genres = (3, 10, 2, 1)
    assert rows_of(run("streams_cube", staged_tracks=rows)) == [
        (0, 2023, "Pop", "US", *pop),
        (0, 2023, None, "US", *null_genre),
        (1, 2023, "Pop", None, *pop),
        (1, 2023, None, None, *null_genre),
        (2, 2023, None, "US", *all_genres),
        (3, 2023, None, None, *all_genres),
        (4, None, "Pop", "US", *pop),
        (4, None, None, "US", *null_genre),
        (5, None, "Pop", None, *pop),
        (5, None, None, None, *null_genre),
        (6, None, None, "US", *all_genres),
        (7, None, None, None, *all_genres),
    ]


def test_compare_drops(run):
    rows = make_landing_rows(
        "drop_date track_id country genre tempo",
        *[
            (FIRST, "same", None, None, "120"),
            *[(SECOND, "same", "", "", " 1.2e2")] * 2,
        ],
        *[(FIRST, "edited", None, "Pop", "120"), (SECOND, "edited", None, None, "121")],
        *[
            (FIRST, "spoilt", "US", "Pop", "120"),
            (SECOND, "spoilt", "US", "Pop", "fast"),
        ],
        (SECOND, "same", "US", "Pop", "120"),
    )
    assert rows_of(run("compare_drops", landing_tracks=rows)) == [
        (SECOND, "edited", None, "changed", "genre,tempo"),
        (SECOND, "same", "US", "added", None),
        (SECOND, "spoilt", "US", "removed", None),
    ]


def test_daily_play_gains(run):
    rows = make_landing_rows(
        "drop_date track_id country artist_name stream_count",
        *[
            (FIRST, "a", None, "A", "10"),
            (FIRST, "a", "", "A", "4"),
            (SECOND, "a", "", "A", "18"),
        ],
        *[(FIRST, "b", "US", "A", "9"), (SECOND, "b", "US", "A", "6")],
        *[(FIRST, "c", "US", "B", "0"), (SECOND, "c", "US", "B", "5")],
        *[(FIRST, "d", "US", "C", "7"), (SECOND, "d", "US", "C", "7")],
        *[(FIRST, "e", "US", "Skips", "1"), (THIRD, "e", "US", "Skips", "99")],
    )
    assert rows_of(run("daily_play_gains", landing_tracks=rows)) == [
        (SECOND, "A", 2, 5, 1),
        (SECOND, "B", 1, 5, 1),
        (SECOND, "C", 1, 0, 3),
    ]


def test_drop_distribution_drift(run):
    rows = make_landing_rows(
        "drop_date genre mode",
        *[(FIRST, genre, "1") for genre in ("Pop", "Pop", "Pop", "Rock")],
        *[
            (SECOND, "Pop", "1"),
            (SECOND, None, "1"),
            (SECOND, "Bad", "9"),
            (THIRD, "Bad", "9"),
        ],
    )
    assert rows_of(run("drop_distribution_drift", landing_tracks=rows)) == [
        (SECOND, "country", 0, 0, 0),
        (SECOND, "genre", approx((0.25 + 0.25 + 0.5) / 2), 1, 1),
        (SECOND, "label", 0, 0, 0),
        (SECOND, "popularity", 0, 0, 0),
    ]


def test_artist_rank_movement(run):
    rows = make_staging_rows(
        "release_date artist_name stream_count",
        *[
            (JAN, "A", 9),
            (JAN, "B", 9),
            (JAN, "C", None),
            (JAN, None, 99),
            (None, "A", 99),
        ],
        *[
            (FEB, "A", 1),
            (FEB, "B", 5),
            (FEB, "C", 2),
            (date(2023, 2, 28), "C", 3),
            (APR, "A", 0),
        ],
    )
    assert rows_of(run("artist_rank_movement", staged_tracks=rows)) == [
        (JAN, "A", 9, 1, None, "new"),
        (JAN, "B", 9, 1, None, "new"),
        (JAN, "C", 0, 3, None, "new"),
        (FEB, "A", 1, 3, 1, "down"),
        (FEB, "B", 5, 1, 1, "same"),
        (FEB, "C", 5, 1, 3, "up"),
        (APR, "A", 0, 1, None, "back"),
    ]


def test_artist_chart_streaks(run):
    days = [JAN + timedelta(offset) for offset in range(6)]
    other_artists = [(days[1], name, 50) for name in "BCDE"] + [
        (days[2], name, 50) for name in "BCDEF"
    ]
    rows = make_staging_rows(
        "release_date artist_name stream_count",
        *[
            (days[0], "A", 1),
            (days[1], "A", 2),
            (days[1], "Tied", 2),
            (days[2], "A", 3),
        ],
        *[(days[3], "A", None), (days[5], "A", 4), (None, "A", 9), *other_artists],
    )
    streaks = run("artist_chart_streaks", staged_tracks=rows)
    assert rows_of(streaks.filter("artist_name IN ('A', 'B', 'Tied')")) == [
        ("A", days[0], days[1], 2, 1, 3),
        ("A", days[3], days[3], 1, 1, None),
        ("A", days[5], days[5], 1, 1, 4),
        ("B", days[1], days[2], 2, 1, 100),
        ("Tied", days[1], days[1], 1, 5, 2),
    ]


def test_label_market_share(run):
    rows = make_staging_rows(
        "album_name artist_name label release_date stream_count",
        *[
            ("X", "A", "Big", JAN, 10),
            ("X", "A", "Overruled", FEB, 20),
            ("X", "B", "Big", JAN, 10),
        ],
        *[("Y", "A", "Rival", JAN, 40), ("Z", "A", "Small", JAN, 20)],
        *[("Z", "A", "Small", date(2024, 1, 1), None), ("Z", "A", "Small", None, 9)],
        *[
            ("W", "A", None, JAN, 9),
            ("W", "A", "Late", FEB, 9),
            (None, "A", "Big", JAN, 9),
        ],
    )
    assert rows_of(run("label_market_share", staged_tracks=rows)) == [
        (2023, "Big", 40, 2, 2, 0.4, 1),
        (2023, "Rival", 40, 1, 1, 0.4, 1),
        (2023, "Small", 20, 1, 1, 0.2, 3),
        (2024, "Small", 0, 1, 1, None, 1),
    ]


def test_track_attribute_history(run):
    feed = [
        make_change_row(9, 1, genre=None),
        make_change_row(2, 2, genre=None, stream_count=5),
        make_change_row(3, 3, genre="Superseded"),
        *[make_change_row(4, 3, genre="Rock")] * 2,
        make_change_row(5, 4, op="delete"),
        make_change_row(6, 6, genre="Rock"),
        make_change_row(7, 1, country=None, op="delete"),
    ]
    history = run("track_attribute_history", track_changes=feed)
    assert rows_of(history, "valid_from", "valid_to", "genre", "country") == [
        (hours_after_run(1), hours_after_run(3), None, "TH"),
        (hours_after_run(3), hours_after_run(4), "Rock", "TH"),
        (hours_after_run(6), None, "Rock", "TH"),
    ]


def test_change_feed_lateness(run):
    def with_publish_delay(row: dict, seconds: float) -> dict:
        return {**row, "published_at": row["changed_at"] + timedelta(seconds=seconds)}

    feed = [
        with_publish_delay(make_change_row(1, 30, country=None), -2),
        *[with_publish_delay(make_change_row(2, 1, country=None), 600.5)] * 3,
        with_publish_delay(make_change_row(3, 1), 600),
        make_change_row(4, 1),
    ]
    assert rows_of(run("change_feed_lateness", track_changes=feed)) == [
        (date(2026, 5, 15), 3, 2, 1, 1, 600.5),
        (date(2026, 5, 16), 1, 0, 0, 0, -2),
    ]


def test_profile_landing_columns(run):
    genres = ["pop", "pop", "Pop", "Pop", "🎵🎵🎵\xa0", " ", "", None]
    rows = [make_landing_row(genre=genre, label=None) for genre in genres]
    profile = run("profile_landing_columns", landing_tracks=rows)
    stats = {row[1]: row[2:] for row in rows_of(profile)}
    assert len(stats) == 19
    assert stats["genre"] == (8, 2, 2, 4, 4, "Pop", 2)
    assert stats["label"] == (8, 8, 0, 0, None, None, 0)


def test_inflated_stream_counts(run):
    counts = [None, 0, 0, 0, 1, 2, 2, 200, 201, 201]
    rows = make_staging_rows(
        "track_id popularity stream_count",
        *[(None, 10, count) for count in counts],
        *[
            ("alone", 11, 10**9),
            *[("t", invalid, n) for invalid in (None, 101) for n in (1, 1, 999)],
        ],
    )
    assert (
        rows_of(run("inflated_stream_counts", staged_tracks=rows))
        == [(None, "TH", 10, 201, 2, 100.5)] * 2
    )


def test_forecast_genre_streams(run):
    def month_start(offset: int) -> date:
        return date(2020 + offset // 12, offset % 12 + 1, 1)

    rows = make_staging_rows(
        "genre release_date stream_count",
        *[("Doubling", month_start(n), 2**n - 1) for n in range(26) if n not in (3, 7)],
        *[
            ("Doubling", month_start(7), None),
            ("Doubling", month_start(26), 0),
            ("Doubling", None, 5),
        ],
        *[("Too short", month_start(n), 5) for n in range(23)],
    )
    assert rows_of(run("forecast_genre_streams", staged_tracks=rows)) == [
        ("Doubling", month_start(n), approx(2**n - 1), 24) for n in (27, 28, 29)
    ]


def test_surrogate_key_collisions(run):
    rows = make_staging_rows(
        "album_name artist_name track_id country",
        ("a-b", "c", "t", None),
        ("a", "b-c", "t", NULL_KEY_PART),
        *[("x-y", "z", "u-v", "US")] * 2,
    )
    collisions = run("surrogate_key_collisions", staged_tracks=rows)
    assert rows_of(collisions.drop("key_value")) == [
        ("album_id", "a", "b-c", 2),
        ("album_id", "a-b", "c", 2),
        ("stream_id", "t", NULL_KEY_PART, 2),
        ("stream_id", "t", None, 2),
    ]


def test_album_attribute_conflicts(run):
    rows = make_staging_rows(
        "album_name artist_name track_id release_date label genre",
        *[("X", None, "t2", JAN, "Big", "Pop")] * 2,
        ("X", None, "t1", JAN, None, "Pop"),
        ("X", None, "t0", None, "Small", "Pop"),
        *[("X", "Agrees", "t3", JAN, "Big", None)] * 2,
        *[
            (None, "A", "t4", JAN, "Big", "Pop"),
            (None, "A", "t5", JAN, "Small", "Rock"),
        ],
    )
    assert rows_of(run("album_attribute_conflicts", staged_tracks=rows)) == [
        ("X", None, None, "Pop", 3, 1, 4, 3)
    ]


def test_albums_sorted_by_release_date_desc_nulls_first(run):
    rows = make_staging_rows(
        "album_name release_date", ("a", JAN), ("c", MAR), ("d", None), ("b", MAR)
    )
    albums = run("albums_newest_first", staged_tracks=rows).collect()
    assert [row.album_name for row in albums] == ["d", "b", "c", "a"]


def test_monthly_mart_sorted_by_month_and_streams_desc(run):
    rows = make_staging_rows(
        "genre release_date stream_count",
        *[("a", JAN, 9), ("b", MAR, 1), ("d", MAR, 2), ("c", MAR, 2)],
        *[("e", FEB, 5), ("f", None, 1)],
    )
    mart = run("monthly_genre_trends", staged_tracks=rows).collect()
    assert [row.genre for row in mart] == ["f", "c", "d", "b", "e", "a"]
