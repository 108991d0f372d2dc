"""Test artist name and recording matching against brute force, using synthetic names."""

from collections import Counter
from itertools import combinations, product

from tests.builders import (
    SIXTEEN_PARTITIONS_CONF,
    make_df,
    session_settings,
    make_staging_df,
    make_staging_row,
)
from tests.compare import rows_of
from trackmart.matching.artist_names import (
    build_identity_groups,
    find_one_edit_candidates,
    find_similar_names,
)
from trackmart.matching.recordings import find_duplicate_recordings


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_similar_names_returns_all_pairs_at_edit_distance_one(spark):
    names = [
        "".join(letters) for n in range(1, 5) for letters in product("a🎵ｚ", repeat=n)
    ]
    names += ["long" * 300 + suffix for suffix in ("", "x", "y", "xy", "yx")]
    result_df = find_similar_names(
        make_staging_df(
            spark, [make_staging_row(artist_name=f" {name.upper()}") for name in names]
        )
    )
    expected = [
        pair for pair in combinations(sorted(names), 2) if is_one_edit_apart(*pair)
    ]
    assert rows_of(result_df, "name_a", "name_b") == expected


def test_candidate_pairs_are_distributed_across_partitions(spark):
    names_df = make_df(
        spark, [(f"dj {chr(0x4E00 + n)}",) for n in range(500)], "name string"
    )
    with session_settings(spark, SIXTEEN_PARTITIONS_CONF):
        pairs_df = find_one_edit_candidates(
            names_df.selectExpr("*", "xxhash64(name) AS id")
        )
        partition_sizes = Counter(
            pairs_df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
        )
    assert (
        partition_sizes.total() == 500 * 499 / 2
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


def test_identity_groups_link_shared_ids_and_normalized_names_transitively(spark):
    track_artists = [
        ("1", "Zed"),
        ("1", "Mo"),
        ("2", "mo "),
        ("2", "Al"),
        (None, "X"),
        (None, "Y"),
        ("3", " "),
        ("4", ""),
    ]
    groups_df = build_identity_groups(
        make_staging_df(
            spark,
            [
                make_staging_row(track_id, artist_name=name)
                for track_id, name in track_artists
            ],
        )
    )
    singletons = [(name, name, 1) for name in ("", " ", "X", "Y")]
    assert rows_of(groups_df) == sorted(
        singletons + [(name, "Al", 4) for name in ("Al", "Mo", "Zed", "mo ")]
    )


def test_duplicate_recordings_group_transitively_within_max_duration_gap(spark):
    durations = {"a": 1000, "b": 3000, "c": 5000, "d": 7001, "e": 7001, "f": 20_000}
    rows = [
        make_staging_row(track_id, duration_ms=duration)
        for track_id, duration in durations.items()
    ]
    result_df = find_duplicate_recordings(
        make_staging_df(spark, [*rows, make_staging_row("f", duration_ms=20_500)])
    )
    assert rows_of(result_df) == [
        ("artist", "song", 1000, 5000, 3, "a"),
        ("artist", "song", 7001, 7001, 2, "d"),
    ]
