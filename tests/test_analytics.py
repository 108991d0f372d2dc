"""Tests for sketch accuracy and analytics behaviour that the SQL specifications cannot cover."""

import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import (
    generate_tracks_df,
    session_settings,
    make_staging_df,
    make_staging_row,
)
from tests.compare import rows_of
from tests.traffic import traffic
from trackmart.analytics import charts, jobs, sketches
from trackmart.sources.inputs import staged_tracks


def test_chart_export_is_globally_sorted_in_filename_order(
    spark, awkward_dir, tmp_path
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        row_count = charts.export_all_time_chart(
            staged_tracks(spark, awkward_dir), str(tmp_path / "chart")
        ).count()
    files = sorted((tmp_path / "chart").glob("*.parquet"))
    assert len(files) > 10
    assert [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_chart_export_adds_no_extra_shuffle(spark, tmp_path):
    with traffic(spark) as chart_metrics:
        charts.all_time_chart(generate_tracks_df(spark, 5000)).collect()
    with traffic(spark) as export_metrics:
        charts.export_all_time_chart(
            generate_tracks_df(spark, 5000), str(tmp_path / "chart")
        )
    assert 5000 <= export_metrics["shuffled"] <= chart_metrics["shuffled"]


def test_genre_reach_is_close_to_exact_counts(spark, larger_sample_dir):
    periods_expr = (
        "stack(3, 'month', trunc(release_date, 'MM'),"
        " 'year', trunc(release_date, 'YY'), 'all', NULL)"
    )
    exact = rows_of(
        staged_tracks(spark, larger_sample_dir)
        .dropna(subset=["genre", "release_date"])
        .selectExpr("*", f"{periods_expr} AS (grain, start)")
        .groupBy("genre", "grain", "start")
        .agg(
            F.count("*"), F.count_distinct("track_id"), F.count_distinct("artist_name")
        )
    )
    estimated = rows_of(jobs.approx_genre_reach(spark, larger_sample_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert np.allclose(
        [row[4:] for row in estimated], [row[4:] for row in exact], rtol=0.04
    )


def test_genre_reach_counts_empty_strings_but_not_nulls(spark):
    reach = sketches.genre_reach(
        sketches.genre_reach_sketches(
            make_staging_df(spark, [make_staging_row(None, artist_name="")])
        )
    )
    assert set(rows_of(reach, "approx_tracks", "approx_artists")) == {(0, 1)}


def test_quantiles_are_group_values_within_rank_error(spark, awkward_dir):
    large_group_df = spark.range(200_000).selectExpr(
        "'Big' AS genre",
        "DATE '2020-01-01' AS release_date",
        "abs(xxhash64(id)) AS stream_count",
    )
    tracks = (
        staged_tracks(spark, awkward_dir)
        .select(*large_group_df.columns)
        .union(large_group_df)
    )
    groups = (
        tracks.dropna()
        .groupBy("genre", F.year("release_date"))
        .agg(F.collect_list("stream_count"))
    )
    values_by_group = {
        (genre, year): sorted(counts) for genre, year, counts in groups.collect()
    }
    estimates = sketches.stream_quantiles(tracks).collect()
    assert len(estimates) == len(values_by_group)
    for genre, year, n, *quantiles in estimates:
        assert n == len(values_by_group[genre, year])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = math.ceil((probability + 0.005) * n)
            assert estimate in set(
                values_by_group[genre, year][min_rank - 1 : max_rank]
            )


def test_market_overlap_approximates_jaccard_beyond_sketch_capacity(spark):
    markets = {
        "": range(0, 90_000),
        "B": range(30_000, 120_000),
        "NA": range(0, 90_000),
        "é": range(119_000, 121_000),
    }
    tracks = spark.range(0).selectExpr("'' AS country", "'' AS artist_name")
    for country, artists in markets.items():
        tracks = tracks.union(
            spark.range(artists.start, artists.stop).select(
                F.lit(country), F.col("id").cast("string")
            )
        )
    estimates = rows_of(sketches.market_overlap(tracks))
    assert [row[:2] for row in estimates] == list(combinations(markets, 2))
    for a, b, estimate in estimates:
        artists_a = set(markets[a])
        artists_b = set(markets[b])
        assert 0 <= estimate <= 1
        assert (
            abs(estimate - len(artists_a & artists_b) / len(artists_a | artists_b))
            < 0.02
        )
