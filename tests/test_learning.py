"""Test the ML models against NumPy reference solutions, simple baselines and held-out data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_staging_df, make_staging_row
from tests.compare import assert_same_rows, rows_of
from tests.traffic import traffic
from trackmart.learning import genres, hits, jobs, popularity, sound
from trackmart.learning.features import filter_valid_audio_features
from trackmart.learning.market_advice import recommend_markets
from trackmart.learning.market_effects import artist_market_effects
from trackmart.schemas import AUDIO_FEATURES
from trackmart.sources.inputs import staged_tracks

FEATURES = list(AUDIO_FEATURES)
RECENT_DATE = date(2025, 1, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_k_means_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dist = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dist / min_sq_dist.sum())]
            )
        for _ in range(100):
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances(points, centroids).argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def area_under_curve(scores: pd.Series, is_hit: pd.Series) -> float:
    hit_count = is_hit.sum()
    return (
        (scores.rank()[is_hit].sum() - hit_count * (hit_count + 1) / 2)
        / hit_count
        / (~is_hit).sum()
    )


def test_clustering_cost_is_close_to_best_of_ten_k_means_fits(
    spark, data_dir, warehouse
):
    clustered_df = jobs.cluster_tracks_by_audio_features(
        spark, data_dir, warehouse.root
    )
    clustered_pdf = clustered_df.toPandas()
    points = clustered_pdf[FEATURES].astype(float)
    points /= points.std(ddof=0)
    distances = squared_distances(
        points.to_numpy(), points.groupby(clustered_pdf["cluster"]).mean().to_numpy()
    )
    assert set(clustered_pdf["cluster"]) == set(range(8))
    assert (distances.argmin(axis=1) == clustered_pdf["cluster"]).mean() >= 0.95
    assert distances[
        clustered_pdf.index, clustered_pdf["cluster"]
    ].sum() <= 1.2 * best_k_means_cost(points.to_numpy(), 8)

    loaded_model = sound.AudioClusterModel.load(
        spark, warehouse.path("models/sound_clusters")
    )
    assert_same_rows(loaded_model.assign(staged_tracks(spark, data_dir)), clustered_df)


@pytest.mark.parametrize("sounds", [1, 3, 8])
def test_up_to_k_distinct_feature_vectors_get_separate_clusters(spark, sounds):
    tempos = [
        *map(
            Decimal,
            ("100", "100.01", "100.02", "100.03", "100.04", "500", "9000", "99999"),
        )
    ]
    tracks_df = make_staging_df(
        spark,
        [make_staging_row(tempo=tempo) for tempo in tempos[:sounds] + tempos[:1] * 200],
    )
    pairs = set(
        rows_of(
            sound.fit_audio_clusters(tracks_df).assign(tracks_df), "cluster", "tempo"
        )
    )
    assert sorted(cluster for cluster, _ in pairs) == list(range(sounds))


def test_similar_tracks_match_exact_nearest_neighbours(spark, data_dir):
    tracks_df = staged_tracks(spark, data_dir)
    points = (
        filter_valid_audio_features(tracks_df)
        .toPandas()
        .set_index("track_id")[FEATURES]
        .astype(float)
        .groupby("track_id")
        .mean()
    )
    points /= points.std(ddof=0)
    distances = np.sqrt(squared_distances(points.to_numpy(), points.to_numpy()))
    np.fill_diagonal(distances, np.inf)

    result_pdf = (
        sound.similar_tracks(tracks_df, cell_size=50)
        .toPandas()
        .sort_values(["track_id", "rank"])
    )
    track_indices, neighbour_indices = (
        points.index.get_indexer(result_pdf[column])
        for column in ("track_id", "neighbor_id")
    )
    assert np.allclose(
        result_pdf["distance"], distances[track_indices, neighbour_indices]
    )
    assert np.allclose(
        result_pdf["distance"], np.sort(distances, axis=1)[:, :5].ravel()
    )


def test_popularity_model_matches_least_squares_solution(spark, data_dir, warehouse):
    valid_filter = (
        "popularity BETWEEN 0 AND 100 AND duration_ms > 0 AND explicit IS NOT NULL"
    )
    train_pdf = (
        filter_valid_audio_features(staged_tracks(spark, data_dir))
        .where(valid_filter)
        .toPandas()
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(train_pdf)),
            train_pdf[FEATURES],
            train_pdf["duration_ms"] / 60000,
            train_pdf["explicit"],
        ]
    ).astype(float)
    scale = np.abs(design_matrix).max(axis=0)
    solution, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix / scale, train_pdf["popularity"].astype(float)
    )

    summary_df = jobs.fit_popularity_model(spark, data_dir, warehouse.root)
    summary_pdf = summary_df.toPandas()
    assert np.allclose(summary_pdf["coefficient"] * scale, solution)
    assert np.allclose(
        summary_pdf[["training_rows", "rmse"]],
        [len(train_pdf), np.sqrt(squared_error / len(train_pdf))],
    )
    loaded_model = popularity.PopularityModel.load(
        spark, warehouse.path("models/popularity")
    )
    assert_same_rows(loaded_model.summary(spark), summary_df)


def test_popularity_model_handles_constant_and_collinear_features(spark):
    rows = [
        make_staging_row(
            popularity=10 + n, energy=Decimal(n) / 10, danceability=Decimal(n) / 10
        )
        for n in range(7)
    ]
    assert popularity.fit_popularity_model(make_staging_df(spark, rows)).rmse < 1e-9
    assert popularity.fit_popularity_model(make_staging_df(spark, rows[:1])).rmse < 1e-9


def test_genre_model_beats_nearest_centroid_baseline(
    spark, larger_sample_dir, warehouse
):
    train_df, inference_df = genres.split_genre_dataset(
        staged_tracks(spark, larger_sample_dir)
    )
    train_pdf = train_df.toPandas()
    test_pdf = inference_df.where("genre IS NOT NULL").toPandas()
    feature_std = train_pdf[FEATURES].astype(float).std(ddof=0)
    common_genres_pdf = train_pdf.groupby("genre").filter(
        lambda group: len(group) >= len(train_pdf) / 100
    )
    centroids = (
        (common_genres_pdf[FEATURES].astype(float) / feature_std)
        .groupby(common_genres_pdf["genre"])
        .mean()
    )
    nearest_indices = squared_distances(
        (test_pdf[FEATURES].astype(float) / feature_std).to_numpy(),
        centroids.to_numpy(),
    ).argmin(axis=1)

    predictions_df = jobs.predict_missing_genres(
        spark, larger_sample_dir, warehouse.root
    )
    assert (
        genres.accuracy(predictions_df)
        > (centroids.index[nearest_indices] == test_pdf["genre"]).mean()
    )
    loaded_model = genres.GenreModel.load(spark, warehouse.path("models/genres"))
    masked_predictions_df = genres.predict_genres(
        loaded_model, inference_df.withColumn("genre", F.lit("hidden"))
    )
    assert_same_rows(masked_predictions_df.drop("genre"), predictions_df.drop("genre"))


@pytest.mark.parametrize(
    ("training", "expected"), [([], None), ([make_staging_row(genre="it's")], "it's")]
)
def test_genre_is_predicted_unless_training_set_is_empty(spark, training, expected):
    train_df, inference_df = genres.split_genre_dataset(
        make_staging_df(
            spark,
            [
                *training,
                make_staging_row(release_date=None),
                make_staging_row(genre=None),
            ],
        )
    )
    predictions_df = genres.predict_genres(
        genres.fit_genre_model(train_df), inference_df
    )
    assert rows_of(predictions_df, "predicted_genre") == [(expected,)] * 2


def test_genre_model_handles_high_cardinality_labels(spark):
    rows = [
        make_staging_row(
            genre=f"genre {n}", tempo=Decimal(60 + n), release_date=release_date
        )
        for n in range(150)
        for release_date in [RECENT_DATE, *[date(2020, 1, 1)] * (1 + n % 9)]
    ]
    train_df, test_df = genres.split_genre_dataset(make_staging_df(spark, rows))
    assert (
        genres.accuracy(
            genres.predict_genres(genres.fit_genre_model(train_df), test_df)
        )
        == 1
    )


def test_hit_model_matches_popularity_auc_and_beats_base_rate(
    spark, larger_sample_dir, warehouse
):
    scored_df = jobs.predict_hits(spark, larger_sample_dir, warehouse.root)
    train_df, test_df = hits.split_hit_dataset(staged_tracks(spark, larger_sample_dir))
    loaded_model = hits.HitModel.load(spark, warehouse.path("models/hits"))
    assert_same_rows(
        hits.score_hits(loaded_model, test_df.drop("stream_count")), scored_df
    )

    scored_pdf = (
        loaded_model.scored(test_df).withColumnRenamed("hit_score", "score").toPandas()
    )
    auc = area_under_curve(scored_pdf["score"], scored_pdf["is_hit"])
    assert (
        auc >= area_under_curve(scored_pdf["popularity"], scored_pdf["is_hit"]) - 0.01
    )
    assert hits.roc_auc(scored_df) == pytest.approx(auc, abs=1e-12)
    base_rate = train_df.toPandas()["is_hit"].mean()
    assert ((scored_pdf["score"] - scored_pdf["is_hit"]) ** 2).mean() < (
        (base_rate - scored_pdf["is_hit"]) ** 2
    ).mean()


def test_hit_model_handles_empty_and_tiny_training_sets(spark):
    def fit_and_score(*train_rows):
        train_df, test_df = hits.split_hit_dataset(
            make_staging_df(
                spark, [*train_rows, make_staging_row(release_date=RECENT_DATE)]
            )
        )
        return hits.score_hits(hits.fit_hit_model(train_df), test_df).first().hit_score

    assert fit_and_score() is None
    assert (
        0
        < fit_and_score(make_staging_row())
        < 0.5
        < fit_and_score(make_staging_row(stream_count=10**6))
        < 1
    )
    null_categories = {"genre": None, "country": None}
    assert (
        0
        <= fit_and_score(
            make_staging_row(**null_categories),
            make_staging_row(stream_count=10**6, popularity=99, **null_categories),
        )
        < 0.5
    )


def test_hit_model_rare_market_effect_grows_with_sample_size(spark):
    common_rows = [
        make_staging_row(popularity=n % 100, stream_count=10**6 * (n % 7 == 0))
        for n in range(4000)
    ]
    rare_rows = [
        make_staging_row(country=code, stream_count=10**6)
        for code in ["once", *["rare"] * 10]
    ]
    train_df, _ = hits.split_hit_dataset(
        make_staging_df(spark, common_rows + rare_rows)
    )
    effects = dict(rows_of(hits.fit_hit_model(train_df).effects, "value", "effect"))
    assert abs(effects["TH"]) < effects["once"] < 0.1 and 0.5 < effects["rare"] < 1


@pytest.mark.parametrize("preconditioner_size", [100, 4])
def test_market_effects_match_ridge_regression_solution(
    spark, awkward_dir, preconditioner_size
):
    tracks_df = staged_tracks(spark, awkward_dir)
    train_pdf = (
        tracks_df.where("stream_count >= 0")
        .dropna(subset=["artist_name", "country"])
        .toPandas()
    )
    design_matrix = pd.concat(
        {
            "artist": pd.get_dummies(train_pdf["artist_name"]),
            "country": pd.get_dummies(train_pdf["country"]),
        },
        axis=1,
    )
    x = design_matrix.to_numpy(float)
    y = np.log1p(train_pdf["stream_count"])
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (y - y.mean()))

    actual = rows_of(
        artist_market_effects(tracks_df, preconditioner_size=preconditioner_size)
    )
    assert [row[:3] for row in actual] == [
        (*name, count) for name, count in design_matrix.sum().items()
    ]
    assert np.allclose([row[3] for row in actual], np.exp(effects), rtol=1e-8, atol=0)


def test_recommendations_recover_held_out_markets_missed_by_popularity_baseline(spark):
    markets_by_genre = {
        "Polka": ["AT", "CZ", "DE", "PL"],
        "Samba": ["AO", "BR", "MZ", "PT"],
        "Raga": ["BD", "IN", "LK", "NP"],
    }
    held_out = {}
    rows = [
        make_staging_row(artist_name="unplaced", genre=None, country=None),
        make_staging_row(artist_name=None),
    ]
    for genre, markets in markets_by_genre.items():
        for i in range(20):
            artist = f"{genre} {i}"
            held_out[artist] = markets[i % 4]
            rows += [
                make_staging_row(
                    artist_name=artist,
                    genre=genre,
                    country=market,
                    stream_count=0 if market == held_out[artist] else 500,
                )
                for market in [*markets, "US"]
            ]
    recommendations_df = recommend_markets(make_staging_df(spark, rows))
    assert dict(
        rows_of(recommendations_df.where("rank = 1"), "artist_name", "country")
    ) == {
        **held_out,
        "unplaced": "US",
    }


def test_recommendations_cover_all_artists_at_high_market_cardinality(spark):
    num_markets = 1100
    rows = [
        make_staging_row(artist_name=f"A{n}", country=f"M{(n + offset) % num_markets}")
        for n in range(num_markets)
        for offset in (0, 1)
    ]
    recommendations_df = recommend_markets(make_staging_df(spark, rows), per_artist=2)
    actual = rows_of(recommendations_df, "artist_name", "country")
    neighbours = [
        (f"A{n}", f"M{(n + offset) % num_markets}")
        for n in range(num_markets)
        for offset in (-1, 2)
    ]
    assert len(actual) == 2 * num_markets and len(
        set(actual) & set(neighbours)
    ) > 0.7 * len(actual)
    assert not set(actual) & {(row["artist_name"], row["country"]) for row in rows}


def test_recommendations_are_independent_of_block_size(spark, awkward_dir):
    tracks_df = staged_tracks(spark, awkward_dir)
    assert_same_rows(
        recommend_markets(tracks_df, block_size=4), recommend_markets(tracks_df)
    )


def test_recommendations_rank_new_markets_for_every_artist_with_streams(
    spark, sample_dir
):
    streamed_pdf = staged_tracks(spark, sample_dir).where("stream_count > 0").toPandas()
    recommendations_pdf = (
        jobs.recommend_artist_markets(spark, sample_dir)
        .toPandas()
        .sort_values(["artist_name", "rank"])
    )
    assert recommendations_pdf.merge(streamed_pdf, on=["artist_name", "country"]).empty
    assert (
        list(recommendations_pdf["rank"])
        == [1, 2, 3] * streamed_pdf["artist_name"].nunique()
    )
    assert recommendations_pdf["score"].between(0, 1).all()
    assert recommendations_pdf.groupby("artist_name")[
        "score"
    ].is_monotonic_decreasing.all()


def test_similar_tracks_shuffle_volume_is_bounded(spark):
    num_tracks = 20_000
    features = {
        name: F.expr(f"pmod(xxhash64(id, '{name}'), 1000) / 1000") for name in FEATURES
    }
    tracks_df = spark.range(num_tracks).withColumns(
        {"track_id": F.col("id").cast("string"), **features}
    )
    with traffic(spark) as metrics:
        assert len(sound.similar_tracks(tracks_df).toArrow()) == 5 * num_tracks
    assert metrics["shuffled"] < 10 * num_tracks


def test_similar_tracks_breaks_ties_by_track_id(spark):
    track_ids = [f"T{i:04}" for i in range(1200)]
    rows = [
        make_staging_row(track_id, tempo=Decimal(100 + i % 2))
        for i, track_id in enumerate(track_ids)
    ]
    result_df = sound.similar_tracks(make_staging_df(spark, rows))
    assert rows_of(result_df, "track_id", "neighbor_id") == [
        (track_id, neighbour_id)
        for i, track_id in enumerate(track_ids)
        for neighbour_id in [
            other_id for other_id in track_ids[i % 2 : 12 : 2] if other_id != track_id
        ][:5]
    ]
