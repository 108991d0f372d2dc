"""Predefined ML jobs that run on the `staged_tracks` table of a data directory.

Fitted models are saved under `models/` in `warehouse_dir`, or in a new shared scratch directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from trackmart.clock import DEFAULT_BUILD_TIME
from trackmart.learning import (
    forecast,
    genres,
    hits,
    market_advice,
    market_effects,
    popularity,
    sound,
)
from trackmart.sources.inputs import staged_tracks
from trackmart.warehouse.marts import genre_month_totals
from trackmart.warehouse.star import stream_facts
from trackmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def _model_path(spark: SparkSession, warehouse_dir: str | None, name: str) -> str:
    return Warehouse(spark, warehouse_dir).path(f"models/{name}")


def cluster_tracks_by_audio_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group tracks into eight audio feature clusters and save the centroids for later batches."""
    tracks = staged_tracks(spark, data_dir)
    model = sound.fit_audio_clusters(tracks)
    model.save(spark, _model_path(spark, warehouse_dir, "sound_clusters"))
    return model.assign(tracks)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features."""
    return sound.similar_tracks(staged_tracks(spark, data_dir))


def fit_popularity_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear popularity model, and return its coefficients."""
    model = popularity.fit_popularity_model(staged_tracks(spark, data_dir))
    model.save(spark, _model_path(spark, warehouse_dir, "popularity"))
    return model.summary(spark)


def predict_missing_genres(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a genre classifier on older tracks and apply it to newer or unlabelled tracks."""
    train_df, inference_df = genres.split_genre_dataset(staged_tracks(spark, data_dir))
    model = genres.fit_genre_model(train_df)
    model.save(spark, _model_path(spark, warehouse_dir, "genres"))
    predictions = genres.predict_genres(model, inference_df)
    log.info(
        "accuracy on the scored rows that have a genre: %s",
        genres.accuracy(predictions),
    )
    return predictions


def predict_hits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on older releases and predict how likely recent ones are to reach a million streams."""
    train_df, recent_df = hits.split_hit_dataset(staged_tracks(spark, data_dir))
    model = hits.fit_hit_model(train_df)
    model.save(spark, _model_path(spark, warehouse_dir, "hits"))
    scored_df = hits.score_hits(model, recent_df)
    log.info("area under the ROC curve on the scored rows: %s", hits.roc_auc(scored_df))
    return scored_df


def forecast_genre_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each genre's monthly streams three months ahead."""
    fact_df = stream_facts(staged_tracks(spark, data_dir), DEFAULT_BUILD_TIME)
    return forecast.forecast_genre_streams(genre_month_totals(fact_df))


def artist_market_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each artist and country on a track's streams."""
    return market_effects.artist_market_effects(staged_tracks(spark, data_dir))


def recommend_artist_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three countries where each artist has no streams but similar artists do well."""
    return market_advice.recommend_markets(staged_tracks(spark, data_dir))
