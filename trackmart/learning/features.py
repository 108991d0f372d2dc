"""Shared model utilities: audio feature filtering, feature scaling and model persistence."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.operators.rows import filter_not_null
from trackmart.schemas import AUDIO_FEATURES

# Classifiers train on tracks released before this date and score the later ones.
DEFAULT_TRAINING_CUTOFF = date(2024, 1, 1)


def filter_valid_audio_features(tracks: DataFrame) -> DataFrame:
    """Keep rows with all five audio features and a danceability between 0 and 1."""
    return filter_not_null(tracks, *AUDIO_FEATURES).filter(
        "danceability BETWEEN 0 AND 1"
    )


def feature_scales(df: DataFrame) -> list[float]:
    """Return each audio feature's inverse population standard deviation; 0 if it is constant."""
    scales = (
        F.when(F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev_pop(name)))
        for name in AUDIO_FEATURES
    )
    return [scale or 0.0 for scale in df.agg(*scales).first()]


def scaled_features_sql(scales: Sequence[float]) -> list[str]:
    """Build SQL expressions that multiply each audio feature by its scale factor."""
    return [
        f"{name} * {sql_double(scale)}" for name, scale in zip(AUDIO_FEATURES, scales)
    ]


def moments_sql(terms: Sequence[str]) -> list[str]:
    """Build SQL aggregates for the count (`rows`) and the terms' `means` and population `covariances`."""
    pairs = combinations_with_replacement(terms, 2)
    return [
        "count(*) AS rows",
        f"array({', '.join(f'avg({term})' for term in terms)}) AS means",
        f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances",
    ]


def covariance_matrix(covariances: Sequence[float], size: int) -> np.ndarray:
    """Expand the upper-triangular `covariances` from `moments_sql` into a symmetric matrix."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = covariances
    return upper + np.triu(upper, 1).T


def linear_sql(intercept: float, weights: Sequence[float], terms: Sequence[str]) -> str:
    """Build SQL for a linear predictor, so fitted models can score rows without Python UDFs."""
    products = (
        f"{sql_double(weight)} * ({term})" for weight, term in zip(weights, terms)
    )
    return " + ".join([sql_double(intercept), *products])


def sql_double(number: float) -> str:
    """Format a number as an exact SQL double literal."""
    return f"{float(number)!r}D"


class PersistableModel:
    """Persistence mixin for dataclasses that hold a small set of model parameters."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as JSON, overwriting any model at `path`."""
        parameters = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        )
        parameters.write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by `save`."""
        return cls(**json.loads(spark.read.text(path).first().value))
