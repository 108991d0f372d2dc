"""Genre classification from audio features using linear discriminant analysis (LDA)."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import islice
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from trackmart.learning.features import (
    DEFAULT_TRAINING_CUTOFF,
    covariance_matrix,
    linear_sql,
    moments_sql,
    sql_double,
    filter_valid_audio_features,
)
from trackmart.schemas import AUDIO_FEATURES, build_schema
from trackmart.sources.scratch import IterationStore, checkpoint_dataframe
from trackmart.sources.tables import Table, create_local_dataframe

# The coefficients table is unbounded, so each pass over the data scores at most this many genres.
GENRES_PER_PASS = 128

_AUDIO_FEATURES_SQL = [f"CAST({name} AS DOUBLE)" for name in AUDIO_FEATURES]
_COEFFICIENTS_SCHEMA = build_schema(
    "genre", intercept=DoubleType(), weights=ArrayType(DoubleType())
)


@dataclass(frozen=True)
class GenreModel:
    """Linear classifier with an `intercept` and `weights` row per genre; predicts the top-scoring one."""

    lines: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients table, overwriting any model at `path`."""
        Table(spark, path, _COEFFICIENTS_SCHEMA).replace(self.lines)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by `save`."""
        return cls(Table(spark, path, _COEFFICIENTS_SCHEMA).read())

    def blocks(self) -> Iterator[list[Row]]:
        """Yield coefficient rows in genre order, in batches of up to `GENRES_PER_PASS`."""
        coefficients = self.lines.orderBy("genre").toLocalIterator()
        while batch := list(islice(coefficients, GENRES_PER_PASS)):
            yield batch


def split_genre_dataset(
    tracks: DataFrame, cutoff: date = DEFAULT_TRAINING_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split rows with valid features into training (labelled, released before `cutoff`) and the rest."""
    valid_tracks = filter_valid_audio_features(tracks)
    is_training = F.coalesce(
        F.isnotnull("genre") & (F.col("release_date") < cutoff), F.lit(False)
    )
    return valid_tracks.filter(is_training), valid_tracks.filter(~is_training)


def fit_genre_model(training_df: DataFrame) -> GenreModel:
    """Fit the class priors, class means and pooled covariance in a single pass.

    Every genre gets a row of coefficients. Class means are shrunk towards the global mean, more
    strongly for rare genres, whose small samples make the estimate uncertain.
    """
    n_features = len(_AUDIO_FEATURES_SQL)
    moments = checkpoint_dataframe(
        training_df.groupBy("genre").agg(*map(F.expr, moments_sql(_AUDIO_FEATURES_SQL)))
    )
    total_rows, *weighted_sums = moments.selectExpr(
        "sum(rows)",
        *(f"sum(rows * means[{i}])" for i in range(n_features)),
        *(f"sum(rows * means[{i}] * means[{i}])" for i in range(n_features)),
        *(
            f"sum(rows * covariances[{i}])"
            for i in range(n_features * (n_features + 1) // 2)
        ),
    ).first()
    if not total_rows:
        return GenreModel(
            create_local_dataframe(training_df.sparkSession, [], _COEFFICIENTS_SCHEMA)
        )
    global_mean, mean_squares, upper_cov = np.split(
        np.array(weighted_sums) / total_rows, [n_features, 2 * n_features]
    )
    pooled_cov = covariance_matrix(upper_cov, n_features)
    between_var = np.maximum(mean_squares - global_mean**2, 1e-12)
    # Regularize with a fraction of the total variance to stay invertible with near-constant features.
    precision = np.linalg.inv(
        pooled_cov + np.diag(1e-6 * (np.diag(pooled_cov) + between_var) + 1e-12)
    )

    offsets = [
        f"(means[{i}] - {sql_double(global_mean[i])}) * rows / (rows + {sql_double(shrinkage)})"
        for i, shrinkage in enumerate(np.diag(pooled_cov) / between_var)
    ]
    weights = ", ".join(linear_sql(0, row, offsets) for row in precision)
    midpoint_score = " + ".join(
        f"weights[{i}] * ({sql_double(global_mean[i])} + {offsets[i]} / 2)"
        for i in range(n_features)
    )
    with_weights = moments.selectExpr("*", f"array({weights}) AS weights")
    intercept = f"ln(rows / {total_rows}) - ({midpoint_score}) AS intercept"
    return GenreModel(with_weights.selectExpr("genre", intercept, "weights"))


def predict_genres(model: GenreModel, df: DataFrame) -> DataFrame:
    """Return each row's genre label and `predicted_genre`, which is null if the model is empty."""
    store = IterationStore(df.sparkSession, "genre_scores")
    passthrough_columns = ("track_id", "country", "release_date", "genre")
    df = df.selectExpr(
        *passthrough_columns,
        *AUDIO_FEATURES,
        "double('-inf') AS best",
        "string(NULL) AS predicted_genre",
    )
    for batch_index, batch in enumerate(model.blocks()):
        df = (store.advance(df) if batch_index else df).withColumn(
            "scores", _genre_scores(batch)
        )
        max_score = F.array_max("scores")
        argmax = (F.array_position("scores", max_score) - 1).cast("int")
        batch_genre = F.get(F.lit([row.genre for row in batch]), argmax)
        best_genre = F.when(max_score > F.col("best"), batch_genre).otherwise(
            F.col("predicted_genre")
        )
        df = df.withColumns(
            {"predicted_genre": best_genre, "best": F.greatest("best", max_score)}
        )
        df = df.drop("scores")
    return df.select(*passthrough_columns, "predicted_genre")


def _genre_scores(coefficients: list[Row]) -> Column:
    scores = (
        linear_sql(row.intercept, row.weights, _AUDIO_FEATURES_SQL)
        for row in coefficients
    )
    return F.expr(f"array({', '.join(scores)})")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows whose genre is predicted correctly."""
    return predictions.agg(
        F.avg((F.col("genre") == F.col("predicted_genre")).cast("int"))
    ).first()[0]
