"""Ordinary least squares regression of popularity on audio features, duration and explicit flag."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from trackmart.learning.features import (
    PersistableModel,
    covariance_matrix,
    linear_sql,
    moments_sql,
    filter_valid_audio_features,
)
from trackmart.schemas import AUDIO_FEATURES, build_schema
from trackmart.sources.tables import create_local_dataframe

# Maps each model term, excluding the intercept, to its SQL expression.
TERMS = {
    **{name: f"CAST({name} AS DOUBLE)" for name in AUDIO_FEATURES},
    "minutes": "duration_ms / 60000",
    "explicit": "IF(explicit, 1D, 0D)",
}
_SUMMARY_SCHEMA = build_schema(
    term=StringType(),
    coefficient=DoubleType(),
    training_rows=LongType(),
    rmse=DoubleType(),
)


@dataclass(frozen=True)
class PopularityModel(PersistableModel):
    """Linear model with unstandardised coefficients, which are empty if the training set was."""

    coefficients: dict[str, float]
    training_rows: int
    rmse: float | None = None

    def prediction(self) -> Column:
        """Return a column expression for a track's predicted popularity."""
        weights = [self.coefficients[term] for term in TERMS]
        return F.expr(
            linear_sql(self.coefficients["intercept"], weights, list(TERMS.values()))
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its coefficient, the training row count and training RMSE."""
        metrics = {"training_rows": self.training_rows, "rmse": self.rmse}
        rows = (
            {"term": term, "coefficient": value, **metrics}
            for term, value in self.coefficients.items()
        )
        return create_local_dataframe(spark, rows, _SUMMARY_SCHEMA)


def fit_popularity_model(tracks: DataFrame) -> PopularityModel:
    """Fit on all complete, in-range rows, using one pass for covariances and one for the RMSE."""
    valid_df = filter_valid_audio_features(tracks).filter(
        "popularity BETWEEN 0 AND 100 AND duration_ms > 0 AND explicit IS NOT NULL"
    )
    count, means, covariances = valid_df.selectExpr(
        *moments_sql([*TERMS.values(), "popularity"])
    ).first()
    if not count:
        return PopularityModel({}, 0)
    covariance = covariance_matrix(covariances, len(means))
    # Solve on the correlation matrix to distinguish constant or collinear terms from weak ones.
    stddev = np.sqrt(np.diag(covariance))[:-1]
    stddev[stddev == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    weights = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / stddev, rcond=1e-12)[0]
        / stddev
    )
    intercept = float(means[-1] - weights @ means[:-1])
    model = PopularityModel(
        {"intercept": intercept, **dict(zip(TERMS, weights.tolist()))}, count
    )
    residual = F.col("popularity") - model.prediction()
    (rmse,) = valid_df.agg(F.sqrt(F.avg(residual * residual))).first()
    return PopularityModel(model.coefficients, count, rmse)
