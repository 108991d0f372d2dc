"""Predict the hit probability of recent releases with logistic regression trained on older ones."""

import math
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from trackmart.learning.features import DEFAULT_TRAINING_CUTOFF, PersistableModel
from trackmart.operators.aggregates import union_all
from trackmart.operators.joins import left_lookup
from trackmart.operators.rows import filter_not_null
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import RunningSum, with_window_measures
from trackmart.schemas import build_schema
from trackmart.sources.scratch import IterationStore
from trackmart.sources.tables import Table, create_local_dataframe

DEFAULT_HIT_STREAMS = 1_000_000

_CATEGORICAL_COLUMNS = ("genre", "country")
# L2 regularisation strength. Shrinks the effects of genres and markets with few rows towards zero.
_PRIOR_STRENGTH = 10.0
_BACKFIT_ITERATIONS = 4

_EFFECTS_SCHEMA = build_schema(
    category=StringType(), value=StringType(), effect=DoubleType()
)


@dataclass(frozen=True)
class PopularityLogOdds(PersistableModel):
    """Log odds of a hit as a linear function of popularity."""

    intercept: float | None
    """None if the training set was empty."""
    slope: float = 0.0

    def probability(self) -> Column:
        """Return the hit probability computed from `popularity` and the category effect columns."""
        log_odds = F.lit(self.intercept).cast("double") + self.slope * F.col(
            "popularity"
        )
        for category in _CATEGORICAL_COLUMNS:
            log_odds += F.coalesce(f"{category}_effect", F.lit(0.0))
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class HitModel:
    """Popularity log odds plus a table with the additive `effect` of each genre and market."""

    odds: PopularityLogOdds
    effects: DataFrame

    def scored(self, df: DataFrame) -> DataFrame:
        """Add the predicted hit probability as `hit_score`. Stream count is not a feature."""
        columns = df.columns
        for category, skew in [
            (name, measure_skew(df, [name])) for name in _CATEGORICAL_COLUMNS
        ]:
            category_df = self.effects.filter(F.col("category") == category)
            effects = category_df.selectExpr(
                f"value AS {category}", f"effect AS {category}_effect"
            )
            df = left_lookup(df, effects, [category], skew)
        return df.select(*columns, self.odds.probability().alias("hit_score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the log odds and the effects table, overwriting any model at `path`."""
        self.odds.save(spark, f"{path}/odds")
        Table(spark, f"{path}/effects", _EFFECTS_SCHEMA).replace(self.effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        effects = Table(spark, f"{path}/effects", _EFFECTS_SCHEMA).read()
        return cls(PopularityLogOdds.load(spark, f"{path}/odds"), effects)


def split_hit_dataset(
    tracks: DataFrame,
    hit_threshold: int = DEFAULT_HIT_STREAMS,
    cutoff: date = DEFAULT_TRAINING_CUTOFF,
) -> tuple[DataFrame, DataFrame]:
    """Label valid rows with `is_hit` and split them into releases before `cutoff` and the rest."""
    labelled_df = (
        filter_not_null(tracks, "release_date", "stream_count")
        .filter("popularity BETWEEN 0 AND 100")
        .withColumn("is_hit", F.col("stream_count") >= hit_threshold)
    )
    is_before_cutoff = F.col("release_date") < cutoff
    return labelled_df.filter(is_before_cutoff), labelled_df.filter(~is_before_cutoff)


def fit_hit_model(train_df: DataFrame) -> HitModel:
    """Fit a logistic regression on popularity, then backfit the genre and market effects.

    Rows with identical features and labels are pre-aggregated into weighted samples, so all later
    passes run over a table that does not grow with the catalogue.
    """
    store = IterationStore(train_df.sparkSession, "hit_cases")
    samples = store.advance(
        train_df.groupBy("popularity", *_CATEGORICAL_COLUMNS, "is_hit").count()
    )
    label_counts = dict(samples.groupBy("is_hit").sum("count").collect())
    positives = label_counts.get(True, 0)
    negatives = label_counts.get(False, 0)
    if not positives or not negatives:
        odds = PopularityLogOdds(
            math.log((positives + 1) / (negatives + 1)) if label_counts else None
        )
        return HitModel(
            odds, create_local_dataframe(train_df.sparkSession, [], _EFFECTS_SCHEMA)
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / (positives + negatives),
        standardization=False,
    )
    features = array_to_vector(F.array(F.col("popularity").cast("double"))).alias(
        "features"
    )
    model = estimator.fit(
        samples.select(features, F.col("is_hit").cast("double").alias("label"), "count")
    )
    odds = PopularityLogOdds(model.intercept, float(model.coefficients[0]))

    skews = {
        category: measure_skew(samples, [category]) for category in _CATEGORICAL_COLUMNS
    }
    samples = samples.withColumns(
        {f"{category}_effect": F.lit(0.0) for category in _CATEGORICAL_COLUMNS}
    )
    for category in _CATEGORICAL_COLUMNS * _BACKFIT_ITERATIONS:
        effects = _update_effects(samples, odds, category)
        base_df = samples.drop(f"{category}_effect")
        samples = store.advance(
            left_lookup(base_df, effects, [category], skews[category])
        )
    effect_dfs = (
        samples.select(F.lit(category), category, f"{category}_effect").toDF(
            *_EFFECTS_SCHEMA.names
        )
        for category in _CATEGORICAL_COLUMNS
    )
    return HitModel(
        odds, store.advance(filter_not_null(union_all(*effect_dfs), "value").distinct())
    )


def _update_effects(
    samples: DataFrame, odds: PopularityLogOdds, category: str
) -> DataFrame:
    """Apply one Newton step per category value, clipped to [-1, 1] to limit overshoot."""
    probability = odds.probability()
    effect = F.max(f"{category}_effect")
    gradient = F.sum(F.col("count") * (F.col("is_hit").cast("double") - probability))
    curvature = (
        F.sum(F.col("count") * probability * (1 - probability)) + _PRIOR_STRENGTH
    )
    step = (gradient - _PRIOR_STRENGTH * effect) / curvature
    updated_effect = effect + step / F.greatest(F.abs(step), F.lit(1.0))
    by_value = filter_not_null(samples, category).groupBy(category)
    return by_value.agg(updated_effect.alias(f"{category}_effect"))


def score_hits(model: HitModel, df: DataFrame) -> DataFrame:
    """Return each row's current `is_hit` label and predicted `hit_score`."""
    output_cols = ("track_id", "country", "release_date", "is_hit")
    return model.scored(df.select(*output_cols, "genre", "popularity")).select(
        *output_cols, "hit_score"
    )


def roc_auc(scored_df: DataFrame) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None if either class is absent."""
    by_score = filter_not_null(scored_df, "hit_score").groupBy("hit_score")
    is_hit = F.col("is_hit")
    counts = by_score.agg(
        F.count_if(is_hit).alias("hits"), F.count_if(~is_hit).alias("others")
    )
    ranked_df = with_window_measures(
        counts, [], ["hit_score"], others_so_far=RunningSum("others")
    )
    u_statistic = "sum(hits * (others_so_far - others / 2))"
    return ranked_df.selectExpr(
        f"try_divide({u_statistic}, double(sum(hits)) * sum(others))"
    ).first()[0]
