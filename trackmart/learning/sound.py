"""Audio feature similarity: track clustering for playlists and nearest-neighbour search."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.learning.features import (
    PersistableModel,
    feature_scales,
    scaled_features_sql,
    sql_double,
    filter_valid_audio_features,
)
from trackmart.operators.neighbours import DEFAULT_CELL_SIZE, nearest_neighbours
from trackmart.operators.rows import filter_not_null
from trackmart.schemas import AUDIO_FEATURES
from trackmart.session import run_concurrently
from trackmart.sources.scratch import checkpoint_dataframe

# Grid cell widths in standard deviations. The last is finer than the features' precision.
_CELL_WIDTHS = (0.4, 0.1, 0.01, 1e-4, 1e-9)
_MAX_WITHIN_CELL_COST_SHARE = 0.06


@dataclass(frozen=True)
class AudioClusterModel(PersistableModel):
    """Feature scales and cluster centroids in the scaled feature space."""

    scales: list[float]
    centres: list[list[float]]

    def nearest(self) -> Column:
        """Return a struct with the nearest centroid's `squared_distance` and `cluster` index."""
        feature_exprs = scaled_features_sql(self.scales)
        distances = (
            " + ".join(
                f"pow({x} - {sql_double(c)}, 2)"
                for x, c in zip(feature_exprs, centroid)
            )
            for centroid in self.centres
        )
        candidates = (
            f"struct({d} AS squared_distance, {i} AS cluster)"
            for i, d in enumerate(distances)
        )
        return F.expr(f"array_min(array({', '.join(candidates)}))")

    def assign(self, tracks: DataFrame) -> DataFrame:
        """Return the rows with valid audio features, each assigned to its nearest `cluster`."""
        cluster = self.nearest()["cluster"].alias("cluster")
        return filter_valid_audio_features(tracks).select(
            "track_id", "country", *AUDIO_FEATURES, cluster
        )


def fit_audio_clusters(
    tracks: DataFrame, k: int = 8, num_runs: int = 3
) -> AudioClusterModel:
    """Fit k-means on standardised audio features, keeping the best of `num_runs` initialisations.

    Training iterates over non-empty grid cells weighted by row count, so the input is scanned only
    a few times. The grid is refined until the within-cell cost is small relative to training cost.
    """
    features_df = filter_valid_audio_features(tracks).select(*AUDIO_FEATURES)
    scales = feature_scales(features_df)
    if not any(scales):
        return AudioClusterModel(scales, [scales])
    feature_exprs = scaled_features_sql(scales)
    # Spark's default block solver fails when there are fewer distinct points than clusters.
    params = {"k": k, "maxIter": 100, "tol": 0.02, "weightCol": "rows", "solver": "row"}
    estimators = [KMeans(seed=seed, **params) for seed in range(num_runs)]
    for cell_width in _CELL_WIDTHS:
        cells = _aggregate_grid_cells(features_df, feature_exprs, cell_width)
        models = run_concurrently(
            features_df.sparkSession,
            *(partial(kmeans.fit, cells) for kmeans in estimators),
        )
        best_model = min(models, key=lambda m: m.summary.trainingCost)
        (within_cell_cost,) = cells.agg(F.sum("inner_cost")).first()
        if (
            within_cell_cost
            <= _MAX_WITHIN_CELL_COST_SHARE * best_model.summary.trainingCost
        ):
            break
    model = AudioClusterModel(
        scales, [centroid.tolist() for centroid in best_model.clusterCenters()]
    )
    return _reseed_empty_clusters(
        model, features_df.withColumn("point", F.array(*map(F.expr, feature_exprs))), k
    )


def _aggregate_grid_cells(
    features_df: DataFrame, feature_exprs: list[str], width: float
) -> DataFrame:
    """Compute each non-empty cell's row count, mean feature vector and within-cell sum of squares."""
    variance = " + ".join(f"var_pop({x})" for x in feature_exprs)
    cells = features_df.groupBy(
        *(F.floor(F.expr(x) / width) for x in feature_exprs)
    ).agg(
        F.count("*").alias("rows"),
        array_to_vector(F.array(*(F.avg(F.expr(x)) for x in feature_exprs))).alias(
            "features"
        ),
        F.expr(f"count(*) * ({variance})").alias("inner_cost"),
    )
    return checkpoint_dataframe(cells.select("rows", "features", "inner_cost"))


def _reseed_empty_clusters(
    model: AudioClusterModel, points: DataFrame, k: int
) -> AudioClusterModel:
    """Drop empty clusters and seed missing ones at the points farthest from their centroids."""
    while True:
        farthest_points = (
            points.select("point", model.nearest().alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(F.max(F.struct("nearest.squared_distance", "point")).alias("worst"))
            .collect()
        )
        centroids = [
            model.centres[cluster]
            for cluster in sorted(row.cluster for row in farthest_points)
        ]
        squared_distance, point = max(row.worst for row in farthest_points)
        # Distances below this tolerance are rounding error; distinct points are much farther apart.
        if len(centroids) == k or squared_distance < 1e-18:
            return AudioClusterModel(model.scales, centroids)
        model = AudioClusterModel(model.scales, [*centroids, point])


def similar_tracks(
    tracks: DataFrame, k: int = 5, cell_size: int = DEFAULT_CELL_SIZE
) -> DataFrame:
    """Find each track's `k` nearest neighbours by standardised, per-track mean audio features."""
    features_df = checkpoint_dataframe(
        filter_not_null(filter_valid_audio_features(tracks), "track_id")
        .groupBy(F.col("track_id").alias("id"))
        .agg(
            *(
                (F.sum(name) / F.count("*")).cast("double").alias(name)
                for name in AUDIO_FEATURES
            )
        )
    )
    scales = feature_scales(features_df)
    points = features_df.selectExpr("id", *scaled_features_sql(scales)).toDF(
        *features_df.columns
    )
    non_constant_cols = [name for name, scale in zip(AUDIO_FEATURES, scales) if scale]
    neighbours = nearest_neighbours(
        points, non_constant_cols or AUDIO_FEATURES[:1], k, cell_size
    )
    return neighbours.withColumnRenamed("id", "track_id")
