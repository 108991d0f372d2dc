"""Recommend new markets to an artist based on where similar artists perform well.

An artist's profile holds their log streams per market and genre, and profiles are compared by
cosine similarity. The similarity-weighted sum of all other artists' market profiles is equivalent
to multiplying by a single affinity matrix, which avoids a pairwise join of artists.

Every market and genre is included, however rare. Markets are scored in fixed-size blocks. If there
are more features than profile dimensions, the rarer features share dimensions with others.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trackmart.operators.joins import left_lookup
from trackmart.operators.linear import (
    MAX_DENSE_SIZE,
    make_dense_reader,
    outer_product_sum,
)
from trackmart.operators.rows import filter_not_null, first_rows_per_key
from trackmart.operators.windows import RowNumber, with_window_measures
from trackmart.schemas import build_schema
from trackmart.sources.scratch import checkpoint_dataframe, new_scratch_path
from trackmart.sources.tables import Table

# A shared genre is a stronger signal of artist similarity than a shared market.
_GENRE_WEIGHT = 4

_CANDIDATES_SCHEMA = build_schema("artist_name", "country", score=DoubleType())


def recommend_markets(
    tracks: DataFrame, per_artist: int = 3, block_size: int = MAX_DENSE_SIZE - 1
) -> DataFrame:
    """For each artist with streams, return the top-scoring markets where they have none.

    `score` is the market's similarity-weighted share of log streams, from 0 to 1. A market with
    few streams, such as a misspelt country code, has a small share and therefore ranks last.
    """
    spark = tracks.sparkSession
    valid_df = filter_not_null(tracks, "artist_name").filter("stream_count > 0")
    unpivoted_df = valid_df.unpivot(
        ["artist_name", "stream_count"], ["country", "genre"], "kind", "trait"
    )
    weight = F.when(F.col("kind") == "genre", _GENRE_WEIGHT).otherwise(1)
    log_streams = F.log1p(F.sum(F.col("stream_count").cast("double")))
    features_df = checkpoint_dataframe(
        unpivoted_df.groupBy("artist_name", "kind", "trait").agg(
            (weight * log_streams).alias("value")
        )
    )
    # Feature indices start at 1, with markets before genres.
    counts = filter_not_null(features_df, "trait").groupBy("kind", "trait").count()
    feature_index = with_window_measures(
        counts, [], ["kind", F.desc("count"), "trait"], number=RowNumber()
    )
    num_features, num_markets = feature_index.selectExpr(
        "count(*)", "count_if(kind = 'country')"
    ).first()
    indexed_df = left_lookup(
        features_df, feature_index.drop("count"), ["kind", "trait"]
    )

    num_dims = min(num_features, MAX_DENSE_SIZE - 1)
    candidates = Table(
        spark,
        new_scratch_path(spark, "market_advice"),
        _CANDIDATES_SCHEMA,
        starts_empty=True,
    )
    for block_start in range(1, num_markets + 1, block_size):
        block = range(block_start, min(block_start + block_size, num_markets + 1))
        block_df = feature_index.filter(F.col("number").between(block[0], block[-1]))
        markets = [
            market for _, market in sorted(block_df.select("number", "trait").collect())
        ]
        profiles = checkpoint_dataframe(
            _build_artist_profiles(indexed_df, num_dims, block)
        )
        affinity = outer_product_sum(
            profiles, "traits", "success", (num_dims + 1, len(block) + 1)
        )
        candidates.append(
            profiles.mapInArrow(
                _make_recommender(affinity, markets, per_artist), _CANDIDATES_SCHEMA
            )
        )
    order_by = [F.desc("score"), "country"]
    top_markets = first_rows_per_key(
        candidates.read(), ["artist_name"], order_by, per_artist
    )
    return top_markets.select("artist_name", "rank", "country", "score")


def _build_artist_profiles(
    indexed_df: DataFrame, num_dims: int, block: range
) -> DataFrame:
    """Build each artist's feature vector (`traits`) and market vector for `block` (`success`).

    Both are divided by the feature vector's L2 norm. The last feature is a small bias term, so
    artists with no other features get the top markets overall. The last `success` entry is the
    total across all markets.
    """
    in_block = f"number BETWEEN {block[0]} AND {block[-1]}"
    by_dim = indexed_df.groupBy(
        "artist_name", F.expr(f"(number - 1) % {num_dims} AS index")
    ).agg(
        F.expr(
            f"collect_list(IF({in_block}, struct(number - {block[0]} AS index, value), NULL))"
        ).alias("success"),
        F.expr(
            "sum(IF(kind = 'country' AND number IS NOT NULL, value, 0)) AS in_markets"
        ),
        F.sum("value").alias("value"),
    )
    artists = by_dim.groupBy("artist_name").agg(
        F.expr("collect_list(IF(index IS NULL, NULL, struct(index, value))) AS traits"),
        F.expr("flatten(collect_list(success)) AS success"),
        F.expr("sum(in_markets) AS in_markets"),
        F.expr("sqrt(1 + sum(IF(index IS NULL, 0, value * value))) AS length"),
    )

    def append_and_normalise(name: str, last_index: int, last_value: str) -> str:
        entries = f"array_append({name}, struct({last_index}L AS index, {last_value} AS value))"
        return f"transform({entries}, x -> struct(x.index, x.value / length AS value)) AS {name}"

    return artists.selectExpr(
        "artist_name",
        append_and_normalise("traits", num_dims, "1D"),
        append_and_normalise("success", len(block), "in_markets"),
    )


def _make_recommender(affinity: np.ndarray, markets: list[str], per_artist: int):
    read_features = make_dense_reader("traits", affinity.shape[0])
    read_market_vectors = make_dense_reader("success", affinity.shape[1])

    def recommend(batches):
        countries = pa.array(markets, pa.string())
        for batch in batches:
            raw_scores = read_features(batch) @ affinity
            scores = raw_scores[:, :-1] / raw_scores[:, -1:]
            scores[read_market_vectors(batch)[:, :-1] > 0] = 0
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :per_artist]
            artist_idx, rank_idx = np.nonzero(
                np.take_along_axis(scores, top_indices, axis=1)
            )
            market_idx = top_indices[artist_idx, rank_idx]
            yield pa.record_batch(
                {
                    "artist_name": batch.column("artist_name").take(artist_idx),
                    "country": countries.take(market_idx),
                    "score": scores[artist_idx, market_idx],
                }
            )

    return recommend
