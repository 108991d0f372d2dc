"""Decompose stream counts into artist effects and market effects.

Log streams are modelled as a mean plus an artist effect plus a country effect, with a ridge penalty
on the effects. Each effect is reported as a multiplier on streams.

Given the country effects, an artist's effect depends only on that artist's rows. Substituting it
leaves one equation per country. The system is solved by conjugate gradients on DataFrames, so it
scales to any number of countries.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from trackmart.operators.joins import salted_join
from trackmart.operators.linear import (
    MAX_DENSE_SIZE,
    conjugate_gradients,
    outer_product_sum,
)
from trackmart.operators.rows import filter_not_null, top_k
from trackmart.operators.skew import measure_skew
from trackmart.schemas import build_schema
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.sources.tables import create_local_dataframe


def artist_market_effects(
    tracks: DataFrame, penalty: float = 5.0, preconditioner_size: int = MAX_DENSE_SIZE
) -> DataFrame:
    """Return one row per artist and per country, with its `row_count` and `multiplier`.

    `preconditioner_size` affects only the number of iterations, not the result.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    matrix = _PlayMatrix(tracks, penalty)

    def matvec(state: DataFrame) -> DataFrame:
        directions = matrix.with_values(state.select("country", "direction"), "country")
        absorbed_df = matrix.absorbed_by_artists(directions, "rows * direction")
        product = (F.col("row_count") + penalty) * F.col("direction") - F.col(
            "absorbed"
        )
        joined_df = state.join(absorbed_df.select("country", "absorbed"), "country")
        return joined_df.withColumn("image", product).drop("absorbed")

    equations = matrix.absorbed_by_artists(matrix.pairs, "excess").selectExpr(
        "country", "row_count", "excess - absorbed AS target"
    )
    country_effects = conjugate_gradients(
        equations, matvec, _build_preconditioner(matrix, preconditioner_size)
    )
    pairs_with_effects = matrix.with_values(
        country_effects.select("country", "solution"), "country"
    )
    artist_effects = matrix.artist_effects(
        pairs_with_effects, "excess - rows * solution"
    )
    return artist_effects.selectExpr(
        "'artist' AS kind",
        "artist_name AS name",
        "row_count",
        "exp(effect) AS multiplier",
    ).union(
        country_effects.selectExpr("'country'", "country", "row_count", "exp(solution)")
    )


class _PlayMatrix:
    """Row count (`rows`) and sum of mean-centred log streams (`excess`) per artist-country pair."""

    def __init__(self, tracks: DataFrame, penalty: float):
        valid_df = filter_not_null(tracks, "artist_name", "country").filter(
            "stream_count >= 0"
        )
        log_streams = F.log1p("stream_count")
        self.penalty = penalty
        self.pairs = checkpoint_dataframe(
            valid_df.withColumn(
                "excess", log_streams - valid_df.agg(F.avg(log_streams)).scalar()
            )
            .groupBy("artist_name", "country")
            .agg(F.count("*").alias("rows"), F.sum("excess").alias("excess"))
        )
        self._skew = {
            key: measure_skew(self.pairs, [key]) for key in ("artist_name", "country")
        }

    def with_values(self, values_df: DataFrame, join_key: str) -> DataFrame:
        """Join per-artist or per-country values onto the pairs."""
        return salted_join(self.pairs, values_df, [join_key], skew=self._skew[join_key])

    def artist_effects(self, pairs: DataFrame, target_sql: str) -> DataFrame:
        """Compute the ridge estimate of each artist's `effect` on the `target_sql` expression."""
        effect = F.sum(F.expr(target_sql)) / (F.sum("rows") + self.penalty)
        aggregates = (F.sum("rows").alias("row_count"), effect.alias("effect"))
        return pairs.groupBy("artist_name").agg(*aggregates)

    def absorbed_by_artists(self, pairs: DataFrame, target_sql: str) -> DataFrame:
        """Return per-country totals and the part of `target_sql` `absorbed` by artist effects."""
        effects = self.artist_effects(pairs, target_sql).drop("row_count")
        return (
            self.with_values(effects, "artist_name")
            .groupBy("country")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("excess").alias("excess"),
                F.expr("sum(rows * effect) AS absorbed"),
            )
        )


def _build_preconditioner(
    matrix: _PlayMatrix, block_size: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a preconditioner: a dense block for the largest countries, diagonal for the rest."""
    spark = matrix.pairs.sparkSession
    totals = matrix.pairs.groupBy("country").agg(F.sum("rows").alias("rows"))
    top_countries = dict(top_k(totals, block_size, ["rows"], ["country"]).collect())

    def build_country_lookup(name: str, values, dtype) -> DataFrame:
        records = (
            {"country": country, name: value}
            for country, value in zip(top_countries, values)
        )
        return F.broadcast(
            create_local_dataframe(
                spark, records, build_schema("country", **{name: dtype})
            )
        )

    country_index = build_country_lookup(
        "index", range(len(top_countries)), IntegerType()
    )
    # Collect only the largest countries to bound the size of each artist's list.
    entries = F.collect_list(
        F.when(F.isnotnull("index"), F.struct("index", "rows"))
    ).alias("own")
    artist_vectors = (
        matrix.pairs.join(country_index, "country", "left")
        .groupBy("artist_name")
        .agg(entries, F.sqrt(F.sum("rows") + matrix.penalty).alias("scale"))
        .selectExpr(
            "transform(own, x -> struct(x.index, x.rows / scale AS value)) AS entries"
        )
    )
    gram = outer_product_sum(
        artist_vectors, "entries", "entries", (len(top_countries), len(top_countries))
    )
    inverse = np.linalg.inv(
        np.diag([count + matrix.penalty for count in top_countries.values()]) - gram
    )

    def precondition(state: DataFrame) -> DataFrame:
        residuals = dict(
            state.join(country_index, "country").select("country", "residual").collect()
        )
        block_solution = inverse @ [residuals[country] for country in top_countries]
        diagonal_solution = F.col("residual") / (F.col("row_count") + matrix.penalty)
        joined_df = state.join(
            build_country_lookup("guess", block_solution, DoubleType()),
            "country",
            "left",
        )
        return joined_df.withColumn("guess", F.coalesce("guess", diagonal_solution))

    return precondition
