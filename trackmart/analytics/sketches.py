"""Approximate aggregations that use fixed-size sketches to avoid shuffling every key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from trackmart.functions.arithmetic import fraction
from trackmart.operators.aggregates import sums
from trackmart.operators.rows import filter_not_null
from trackmart.operators.windows import RowNumber, with_window_measures
from trackmart.schemas import build_schema
from trackmart.sources.tables import Table
from trackmart.warehouse.store import MARTS, Warehouse

# 2^13 registers or entries: a standard error near 1% for counts, and under 0.006 for overlaps.
HLL_LG_CONFIG_K = 13
# KLL sketches of this size have a rank error under 0.1%. Unlike `percentile_approx`, they
# preserve bigint precision, so an estimate is always a value from the input.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_ARTIST_BUCKETS = 2**13

GENRE_REACH_SKETCHES = build_schema(
    "genre",
    "release_month",
    row_count=LongType(),
    tracks=BinaryType(),
    artists=BinaryType(),
)


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches skip, are still counted."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def genre_reach_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of `genre_reach_sketches`."""
    return warehouse.table(f"{MARTS}/genre_reach_sketches", GENRE_REACH_SKETCHES)


def genre_reach_sketches(tracks: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of tracks and artists per genre and release month."""
    return (
        filter_not_null(tracks, "genre", "release_date")
        .groupBy("genre", F.trunc("release_date", "month").alias("release_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(_hash_for_sketch("track_id"), HLL_LG_CONFIG_K).alias(
                "tracks"
            ),
            F.hll_sketch_agg(_hash_for_sketch("artist_name"), HLL_LG_CONFIG_K).alias(
                "artists"
            ),
        )
    )


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct tracks and artists per genre by month, year and all time."""
    periods_sql = (
        "stack(3, 'month', release_month, 'year', trunc(release_month, 'year'), 'all', NULL)"
        " AS (grain, period_start)"
    )
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("genre", "grain", "period_start")
        .agg(
            *sums(row_count="row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("approx_tracks"),
            F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("approx_artists"),
        )
    )


def stream_quantiles(tracks: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of streams per genre and release year."""
    sketch = F.kll_sketch_agg_bigint("stream_count", QUANTILE_SKETCH_SIZE)
    return (
        filter_not_null(tracks, "genre", "release_date", "stream_count")
        .groupBy("genre", F.year("release_date").alias("release_year"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantile)).alias(name)
                for name, quantile in QUANTILES.items()
            ),
        )
    )


def dominant_artists(tracks: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find artists with at least `min_share` of all streams, without shuffling every artist.

    The first pass sums streams into a fixed number of hash buckets. A bucket's total is an upper
    bound for each of its artists, so the second pass only aggregates heavy-hitter buckets by name.
    """
    streamed_tracks = filter_not_null(tracks, "artist_name").filter("stream_count > 0")
    bucket = F.pmod(F.xxhash64("artist_name"), F.lit(_ARTIST_BUCKETS))
    bucket_totals = dict(
        streamed_tracks.groupBy(bucket).agg(F.sum("stream_count")).collect()
    )
    all_streams = sum(bucket_totals.values())
    heavy_buckets = [
        index
        for index, total in bucket_totals.items()
        if total >= min_share * all_streams
    ]
    return (
        streamed_tracks.filter(bucket.isin(heavy_buckets))
        .groupBy("artist_name")
        .agg(*sums(approx_streams="stream_count"))
        .filter(F.col("approx_streams") >= min_share * all_streams)
        .withColumn("all_streams", F.lit(all_streams).cast("long"))
    )


def market_overlap(tracks: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the artist sets for each pair of countries."""
    sketches = (
        filter_not_null(tracks, "country", "artist_name")
        .groupBy("country")
        .agg(
            F.theta_sketch_agg(_hash_for_sketch("artist_name"), HLL_LG_CONFIG_K).alias(
                "artists"
            )
        )
    )
    markets = with_window_measures(sketches, [], ["country"], number=RowNumber())
    # Equi-join each market to all lower row numbers, so each pair is generated exactly once.
    left = markets.selectExpr("number", "country AS country_a", "artists AS artists_a")
    right = markets.filter("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number",
        "country AS country_b",
        "artists AS artists_b",
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("artists_a", "artists_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("artists_a", "artists_b", HLL_LG_CONFIG_K + 2)
    )
    return left.join(right, "number").select(
        "country_a",
        "country_b",
        fraction(intersection_size, union_size).alias("approx_jaccard"),
    )
