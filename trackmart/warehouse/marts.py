"""Daily artist and monthly genre marts.

Periods are based on the release date, and stream counts are cumulative totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmart import schemas
from trackmart.functions.arithmetic import percent_change
from trackmart.operators.aggregates import distinct_counts, means, sums
from trackmart.operators.rows import filter_not_null, sort_rows
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import lag_previous, rank_within_group, share_of_total
from trackmart.session import run_concurrently

ARTIST_DAY_KEY = ("artist_id", "release_date")
ARTIST_DAY_DISTINCT_COUNTS = {"track_count": "track_id", "country_reach": "country"}
GENRE_MONTH_KEY = ("release_month", "release_year", "genre")
GENRE_MONTH_MEAN_COLUMNS = ("popularity", "danceability", "energy", "tempo")
GENRE_MONTH_DISTINCT_COUNTS = {
    "unique_tracks": "track_id",
    "unique_artists": "artist_id",
    "market_reach": "country",
}
# Fact table columns required by the monthly mart.
GENRE_MONTH_INPUT_COLUMNS = (
    *GENRE_MONTH_KEY,
    *GENRE_MONTH_MEAN_COLUMNS,
    *schemas.STREAM_KEY,
    "artist_id",
    "stream_count",
)


def rounded_means(*columns: str) -> list[Column]:
    """Return `avg_<column>` aggregates rounded to the scale defined in the mart schemas."""
    return means(
        **{column: schemas.COLUMN_TYPES[f"avg_{column}"] for column in columns}
    )


def daily_top_artists(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate streams, popularity and reach per artist and release date, ranked by streams."""
    date_skew, artist_skew = run_concurrently(
        fact.sparkSession,
        lambda: measure_skew(fact, ["release_date"]),
        lambda: measure_skew(filter_not_null(fact, "artist_id"), ["artist_id"]),
    )
    artist_names = artists.select("artist_id", "artist_name")
    is_hot_key = artist_skew.is_hot()
    totals = _aggregate_partitioned_by_artist(fact.filter(~is_hot_key)).join(
        artist_names, "artist_id"
    )
    if artist_skew.has_hot_keys:
        # Aggregate before joining the names, so even a hot key has only one row per date.
        hot_key_totals = _aggregate_skewed_artists(fact.filter(is_hot_key)).join(
            artist_names.filter(is_hot_key), "artist_id"
        )
        totals = totals.unionByName(hot_key_totals)
    ranked = rank_within_group(
        totals, ["release_date"], "total_streams", "rank_by_streams", date_skew
    )
    return ranked.select(*schemas.DAILY_TOP_ARTISTS_SCHEMA.names)


def _artist_day_totals(fact: DataFrame, *distinct_count_aggs: Column) -> DataFrame:
    return fact.groupBy(*ARTIST_DAY_KEY).agg(
        *sums(total_streams="stream_count"),
        *rounded_means("popularity"),
        *distinct_count_aggs,
    )


def _aggregate_partitioned_by_artist(fact: DataFrame) -> DataFrame:
    """Aggregate per artist and release date with a single shuffle on `artist_id`.

    Both distinct counts and the downstream join to artist names reuse that partitioning.
    """
    partitioned = fact.repartition("artist_id")
    for alias, column in ARTIST_DAY_DISTINCT_COUNTS.items():
        window = Window.partitionBy(*ARTIST_DAY_KEY).orderBy(F.asc_nulls_last(column))
        partitioned = partitioned.withColumn(alias, F.dense_rank().over(window))
    distinct_count_aggs = (
        F.max(F.when(F.isnull(column), 0).otherwise(F.col(alias)))
        .cast("long")
        .alias(alias)
        for alias, column in ARTIST_DAY_DISTINCT_COUNTS.items()
    )
    return _artist_day_totals(partitioned, *distinct_count_aggs)


def _aggregate_skewed_artists(fact: DataFrame) -> DataFrame:
    """Aggregate per artist and release date for artists with too many rows for one task.

    The trade-off is that the distinct counts shuffle multiple copies of each row.
    """
    return _artist_day_totals(fact, *distinct_counts(**ARTIST_DAY_DISTINCT_COUNTS))


def genre_month_totals(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the monthly genre aggregates that depend only on that month's fact rows."""
    return (
        filter_not_null(fact, "genre")
        .groupBy(*within, *GENRE_MONTH_KEY)
        .agg(
            *sums(total_streams="stream_count"),
            *rounded_means(*GENRE_MONTH_MEAN_COLUMNS),
            *distinct_counts(**GENRE_MONTH_DISTINCT_COUNTS),
        )
    )


def with_share_and_growth(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add each genre's fraction of monthly streams and growth over its previous month with data."""
    return totals.withColumns(
        {
            "genre_share_pct": share_of_total(
                "total_streams", [*within, "release_month"]
            ),
            "prev_month_streams": lag_previous(
                "total_streams", [*within, "genre"], "release_month"
            ),
        }
    ).withColumn(
        "mom_growth_pct",
        percent_change(F.col("total_streams"), F.col("prev_month_streams")),
    )


def monthly_genre_trends(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute streams, audio features, reach, share and growth per release month and genre.

    If `within` columns are given, the metrics are computed independently for each group.
    """
    return with_share_and_growth(genre_month_totals(fact, within), within)


def sort_monthly_mart(monthly_mart: DataFrame) -> DataFrame:
    """Sort the monthly mart by month and total streams, both descending, then by genre."""
    return sort_rows(monthly_mart, ["release_month", "total_streams"], ["genre"])
