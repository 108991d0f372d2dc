"""Standard analytical reports on the star schema and the marts."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trackmart.functions.arithmetic import percentage, widen_to_decimal
from trackmart.functions.dates import month_label
from trackmart.operators.aggregates import distinct_counts, sum_or_zero, sums
from trackmart.operators.joins import salted_join
from trackmart.operators.rows import is_in_periods, filter_not_null, top_k
from trackmart.operators.skew import measure_skew
from trackmart.session import run_concurrently
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.warehouse.star import Star

TOP_ARTISTS_ROWS = 25

# Pre-aggregate each side to one row per artist to avoid skewed joins.
CHART_LEADERS_SQL = """
WITH leaders AS (
    SELECT artist_id, count(*) AS days_on_top, max(release_date) AS last_on_top
    FROM {marts}.daily_top_artists
    WHERE rank_by_streams = 1 AND release_date IS NOT NULL
    GROUP BY artist_id
),
albums AS (SELECT artist_id, count(*) AS album_count FROM {core}.dim_album GROUP BY artist_id),
facts AS (SELECT artist_id, count(*) AS fact_rows FROM {core}.fact_streams GROUP BY artist_id)
SELECT artist_id, artist_name, days_on_top, last_on_top,
       coalesce(album_count, 0) AS album_count, fact_rows
FROM leaders
JOIN {core}.dim_artist USING (artist_id)
JOIN facts USING (artist_id)
LEFT JOIN albums USING (artist_id)
"""


def fk_match_rate(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the count and percentage of fact rows with a match in the artist dimension."""
    artist_counts = fact.groupBy("artist_id").count()
    dimension_keys = (
        artists.select("artist_id").distinct().withColumn("known", F.lit(True))
    )
    match_counts = artist_counts.join(dimension_keys, "artist_id", "left").agg(
        sum_or_zero("count").alias("fact_rows"),
        sum_or_zero(F.when(F.col("known"), F.col("count"))).alias("matched_artist"),
    )
    match_pct = percentage(
        F.col("matched_artist"), F.col("fact_rows"), DecimalType(5, 2)
    )
    return match_counts.withColumn("match_pct", match_pct)


def star_join(star: Star) -> DataFrame:
    """Join the fact table to the artist and album dimensions, dropping rows unmatched in either."""
    fact = filter_not_null(star.fact, "artist_id", "album_id")
    id_columns = ("stream_id", "track_id", "track_name")
    value_columns = (
        "country",
        "genre",
        "release_date",
        "stream_count",
        "popularity",
        "duration_min",
    )
    albums = star.albums.selectExpr(
        "album_id",
        "album_name",
        "label",
        "genre AS album_genre",
        "release_year AS album_year",
    )
    album_skew, artist_skew = run_concurrently(
        fact.sparkSession,
        lambda: measure_skew(fact, ["album_id"]),
        lambda: measure_skew(fact, ["artist_id"]),
    )
    denormalized = fact.select("artist_id", "album_id", *id_columns, *value_columns)
    denormalized = salted_join(denormalized, albums, ["album_id"], skew=album_skew)
    artists = star.artists.select("artist_id", "artist_name")
    denormalized = salted_join(denormalized, artists, ["artist_id"], skew=artist_skew)
    return denormalized.select(
        *id_columns, "artist_name", *albums.columns[1:], *value_columns
    )


def top_tracks(star: Star, k: int = 10) -> DataFrame:
    """Return the `k` most streamed tracks with their artist and album name, genre and year.

    Fact rows below the k-th highest stream count are filtered out before the join. If orphaned
    foreign keys leave fewer than `k` rows, the full fact table is joined instead.
    """
    keyed_fact = filter_not_null(star.fact, "artist_id", "album_id")
    top_counts = top_k(keyed_fact.select("stream_count"), k, ["stream_count"]).collect()
    cutoff = F.lit(top_counts[-1].stream_count if top_counts else None)
    candidates = keyed_fact.filter(
        F.isnull("stream_count") | (F.col("stream_count") >= cutoff)
    )
    report = checkpoint_dataframe(
        _join_and_select_top_tracks(replace(star, fact=candidates), k)
    )
    return report if report.count() == k else _join_and_select_top_tracks(star, k)


def _join_and_select_top_tracks(star: Star, k: int) -> DataFrame:
    joined = star_join(star).selectExpr(
        "stream_id",
        "artist_name",
        "album_name",
        "album_genre AS genre",
        "album_year AS release_year",
        "country",
        "stream_count",
        "popularity",
        "duration_min",
    )
    return top_k(joined, k, ["stream_count"], joined.drop("stream_count").columns)


def top_artists(
    daily_mart: DataFrame, max_rank: int = 5, k: int = TOP_ARTISTS_ROWS
) -> DataFrame:
    """Return the first `k` rows ranked `max_rank` or better, latest release date first."""
    top_ranked = daily_mart.filter(F.col("rank_by_streams") <= max_rank).selectExpr(
        "release_date",
        "rank_by_streams AS rank",
        "artist_name",
        "total_streams",
        "track_count",
        "country_reach",
    )
    return top_k(top_ranked, k, ["release_date"], ["rank", "artist_name"])


def filter_latest_chart_dates(fact: DataFrame, k: int = TOP_ARTISTS_ROWS) -> DataFrame:
    """Filter the fact table to the latest `k` release dates that have a non-null artist.

    Each such date contributes at least one row to `top_artists` and is ranked independently, so
    older dates cannot affect the first `k` rows and do not need to be ranked.
    """
    dates = filter_not_null(fact, "artist_id").select("release_date").distinct()
    latest_dates = top_k(dates, k, ["release_date"]).collect()
    return fact.filter(is_in_periods("release_date", [day for (day,) in latest_dates]))


def format_genre_shares(monthly_totals: DataFrame) -> DataFrame:
    """Add a YYYY-MM `month` and `share_pct`, a percentage rounded once from the exact share."""
    month_total = F.sum(widen_to_decimal("total_streams")).over(
        Window.partitionBy("release_month")
    )
    return monthly_totals.withColumns(
        {
            "month": month_label("release_month"),
            "share_pct": percentage(F.col("total_streams"), month_total),
        }
    )


def genre_growth(monthly_mart: DataFrame, k: int = 20) -> DataFrame:
    """Return genre share and growth for the top `k` rows by latest month, then most streams."""
    top_genres = top_k(
        format_genre_shares(monthly_mart),
        k,
        ["release_month", "total_streams"],
        ["genre"],
    )
    return top_genres.select(
        "month", "genre", "total_streams", "share_pct", "mom_growth_pct"
    )


def release_year_summary(fact: DataFrame) -> DataFrame:
    """Return the row count, date range, distinct artists and total streams per year partition."""
    return fact.groupBy("release_year").agg(
        F.count("*").alias("row_count"),
        F.min("release_date").alias("first_date"),
        F.max("release_date").alias("last_date"),
        *distinct_counts(artists="artist_id"),
        *sums(total_streams="stream_count"),
    )
