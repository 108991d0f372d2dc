"""Chart rankings for tracks, artists and labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmart.functions.arithmetic import fraction, widen_to_decimal
from trackmart.operators.aggregates import sum_or_zero, sums
from trackmart.operators.rows import filter_not_null
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import (
    Rank,
    RowNumber,
    RunningSum,
    GroupTotal,
    lag_previous,
    with_window_measures,
    rank_within_group,
    top_n_per_group,
)
from trackmart.schemas import ALBUM_KEY
from trackmart.sources.tables import full_refresh


def top_tracks_per_market(tracks: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` tracks by streams for each country and genre, including ties."""
    market_key = ["country", "genre"]
    valid_tracks = filter_not_null(tracks, *market_key, "track_id", "stream_count")
    totals = valid_tracks.groupBy(*market_key, "track_id").agg(
        *sums(total_streams="stream_count")
    )
    return top_n_per_group(
        totals, market_key, "total_streams", n, measure_skew(valid_tracks, market_key)
    )


def all_time_chart(tracks: DataFrame) -> DataFrame:
    """Return every row with its global position by stream count and a running total of streams."""
    df = tracks.selectExpr(
        "track_id", "country", "stream_count", "nvl(stream_count, 0) AS plays"
    )
    order_by = [
        F.desc_nulls_last("stream_count"),
        *map(F.asc_nulls_last, ("track_id", "country")),
    ]
    chart = with_window_measures(
        df, [], order_by, position=RowNumber(), running_streams=RunningSum("plays")
    )
    return chart.select(
        "position", "track_id", "country", "stream_count", "running_streams"
    )


def export_all_time_chart(tracks: DataFrame, path: str) -> DataFrame:
    """Write `all_time_chart` so that it is globally sorted when read in filename order."""
    return full_refresh(all_time_chart(tracks).sortWithinPartitions("position"), path)


def artist_rank_movement(tracks: DataFrame) -> DataFrame:
    """Rank artists per release month and classify their movement as new, back, up, down or same."""
    valid_tracks = filter_not_null(tracks, "artist_name", "release_date").withColumn(
        "release_month", F.trunc("release_date", "month")
    )
    totals = valid_tracks.groupBy("release_month", "artist_name").agg(
        sum_or_zero("stream_count").alias("total_streams")
    )
    month_skew = measure_skew(valid_tracks, ["release_month"])
    ranked = rank_within_group(
        totals, ["release_month"], "total_streams", skew=month_skew
    )

    last_charted_month = lag_previous("release_month", ["artist_name"], "release_month")
    last_charted_rank = lag_previous("rank", ["artist_name"], "release_month")
    prev_rank = F.when(
        F.add_months(last_charted_month, 1) == F.col("release_month"), last_charted_rank
    )
    movement = (
        F.when(last_charted_month.isNull(), "new")
        .when(prev_rank.isNull(), "back")
        .when(F.col("rank") < prev_rank, "up")
        .when(F.col("rank") > prev_rank, "down")
        .otherwise("same")
    )
    return ranked.withColumns({"prev_rank": prev_rank, "movement": movement})


def artist_chart_streaks(tracks: DataFrame, max_rank: int = 5) -> DataFrame:
    """Find each artist's consecutive-day streaks in the top `max_rank`, ranked as in the daily mart."""
    valid_tracks = filter_not_null(tracks, "release_date", "artist_name")
    totals = valid_tracks.groupBy("release_date", "artist_name").agg(
        *sums(total_streams="stream_count")
    )
    date_skew = measure_skew(valid_tracks, ["release_date"])
    top_artists = top_n_per_group(
        totals, ["release_date"], "total_streams", max_rank, date_skew
    )
    # Gaps and islands: with one row per artist and day, date - row number is constant in a streak.
    row_num = F.row_number().over(
        Window.partitionBy("artist_name").orderBy("release_date")
    )
    return (
        top_artists.withColumn("streak", F.unix_date("release_date") - row_num)
        .groupBy("artist_name", "streak")
        .agg(
            F.min("release_date").alias("start_date"),
            F.max("release_date").alias("end_date"),
            F.count("*").alias("days"),
            F.min("rank").alias("best_rank"),
            *sums(total_streams="total_streams"),
        )
        .drop("streak")
    )


def label_market_share(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Rank labels by stream share per release year, attributing streams to the album's label."""
    valid_tracks = filter_not_null(tracks, *ALBUM_KEY, "release_date").withColumn(
        "release_year", F.year("release_date")
    )
    # Pre-aggregate to one row per album and year so that a large album cannot skew the join.
    album_totals = valid_tracks.groupBy(*ALBUM_KEY, "release_year").agg(
        *sums(plays="stream_count")
    )
    labels = filter_not_null(albums, "label").select(*ALBUM_KEY, "label")
    totals = (
        album_totals.join(labels, list(ALBUM_KEY))
        .groupBy("release_year", "label")
        .agg(
            sum_or_zero("plays").alias("total_streams"),
            F.count_distinct("artist_name").alias("artists"),
            F.count("*").alias("albums"),
        )
    )
    ranked = with_window_measures(
        totals.withColumn("plays", widen_to_decimal("total_streams")),
        ["release_year"],
        [F.desc("total_streams")],
        measure_skew(valid_tracks, ["release_year"]),
        year_plays=GroupTotal("plays"),
        rank=Rank("total_streams"),
    )
    share = fraction(F.col("plays"), F.col("year_plays"))
    return ranked.select(*totals.columns, share.alias("share"), "rank")
