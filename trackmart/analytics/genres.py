"""Genre trends, market affinity and audio feature statistics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmart.functions.arithmetic import fraction, percent_change, widen_to_decimal
from trackmart.functions.dates import month_index
from trackmart.operators.aggregates import sum_or_zero, sums
from trackmart.operators.quantiles import with_cumulative_counts, quantile
from trackmart.operators.rows import filter_not_null
from trackmart.operators.windows import GroupTotal, share_of_total
from trackmart.schemas import AUDIO_FEATURES
from trackmart.sources.scratch import checkpoint_dataframe

QUARTILES = {"p25": Fraction(1, 4), "median": Fraction(1, 2), "p75": Fraction(3, 4)}
_PROFILE_KEY = ("genre", "feature")


def calendar_trends(tracks: DataFrame) -> DataFrame:
    """Compute monthly streams per genre with a rolling 12-month total and MoM and YoY growth.

    Each series starts at the genre's first release month. Unlike in the monthly mart, months
    without releases are filled with 0.
    """
    valid_tracks = filter_not_null(tracks, "genre", "release_date")
    totals = valid_tracks.groupBy(
        "genre", F.trunc("release_date", "month").alias("release_month")
    ).agg(sum_or_zero("stream_count").alias("plays"))
    calendar_end = valid_tracks.agg(F.add_months(F.max("release_date"), 1)).scalar()
    window = Window.partitionBy("genre").orderBy("release_month")
    next_release_month = F.coalesce(F.lead("release_month").over(window), calendar_end)
    gap_filled = (
        totals.withColumn(
            "span", month_index(next_release_month) - month_index("release_month")
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "genre",
            F.add_months("release_month", "step").alias("release_month"),
            F.when(F.col("step") == 0, F.col("plays"))
            .otherwise(0)
            .alias("total_streams"),
        )
    )
    streams = F.col("total_streams")
    return gap_filled.withColumns(
        {
            "rolling_12m_streams": F.sum(streams).over(window.rowsBetween(-11, 0)),
            "month_ago": F.lag(streams, 1).over(window),
            "year_ago": F.lag(streams, 12).over(window),
        }
    ).select(
        *gap_filled.columns,
        "rolling_12m_streams",
        percent_change(streams, F.col("month_ago")).alias("mom_growth_pct"),
        percent_change(streams, F.col("year_ago")).alias("yoy_growth_pct"),
    )


def market_affinity(tracks: DataFrame) -> DataFrame:
    """Compute each genre's share of streams per country and its `lift` over its global share."""
    streamed_tracks = filter_not_null(tracks, "country", "genre").filter(
        "stream_count > 0"
    )
    totals = streamed_tracks.groupBy("country", "genre").agg(
        *sums(total_streams="stream_count")
    )
    genre_streams = F.sum(widen_to_decimal("total_streams")).over(
        Window.partitionBy("genre")
    )
    global_share = fraction(
        genre_streams,
        streamed_tracks.agg(F.sum(widen_to_decimal("stream_count"))).scalar(),
    )
    shares = totals.withColumn(
        "market_share", share_of_total("total_streams", ["country"])
    )
    return shares.withColumn("lift", F.col("market_share") / global_share)


def audio_profile(tracks: DataFrame) -> DataFrame:
    """Compute mean, stddev, exact quartiles and popularity correlation per genre and feature."""
    histogram = with_cumulative_counts(
        checkpoint_dataframe(_feature_histogram(tracks)),
        _PROFILE_KEY,
        "value",
        group_sum=GroupTotal("value_sum"),
        group_rated=GroupTotal("rated"),
        group_rated_sum=GroupTotal("rated_sum"),
    )
    frequency = F.col("rows")
    deviation = _deviation("group_sum", "group_rows")
    return histogram.groupBy(*_PROFILE_KEY).agg(
        F.sum(frequency).alias("value_count"),
        fraction(F.sum("value_sum"), F.sum(frequency)).alias("mean"),
        F.sqrt(fraction(F.sum(frequency * deviation**2), F.sum(frequency) - 1)).alias(
            "stddev"
        ),
        *(
            quantile("value", q).cast("double").alias(name)
            for name, q in QUARTILES.items()
        ),
        _popularity_correlation().alias("popularity_corr"),
    )


def _feature_histogram(tracks: DataFrame) -> DataFrame:
    """Aggregate tracks to one row per genre, feature and value.

    Features have low precision, so the histogram is small while still supporting exact statistics.
    `rated` counts the rows with non-null popularity.
    """
    value = F.col("value")
    popularity = F.col("popularity").cast("long")
    return (
        filter_not_null(tracks, "genre")
        .unpivot(["genre", "popularity"], list(AUDIO_FEATURES), "feature", "value")
        .filter(value.isNotNull())
        .groupBy(*_PROFILE_KEY, "value")
        .agg(
            F.count("*").alias("rows"),
            F.count(popularity).alias("rated"),
            F.sum(popularity).alias("popularity_sum"),
            F.sum(popularity * popularity).alias("popularity_squares"),
        )
        .withColumns(
            {"value_sum": value * F.col("rows"), "rated_sum": value * F.col("rated")}
        )
    )


def _popularity_correlation() -> Column:
    """Return an aggregate expression for the Pearson correlation of feature value and popularity.

    Rows with null popularity are ignored. The result is null if either variable has zero variance.
    """
    deviation = _deviation("group_rated_sum", "group_rated")
    n = F.sum("rated")
    popularity_sum = widen_to_decimal(F.sum("popularity_sum"))
    popularity_sum_sq_dev = fraction(
        widen_to_decimal(F.sum("popularity_squares")) * n
        - popularity_sum * popularity_sum,
        n,
    )
    value_sum_sq_dev = F.sum(F.col("rated") * deviation**2)
    sum_cross_products = F.sum(deviation * F.col("popularity_sum"))
    return F.try_divide(
        sum_cross_products, F.sqrt(value_sum_sq_dev * popularity_sum_sq_dev)
    )


def _deviation(sum_col: str, count_col: str) -> Column:
    """Return `value` minus the mean, subtracting in decimal so a constant feature gives exactly 0."""
    return fraction(
        F.col("value") * F.col(count_col) - F.col(sum_col), F.col(count_col)
    )
