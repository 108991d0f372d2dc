"""Forecast each genre's monthly streams from its recent trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmart.functions.dates import month_index
from trackmart.operators.rows import filter_not_null
from trackmart.sources.scratch import checkpoint_dataframe


def forecast_genre_streams(
    monthly_trends: DataFrame,
    decay: float = 0.95,
    months_ahead: int = 3,
    min_months: int = 24,
) -> DataFrame:
    """Forecast streams per genre from the monthly mart using weighted log-linear regression.

    The mart's latest month is incomplete, so it is excluded. Weights decay exponentially with age,
    by a factor of `decay` per month. Genres with fewer than `min_months` of data are skipped.
    """
    valid_months = filter_not_null(monthly_trends, "release_month").filter(
        "total_streams >= 0"
    )
    totals = checkpoint_dataframe(
        valid_months.select("genre", "release_month", "total_streams")
    )
    latest_month = totals.agg(F.max("release_month")).scalar()

    genre_window = Window.partitionBy("genre")
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(genre_window) / F.sum(weight).over(
            genre_window
        )

    observations = (
        totals.filter(F.col("release_month") < latest_month)
        .withColumns(
            {
                "x": month_index("release_month") - month_index(latest_month),
                "y": F.log1p("total_streams"),
            }
        )
        # Only relative weights matter. Anchoring them at the genre's last month avoids underflow.
        .withColumn("weight", F.pow(F.lit(decay), F.max(x).over(genre_window) - x))
        .withColumns({"mean_x": weighted_mean(x), "mean_y": weighted_mean(y)})
    )
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    coefficients = observations.groupBy("genre", "mean_x", "mean_y").agg(
        F.try_divide(F.sum(weight * dx * dy), F.sum(weight * dx * dx)).alias("slope"),
        F.count("*").alias("months_fitted"),
    )
    return (
        coefficients.filter(F.col("months_fitted") >= min_months)
        .withColumn("x", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))))
        .select(
            "genre",
            F.add_months(latest_month, x).alias("forecast_month"),
            F.expm1(F.col("mean_y") + F.col("slope") * dx).alias("forecast_streams"),
            "months_fitted",
        )
    )
