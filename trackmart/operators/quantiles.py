"""Exact quantiles for groups of any size.

Spark's exact `percentile` collects a group's values in one task. This module instead derives
quantiles from a histogram, using `with_window_measures` to accumulate counts in value order.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.operators.skew import KeySkew
from trackmart.operators.windows import (
    WindowMeasure,
    RunningSum,
    GroupTotal,
    with_window_measures,
)


def with_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    skew: KeySkew | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `rows_so_far` and `group_rows` to a histogram with a `rows` count per group and value."""
    return with_window_measures(
        histogram_df,
        keys,
        [value_col],
        skew,
        rows_so_far=RunningSum("rows"),
        group_rows=GroupTotal("rows"),
        **measures,
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `with_cumulative_counts` output to the value at rank ceil(probability * n)."""
    meets_rank = (
        F.col("rows_so_far") * probability.denominator
        >= F.col("group_rows") * probability.numerator
    )
    return F.min(F.when(meets_rank, F.col(value_col)))
