"""Detect changes between consecutive daily drops. Only rows that pass validation are compared."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.operators.aggregates import sum_or_zero
from trackmart.operators.joins import salted_join
from trackmart.operators.rows import distinct_periods
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import (
    GroupTotal,
    with_window_measures,
    rank_within_group,
)
from trackmart.schemas import STREAM_KEY, TRACK_COLUMNS
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.validation.routing import loadable_tracks

COMPARED_COLUMNS = tuple(name for name in TRACK_COLUMNS if name not in STREAM_KEY)
DRIFT_COLUMNS = ("genre", "country", "label", "popularity")

_DROP_KEY = ("drop_date", *STREAM_KEY)


def assign_drop_comparisons(df: DataFrame, drop_dates: Sequence[date]) -> DataFrame:
    """Replicate each row for every comparison that involves its drop, avoiding a self-join.

    Each comparison is keyed by its later `drop_date`; `is_later` marks rows from the later drop.
    """
    date_literals = [f"DATE '{day}'" for day in drop_dates]
    next_date_entries = ", ".join(
        f"{day}, {next_day}" for day, next_day in pairwise(date_literals)
    )
    if not next_date_entries:
        return df.withColumn("is_later", F.lit(True)).limit(0)
    comparisons_sql = (
        f"inline(array(struct(nullif(drop_date, {date_literals[0]}) AS comparison, true AS is_later),"
        f" struct(try_element_at(map({next_date_entries}), drop_date) AS comparison, false AS is_later)))"
    )
    return (
        df.selectExpr("* EXCEPT (drop_date)", comparisons_sql)
        .filter("comparison IS NOT NULL")
        .withColumnRenamed("comparison", "drop_date")
    )


def _when_earlier(value: Column) -> Column:
    return F.when(~F.col("is_later"), value)


def _when_later(value: Column) -> Column:
    return F.when(F.col("is_later"), value)


def compare_drops(raw_tracks: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed in each drop, listing any changed columns."""
    tracks = checkpoint_dataframe(
        loadable_tracks(raw_tracks).select("drop_date", *TRACK_COLUMNS)
    )
    comparisons = assign_drop_comparisons(
        tracks, distinct_periods(raw_tracks, "drop_date")
    )
    attributes = F.struct(*COMPARED_COLUMNS)
    key_diffs = checkpoint_dataframe(
        comparisons.groupBy(*_DROP_KEY)
        .agg(
            F.min(_when_earlier(attributes)).alias("before"),
            F.min(_when_later(attributes)).alias("after"),
            F.count("*").alias("rows"),
        )
        .selectExpr(
            *_DROP_KEY,
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_type",
            _changed_columns_sql("NOT before.`{0}` <=> after.`{0}`"),
            "change_type = 'changed' AND rows > 2 AS is_repeated",
        )
    )
    # Nearly all keys have one row per side. Only duplicate keys need their value sets compared.
    duplicates = salted_join(
        comparisons,
        key_diffs.filter("is_repeated").select(*_DROP_KEY),
        _DROP_KEY,
        "left_semi",
        null_safe=True,
    )
    resolved_diffs = key_diffs.filter("NOT is_repeated").drop("is_repeated")
    all_diffs = resolved_diffs.unionByName(_compare_sets(duplicates))
    is_changed = F.col("change_type") == "changed"
    return all_diffs.filter(~is_changed | (F.col("changed_columns") != "")).withColumn(
        "changed_columns", F.when(is_changed, F.col("changed_columns"))
    )


def _compare_sets(df: DataFrame) -> DataFrame:
    unpivoted = _unpivot_columns(df, [*_DROP_KEY, "is_later"], COMPARED_COLUMNS)
    unmatched_values = (
        unpivoted.groupBy(*_DROP_KEY, "column_name", "value")
        .agg((F.min("is_later") == F.max("is_later")).alias("one_sided"))
        .filter("one_sided")
    )
    return unmatched_values.groupBy(*_DROP_KEY).agg(
        F.lit("changed").alias("change_type"),
        F.expr(_changed_columns_sql("bool_or(column_name = '{0}')")),
    )


def _changed_columns_sql(predicate_template: str) -> str:
    """Build SQL that lists the compared columns matching the predicate, in schema order."""
    name_exprs = ", ".join(
        f"IF({predicate_template.format(name)}, '{name}', NULL)"
        for name in COMPARED_COLUMNS
    )
    return f"concat_ws(',', {name_exprs}) AS changed_columns"


def _unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    stringified = df.selectExpr(
        *keys, *(f"CAST(`{name}` AS STRING) AS `{name}`" for name in columns)
    )
    return stringified.unpivot(list(keys), list(columns), "column_name", "value")


def daily_play_gains(raw_tracks: DataFrame) -> DataFrame:
    """Rank artists by the streams their tracks gained since the previous drop.

    Only (track, country, artist) keys present in both drops count. Duplicates within a drop
    resolve to the maximum stream count.
    """
    comparisons = assign_drop_comparisons(
        loadable_tracks(raw_tracks), distinct_periods(raw_tracks, "drop_date")
    )
    streams = F.col("stream_count")
    gains = comparisons.groupBy(*_DROP_KEY, "artist_name").agg(
        (F.max(_when_later(streams)) - F.max(_when_earlier(streams))).alias("gain")
    )
    artist_gains = (
        gains.filter("gain IS NOT NULL")
        .groupBy("drop_date", "artist_name")
        .agg(F.count("*").alias("entries"), F.sum("gain").alias("plays_gained"))
    )
    drop_skew = measure_skew(raw_tracks, ["drop_date"])
    return rank_within_group(
        artist_gains, ["drop_date"], "plays_gained", skew=drop_skew
    )


def distribution_drift(
    raw_tracks: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift between consecutive drops.

    Report the total variation distance and the number of distinct values added and removed.
    """
    unpivoted = _unpivot_columns(loadable_tracks(raw_tracks), ["drop_date"], columns)
    counts = unpivoted.groupBy("drop_date", "column_name", "value").count()
    count_before = F.col("before")
    count_after = F.col("after")
    group_key = ["drop_date", "column_name"]
    paired_counts = checkpoint_dataframe(
        assign_drop_comparisons(counts, distinct_periods(raw_tracks, "drop_date"))
        .groupBy(*group_key, "value")
        .agg(
            sum_or_zero(_when_earlier(F.col("count"))).alias("before"),
            sum_or_zero(_when_later(F.col("count"))).alias("after"),
        )
    )
    totals = {"rows_before": GroupTotal("before"), "rows_after": GroupTotal("after")}
    share_diff = F.abs(
        count_after / F.col("rows_after") - count_before / F.col("rows_before")
    )
    return (
        with_window_measures(paired_counts, group_key, ["value"], **totals)
        .filter("rows_before > 0 AND rows_after > 0")
        .groupBy(*group_key)
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("distance"),
            F.count_if(count_before == 0).alias("new_values"),
            F.count_if(count_after == 0).alias("lost_values"),
        )
    )
