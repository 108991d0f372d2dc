"""Streaming jobs that derive play gains and trending artists from cumulative play counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from trackmart.clock import utc_date
from trackmart.operators.aggregates import union_all
from trackmart.operators.key_sets import KeySet
from trackmart.operators.rows import (
    is_in_periods,
    distinct_periods,
    filter_not_null,
    last_row_per_key,
)
from trackmart.operators.windows import Lag, with_window_measures, top_n_per_group
from trackmart.schemas import STREAM_KEY, build_schema
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.streaming.base import StreamJob
from trackmart.streaming.logs import DEFAULT_MAX_DELTAS
from trackmart.warehouse.changes import CHANGE_ORDER, is_delete
from trackmart.warehouse.store import Warehouse

_WINDOW_DURATION = "24 hours"
_SLIDE_DURATION = "6 hours"
_DAY = timedelta(days=1)

_READING_ID_COLUMNS = ("change_id", *STREAM_KEY, "artist_name", "changed_at")
_GAINS_SCHEMA = build_schema(
    *_READING_ID_COLUMNS, "stream_count", plays_gained=LongType(), version=LongType()
)
_BUCKETS_SCHEMA = build_schema(
    "artist_name",
    "change_date",
    "batch_id",
    step_start=TimestampType(),
    plays_gained=LongType(),
)
_CHART_SCHEMA = build_schema(
    "artist_name",
    window_start=TimestampType(),
    plays_gained=LongType(),
    rank=LongType(),
    window_date=DateType(),
)


class PlayGains(StreamJob):
    """Maintains the plays gained per reading: its count minus the previous count for the same key.

    A late-arriving reading changes the gain of the next one. Each batch therefore looks up the stored
    readings for its keys, then writes its new readings and a new version of only the affected gains.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "play_gains",
        max_deltas: int = DEFAULT_MAX_DELTAS,
    ):
        super().__init__(warehouse, name, max_deltas)
        self.gains = self.keyed_log(
            "gains", _GAINS_SCHEMA, STREAM_KEY, _get_latest_versions
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.gains.store(self._revised_gains(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return one row per reading. The gain is null for each key's first reading."""
        return self.gains.read().select(*_READING_ID_COLUMNS, "plays_gained")

    def _revised_gains(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the gains that a batch adds or updates, with any previous value in `old_gain`."""
        upserts = filter_not_null(batch_df.filter(~is_delete()), "stream_count")
        readings = checkpoint_dataframe(
            upserts.select(*_READING_ID_COLUMNS, "stream_count").distinct()
        )
        existing_df = checkpoint_dataframe(
            self.gains.lookup(KeySet(readings, STREAM_KEY), batch_id)
        )
        # Of the readings before the batch's earliest event time, only the latest per key is needed.
        (min_event_micros,) = readings.agg(F.unix_micros(F.min("changed_at"))).first()
        is_before_batch = F.unix_micros("changed_at") < F.lit(min_event_micros)
        combined_df = union_all(
            last_row_per_key(
                existing_df.filter(is_before_batch), STREAM_KEY, CHANGE_ORDER
            ),
            existing_df.filter(~is_before_batch),
            readings.join(
                existing_df.filter(~is_before_batch), "change_id", "left_anti"
            ),
        ).withColumnRenamed("plays_gained", "old_gain")
        lagged_df = with_window_measures(
            combined_df, STREAM_KEY, CHANGE_ORDER, before=Lag("stream_count")
        )
        revised_gains = lagged_df.withColumn(
            "plays_gained", F.col("stream_count") - F.col("before")
        ).filter(
            ~is_before_batch
            & F.expr("version IS NULL OR plays_gained IS DISTINCT FROM old_gain")
        )
        return checkpoint_dataframe(
            revised_gains.withColumn("version", F.lit(batch_id).cast("long"))
        )


def _get_latest_versions(gains: DataFrame) -> DataFrame:
    return last_row_per_key(gains, ["change_id"], ["version"])


class TrendingArtists(PlayGains):
    """Maintains the top artists by plays gained over 24-hour windows that slide every 6 hours.

    Each batch adds its gains and corrections to per-artist 6-hour buckets, then ranks its artists
    against those already on the chart. A window is fully re-ranked only if a charted artist's
    total has decreased, since any other artist could then enter the chart.
    """

    def __init__(self, warehouse: Warehouse, chart_size: int = 5):
        super().__init__(warehouse, "trending_artists")
        self.chart_size = chart_size
        self.steps = self.table("steps", _BUCKETS_SCHEMA, "change_date", "batch_id")
        self.chart = self.table("chart", _CHART_SCHEMA, "window_date")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        revised_gains = self._revised_gains(batch_df, batch_id)
        self.gains.store(revised_gains, batch_id)
        bucket_deltas = _compute_bucket_deltas(revised_gains)
        self.steps.replace_partitions(
            bucket_deltas.withColumn("batch_id", F.lit(batch_id))
        )
        self._update_chart(bucket_deltas)

    def result(self) -> DataFrame:
        """Return the top artists for every window, including ties."""
        return self.chart.read().select(
            "window_start", "artist_name", "plays_gained", "rank"
        )

    def _update_chart(self, bucket_deltas: DataFrame) -> None:
        change_dates = set(distinct_periods(bucket_deltas, "change_date"))
        window_dates = change_dates | {day - _DAY for day in change_dates}
        buckets = self.steps.read_partitions(
            window_dates | {day + _DAY for day in change_dates}
        )
        batch_artists = KeySet(bucket_deltas, ["artist_name"])
        updated_totals = _compute_window_totals(batch_artists.matching(buckets))
        current_chart = self.chart.read_partitions(window_dates).drop("rank")
        has_no_decrease = F.unix_seconds("window_start").isin(
            _find_windows_without_decrease(current_chart, updated_totals)
        )
        candidates = union_all(
            union_all(updated_totals, batch_artists.others(current_chart)).filter(
                has_no_decrease
            ),
            _compute_window_totals(buckets).filter(
                is_in_periods("window_date", window_dates) & ~has_no_decrease
            ),
        )
        ranked_df = top_n_per_group(
            checkpoint_dataframe(candidates),
            ["window_start"],
            "plays_gained",
            self.chart_size,
        )
        self.chart.replace_partitions(ranked_df)


def _find_windows_without_decrease(
    current_chart: DataFrame, updated_totals: DataFrame
) -> list[int]:
    """Return the start (epoch seconds) of each chart window where no charted total decreased."""
    new_totals = updated_totals.select(
        "window_start", "artist_name", F.col("plays_gained").alias("now")
    )
    joined_df = current_chart.join(new_totals, ["window_start", "artist_name"], "left")
    decrease_count = F.count_if(F.col("now") < F.col("plays_gained"))
    windows = (
        joined_df.groupBy(F.unix_seconds("window_start")).agg(decrease_count).collect()
    )
    return [start for start, num_decreases in windows if not num_decreases]


def _compute_bucket_deltas(revised_gains: DataFrame) -> DataFrame:
    bucket_start = F.window("changed_at", _SLIDE_DURATION)["start"].alias("step_start")
    gains = filter_not_null(revised_gains, "artist_name", "plays_gained").select(
        "*", bucket_start
    )
    bucket_deltas = gains.groupBy("step_start", "artist_name").agg(
        F.expr("sum(plays_gained - nvl(old_gain, 0)) AS plays_gained")
    )
    return bucket_deltas.withColumn("change_date", utc_date("step_start"))


def _compute_window_totals(buckets: DataFrame) -> DataFrame:
    windowed_df = buckets.groupBy(
        F.window("step_start", _WINDOW_DURATION, _SLIDE_DURATION), "artist_name"
    ).agg(F.sum("plays_gained").alias("plays_gained"))
    totals = windowed_df.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    return totals.withColumn("window_date", utc_date("window_start"))
