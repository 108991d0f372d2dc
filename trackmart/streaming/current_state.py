"""Tables maintained from the change feed: current track state and the monthly genre mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from trackmart.functions.arithmetic import rounded_quotient
from trackmart.operators.aggregates import union_all
from trackmart.operators.key_sets import KeySet
from trackmart.operators.rows import filter_not_null
from trackmart.schemas import COLUMN_TYPES, STREAM_KEY, TRACK_COLUMNS, build_schema
from trackmart.session import run_concurrently
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.streaming.base import StreamJob
from trackmart.streaming.logs import BEFORE_FIRST_BATCH, DEFAULT_MAX_DELTAS
from trackmart.warehouse import marts
from trackmart.warehouse.build import read_monthly_mart
from trackmart.warehouse.changes import is_delete, winning_changes
from trackmart.warehouse.marts import (
    GENRE_MONTH_KEY,
    GENRE_MONTH_INPUT_COLUMNS,
    GENRE_MONTH_DISTINCT_COUNTS,
)
from trackmart.warehouse.star import with_surrogate_keys
from trackmart.warehouse.store import Warehouse

_LATEST_CHANGES_SCHEMA = build_schema(*TRACK_COLUMNS, "change_id", "changed_at", "op")

_SUM_COLUMNS = ("stream_count", *marts.GENRE_MONTH_MEAN_COLUMNS)
_SUM_TYPE = DecimalType(34, 3)
_VALUE_COUNT_KEY = (*GENRE_MONTH_KEY, "figure", "value")
_WEIGHTED_FACTS_SCHEMA = build_schema(*GENRE_MONTH_INPUT_COLUMNS, rows=LongType())
_VALUE_COUNTS_SCHEMA = build_schema(
    *GENRE_MONTH_KEY, figure=StringType(), value=StringType(), rows=LongType()
)
_AGGREGATE_TYPES = {
    "rows": LongType(),
    **{f"{name}_sum": _SUM_TYPE for name in _SUM_COLUMNS},
    **{f"{name}_values": LongType() for name in _SUM_COLUMNS},
    **dict.fromkeys(GENRE_MONTH_DISTINCT_COUNTS, LongType()),
}


class CurrentTracks(StreamJob):
    """Maintains the latest state of every track and country seen in the change feed.

    Deletes are retained as tombstones, so an older change arriving late cannot restore the key.
    """

    def __init__(self, warehouse: Warehouse, max_deltas: int = DEFAULT_MAX_DELTAS):
        super().__init__(warehouse, "current_tracks", max_deltas)
        self.winners = self.keyed_log(
            "winners", _LATEST_CHANGES_SCHEMA, STREAM_KEY, winning_changes
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.winners.store(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest change for each key, excluding deleted keys."""
        active_df = self.winners.read().filter(~is_delete())
        return active_df.select(*TRACK_COLUMNS, "change_id", "changed_at")


class LiveGenreTrends(StreamJob):
    """Incrementally maintains the monthly genre mart from the fact table and the change feed.

    The fact table is read only to initialize state. Each batch then retracts its keys' previous
    contributions and adds the new ones. Sums and counts are additive; a distinct count changes
    only when a value's row count rises from zero or falls to zero.
    """

    def __init__(self, warehouse: Warehouse, max_deltas: int = DEFAULT_MAX_DELTAS):
        super().__init__(warehouse, "genre_trends", max_deltas)
        self.first_facts = self.keyed_log(
            "first_facts", _WEIGHTED_FACTS_SCHEMA, STREAM_KEY, _sum_row_weights
        )
        self.winners = self.keyed_log(
            "winners", _LATEST_CHANGES_SCHEMA, STREAM_KEY, winning_changes
        )
        self.value_counts = self.keyed_log(
            "value_counts", _VALUE_COUNTS_SCHEMA, _VALUE_COUNT_KEY, _sum_row_weights
        )
        self.tallies = self.batch_table(
            "tallies", build_schema(*GENRE_MONTH_KEY, "batch_id", **_AGGREGATE_TYPES)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._start_from_fact()
        changes_df = checkpoint_dataframe(
            winning_changes(batch_df.select(*_LATEST_CHANGES_SCHEMA.names))
        )
        fact_deltas_df = checkpoint_dataframe(self._signed_facts(changes_df, batch_id))
        count_deltas_df = checkpoint_dataframe(_count_values(fact_deltas_df))
        previous_counts_df = self.value_counts.lookup(
            KeySet(count_deltas_df, _VALUE_COUNT_KEY), batch_id
        )
        distinct_deltas = _distinct_count_deltas(
            _sum_row_weights(count_deltas_df.unionByName(previous_counts_df)), 1
        ), _distinct_count_deltas(previous_counts_df, -1)
        previous_aggregates_df = self.tallies.read_partitions([batch_id - 1])
        run_concurrently(
            self.spark,
            lambda: self.winners.store(changes_df, batch_id),
            lambda: self.value_counts.store(count_deltas_df, batch_id),
            lambda: self._store_tallies(
                batch_id,
                previous_aggregates_df,
                _sums(fact_deltas_df),
                *distinct_deltas,
            ),
        )
        mart_df = marts.with_share_and_growth(
            _finalize_aggregates(self.tallies.read_partitions([batch_id]))
        )
        self.warehouse.monthly_genre_trends.replace(marts.sort_monthly_mart(mart_df))

    def result(self) -> DataFrame:
        """Read the monthly genre mart."""
        return read_monthly_mart(self.warehouse)

    def _start_from_fact(self) -> None:
        facts_df = _weight_facts(self.warehouse.fact_streams.read(), 1)
        run_concurrently(
            self.spark,
            lambda: self.first_facts.store(facts_df, BEFORE_FIRST_BATCH),
            lambda: self.value_counts.store(
                _count_values(facts_df), BEFORE_FIRST_BATCH
            ),
        )
        counts_df = self.value_counts.table.read_partitions([BEFORE_FIRST_BATCH]).drop(
            "rows"
        )
        self._store_tallies(
            BEFORE_FIRST_BATCH, _sums(facts_df), _distinct_count_deltas(counts_df, 1)
        )

    def _signed_facts(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's fact deltas: positive `rows` for additions, negative for retractions."""
        keys = KeySet(changes_df, STREAM_KEY)
        before_df = self.winners.lookup(keys, batch_id)
        after_df = winning_changes(changes_df.unionByName(before_df))
        initial_facts_df = self.first_facts.lookup(keys, batch_id)
        unretracted_facts_df = KeySet(before_df, STREAM_KEY).others(initial_facts_df)
        return union_all(
            _weight_facts(with_surrogate_keys(after_df.filter(~is_delete())), 1),
            _weight_facts(with_surrogate_keys(before_df.filter(~is_delete())), -1),
            unretracted_facts_df.withColumn("rows", -F.col("rows")),
        )

    def _store_tallies(self, batch_id: int, *partial_aggregates: DataFrame) -> None:
        sum_exprs = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in _AGGREGATE_TYPES.items()
        )
        aggregates_df = (
            union_all(*partial_aggregates)
            .groupBy(*GENRE_MONTH_KEY)
            .agg(*sum_exprs)
            .filter("rows > 0")
        )
        self.tallies.replace_partition(batch_id, aggregates_df)


def _weight_facts(facts_df: DataFrame, weight: int) -> DataFrame:
    with_genre_df = filter_not_null(facts_df, "genre")
    return with_genre_df.select(
        *GENRE_MONTH_INPUT_COLUMNS, F.lit(weight).cast("long").alias("rows")
    )


def _sum_row_weights(signed: DataFrame) -> DataFrame:
    """Sum the `rows` weights of otherwise identical rows, dropping those that net to zero."""
    group_columns = [name for name in signed.columns if name != "rows"]
    return (
        signed.groupBy(*group_columns)
        .agg(F.sum("rows").alias("rows"))
        .filter("rows <> 0")
    )


def _count_values(facts_df: DataFrame) -> DataFrame:
    """Return the net row count of each track, artist and country per month and genre."""
    value_columns = [
        F.col(column).alias(metric)
        for metric, column in GENRE_MONTH_DISTINCT_COUNTS.items()
    ]
    unpivoted_df = facts_df.unpivot(
        [*GENRE_MONTH_KEY, "rows"], value_columns, "figure", "value"
    )
    return _sum_row_weights(filter_not_null(unpivoted_df, "value"))


def _distinct_count_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        F.when(F.col("figure") == metric, sign).alias(metric)
        for metric in GENRE_MONTH_DISTINCT_COUNTS
    )
    return counts_df.select(*GENRE_MONTH_KEY, *delta_exprs)


def _sums(facts_df: DataFrame) -> DataFrame:
    return facts_df.selectExpr(
        *GENRE_MONTH_KEY,
        "rows",
        *(
            f"CAST(rows AS DECIMAL(14, 0)) * {name} AS {name}_sum"
            for name in _SUM_COLUMNS
        ),
        *(f"IF({name} IS NULL, 0, rows) AS {name}_values" for name in _SUM_COLUMNS),
    )


def _finalize_aggregates(aggregates_df: DataFrame) -> DataFrame:
    """Compute the same metrics as `marts.genre_month_totals` from the running aggregates."""
    mean_exprs = {
        f"avg_{name}": rounded_quotient(
            F.col(f"{name}_sum").cast("decimal(28,3)"),
            F.col(f"{name}_values"),
            COLUMN_TYPES[f"avg_{name}"],
        )
        for name in marts.GENRE_MONTH_MEAN_COLUMNS
    }
    total_streams = F.expr(
        "IF(stream_count_values > 0, CAST(stream_count_sum AS BIGINT), NULL)"
    )
    return aggregates_df.fillna(0, list(GENRE_MONTH_DISTINCT_COUNTS)).withColumns(
        {"total_streams": total_streams, **mean_exprs}
    )
