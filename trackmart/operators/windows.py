"""Skew-aware window functions that split large groups across tasks.

`with_window_measures` measures skew first and uses a standard Spark window for non-skewed groups.
Hot groups are range-partitioned into evenly sized slices, and each slice is windowed independently.
The carry-over state from preceding slices (a row count, sum or last value) is then computed from
the first and last rows of each slice and joined back.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackmart.functions.arithmetic import fraction, widen_to_decimal
from trackmart.operators.joins import join_on
from trackmart.operators.skew import KeySkew, get_or_measure_skew, shuffle_tasks
from trackmart.sources.scratch import checkpoint_dataframe

_SLICE = "_slice"
_POSITION = "_position"

# Slices are smaller than an average partition, to keep the cluster busy while hot rows are
# processed on their own. The total is capped at a few slices per shuffle task.
_SLICES_PER_SHARE = 8
_SLICES_PER_TASK = 2
# Spark numbers part files with five digits, so file names sort in slice order up to this limit.
_MAX_SLICES = 100_000


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _count_preceding_rows(slice_window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(f"_last.{_POSITION}").over(_preceding_frame(slice_window)), F.lit(0)
    )


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A single-column window function that can also be computed per slice and merged."""

    column: str

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Compute the measure over a whole group, or over the group's rows in one slice."""

    @abstractmethod
    def carried(self, name: str, slice_window: WindowSpec) -> Column:
        """Compute the carry-over state that a slice needs from the group's other slices.

        Each slice is summarized by the structs `_first` and `_last` (its boundary rows) and
        `_member` (a boundary row in the group). Their `name` field holds the `within` result.
        """

    @abstractmethod
    def combined(self, local_value: Column, carry: Column) -> Column:
        """Merge the local value with `carry`, which is null for a group contained in one slice."""


class RunningSum(WindowMeasure):
    """Cumulative sum up to and including the current row."""

    def within(self, rows):
        return F.sum(self.column).over(_cumulative_frame(rows))

    def carried(self, name, slice_window):
        return F.sum(f"_last.{name}").over(_preceding_frame(slice_window))

    def combined(self, local_value, carry):
        return F.coalesce(local_value + carry, local_value, carry)


class RunningMax(WindowMeasure):
    """Cumulative maximum up to and including the current row."""

    def within(self, rows):
        return F.max(self.column).over(_cumulative_frame(rows))

    def carried(self, name, slice_window):
        return F.max(f"_last.{name}").over(_preceding_frame(slice_window))

    def combined(self, local_value, carry):
        return F.greatest(local_value, carry)


class GroupTotal(WindowMeasure):
    """Sum over the whole group."""

    def within(self, rows):
        return F.sum(self.column).over(_unbounded_frame(rows))

    def carried(self, name, slice_window):
        return F.sum(f"_member.{name}").over(_unbounded_frame(slice_window))

    def combined(self, local_value, carry):
        return F.coalesce(carry, local_value)


class Lag(WindowMeasure):
    """Value from the previous row, or null for the first row in a group."""

    def within(self, rows):
        return F.lag(self.column).over(rows)

    def carried(self, name, slice_window):
        return F.lag(f"_last.{self.column}").over(slice_window)

    def combined(self, local_value, carry):
        return F.when(F.col(_POSITION) == 1, carry).otherwise(local_value)


@dataclass(frozen=True)
class RowNumber(WindowMeasure):
    """One-based row number, as a bigint."""

    column: str = _POSITION

    def within(self, rows):
        return F.row_number().over(rows).cast("long")

    def carried(self, name, slice_window):
        return _count_preceding_rows(slice_window)

    def combined(self, local_value, carry):
        return F.coalesce(local_value + carry, local_value)


class Rank(WindowMeasure):
    """Rank within a group ordered only by `column`. Ties share a rank and leave a gap."""

    def within(self, rows):
        return F.rank().over(rows).cast("long")

    def carried(self, name, slice_window):
        # Tied rows can span several slices and must all keep the rank of the first tied row.
        offset = _count_preceding_rows(slice_window)
        prev_value = F.lag(f"_last.{self.column}").over(slice_window)
        continues_tie = (offset > 0) & prev_value.eqNullSafe(
            F.col(f"_first.{self.column}")
        )
        last_rank = F.col(f"_last.{name}")
        new_tie_rank = F.when(~continues_tie | (last_rank > 1), offset + last_rank)
        prev_tie_rank = F.last(new_tie_rank, ignorenulls=True).over(
            _preceding_frame(slice_window)
        )
        return F.struct(
            offset.alias("offset"),
            F.when(continues_tie, prev_tie_rank).alias("tied_rank"),
        )

    def combined(self, local_value, carry):
        tied_rank = F.when(local_value == 1, carry["tied_rank"])
        return F.coalesce(tied_rank, local_value + carry["offset"], local_value)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    skew: KeySkew | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and sorted by `order_by`.

    With no keys, the whole table is one group and the output partitions follow the sort order.
    Pass `skew` to avoid computing `rows` twice. Measure it on the table before aggregation,
    where the groups are at least as large.
    """
    max_slices = min(shuffle_tasks(rows.sparkSession) * _SLICES_PER_TASK, _MAX_SLICES)
    if not keys:
        single_group_df = rows.withColumn("_whole", F.lit(True))
        return _compute_sliced_measures(
            single_group_df, ["_whole"], order_by, measures, max_slices
        ).drop("_whole")

    skew = get_or_measure_skew(skew, rows, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = {name: measure.within(window) for name, measure in measures.items()}
    if not skew.has_hot_keys:
        return rows.withColumns(window_cols)
    num_slices = min(
        max_slices, _SLICES_PER_SHARE * sum(skew.tasks_per_hot_bucket.values())
    )
    hot_df = _compute_sliced_measures(
        rows.filter(skew.is_hot()), keys, order_by, measures, num_slices
    )
    return rows.filter(~skew.is_hot()).withColumns(window_cols).unionByName(hot_df)


def _compute_sliced_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    num_slices: int,
) -> DataFrame:
    local_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    # Range boundaries are sampled, so checkpoint to give both consumers below the same slices.
    sliced_df = checkpoint_dataframe(
        rows.withColumn("_tie", F.hash(F.spark_partition_id(), *rows.columns))
        .repartitionByRange(num_slices, *keys, *order_by, "_tie")
        .select(*rows.columns, F.spark_partition_id().alias(_SLICE))
        .repartitionById(num_slices, _SLICE)
        .withColumns(
            {
                name: m.within(local_window)
                for name, m in {_POSITION: RowNumber(), **measures}.items()
            }
        )
    )
    # At most two groups per slice cross a boundary, so the task count bounds the broadcast size.
    carries_df = F.broadcast(_compute_slice_carries(sliced_df, keys, measures))
    result_cols = [
        measure.combined(F.col(name), F.col(f"_carried_{name}"))
        .cast(sliced_df.schema[name].dataType)
        .alias(name)
        for name, measure in measures.items()
    ]
    joined_df = join_on(sliced_df, carries_df, [_SLICE, *keys], "left", null_safe=True)
    return joined_df.select(*rows.columns, *result_cols)


def _compute_slice_carries(
    sliced_df: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    required_cols = dict.fromkeys(
        [*keys, _POSITION, *measures, *(m.column for m in measures.values())]
    )
    row_struct = F.struct(*required_cols)
    order_key = F.struct(*keys, _POSITION)
    boundaries_df = sliced_df.groupBy(_SLICE).agg(
        F.min_by(row_struct, order_key).alias("_first"),
        F.max_by(row_struct, order_key).alias("_last"),
    )
    same_group_sql = " AND ".join(f"_first.`{key}` <=> _last.`{key}`" for key in keys)
    members = F.when(F.expr(same_group_sql), F.array("_first")).otherwise(
        F.array("_first", "_last")
    )
    boundary_groups_df = boundaries_df.withColumn(
        "_member", F.explode(members)
    ).withColumns({key: F.col("_member")[key] for key in keys})
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = [
        m.carried(name, slice_window).alias(f"_carried_{name}")
        for name, m in measures.items()
    ]
    return boundary_groups_df.select(_SLICE, *keys, *carry_cols)


def rank_within_group(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    rank_col: str = "rank",
    skew: KeySkew | None = None,
) -> DataFrame:
    """Rank each group's rows by descending `measure`, nulls first. Ties leave gaps (1, 1, 3)."""
    return with_window_measures(
        rows, keys, [F.desc_nulls_first(measure)], skew, **{rank_col: Rank(measure)}
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    n: int,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Return each group's rows with a `rank` of at most `n`. Ties can yield more than `n` rows."""
    skew = get_or_measure_skew(skew, rows, keys)
    if skew.has_hot_keys:
        # Only a partition's local top n can be in the group's top n, so prefilter before slicing.
        local_window = Window.partitionBy(*keys, "_task").orderBy(
            F.desc_nulls_first(measure)
        )
        with_partition_df = rows.withColumn("_task", F.spark_partition_id())
        ranked_df = with_partition_df.withColumn("rank", F.rank().over(local_window))
        rows = ranked_df.filter(F.col("rank") <= n).select(*rows.columns)
    return rank_within_group(rows, keys, measure, skew=skew).filter(F.col("rank") <= n)


def share_of_total(measure: str, keys: Sequence[str]) -> Column:
    """Return each row's fraction of its group total. Intended for small, pre-aggregated groups."""
    return fraction(
        F.col(measure), F.sum(widen_to_decimal(measure)).over(Window.partitionBy(*keys))
    )


def lag_previous(column: str, keys: Sequence[str], period_col: str) -> Column:
    """Return the value from the group's previous available period. A null period sorts last.

    Intended for data aggregated to one row per period, so the period count bounds group size.
    """
    return F.lag(column).over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last(period_col))
    )
