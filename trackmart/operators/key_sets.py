"""Filter a large table by the keys of a smaller one without shuffling the large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.functions.arithmetic import integer_divide
from trackmart.operators.joins import salted_join, join_on
from trackmart.operators.rows import is_in_periods
from trackmart.sources.scratch import checkpoint_dataframe

# Keys are broadcast only if their estimated size is within this limit.
MAX_BROADCAST_SETTING = "spark.trackmart.keys.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20

KEY_BUCKETS = 4096
_BYTES_PER_ENTRY = 64

_ROWS_PER_BLOCK = 1024
_BYTES_PER_OFFSET = 2


def key_bucket(columns: Sequence[str]) -> Column:
    """Return a key's hash bucket. Sorting files by it lets lookups skip most data pages."""
    return F.pmod(F.xxhash64(*columns), F.lit(KEY_BUCKETS)).cast("int")


def _estimate_entry_bytes(columns: Sequence[str]) -> Column:
    key_string = F.concat_ws("", *(F.col(name).cast("string") for name in columns))
    return F.octet_length(key_string) + _BYTES_PER_ENTRY


def _can_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    max_bytes = spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    return (size_bytes or 0) <= int(max_bytes)


class KeySet:
    """The distinct keys of a DataFrame, for null-safe filtering. Their size is estimated once.

    `rows` is re-evaluated on each use, so it should be materialized or cached.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._columns = list(columns)
        self._keys = rows.select(*columns).distinct()
        size_bytes, self._buckets = self._keys.agg(
            F.sum(_estimate_entry_bytes(columns)), F.collect_set(key_bucket(columns))
        ).first()
        self._is_small = _can_broadcast(rows.sparkSession, size_bytes)

    def in_buckets(self, column: str) -> Column:
        """Return a predicate matching a stored `key_bucket` column against this set's buckets."""
        return is_in_periods(column, self._buckets)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self._joined(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return join_on(
                rows, F.broadcast(self._keys), self._columns, how, null_safe=True
            )
        return salted_join(rows, self._keys, self._columns, how, null_safe=True)


class RowSet:
    """A set of stored rows, identified by partition columns, file and row index within the file.

    Rows are encoded as two-byte offsets per block, so far more rows than keys fit in a broadcast.
    """

    def __init__(
        self, rows: DataFrame, partition_cols: Sequence[str], file: str, number: str
    ):
        self._folders = partition_cols
        self._keys = [*partition_cols, file, "_block"]
        self._block = integer_divide(F.col(number), _ROWS_PER_BLOCK)
        self._offset = (F.col(number) % _ROWS_PER_BLOCK).cast("short")
        by_block = rows.withColumn("_block", self._block).groupBy(*self._keys)
        self._blocks = checkpoint_dataframe(
            by_block.agg(F.collect_list(self._offset).alias("_offsets"))
        )
        block_bytes = _estimate_entry_bytes(self._keys) + _BYTES_PER_OFFSET * F.size(
            "_offsets"
        )
        (size_bytes,) = self._blocks.agg(F.sum(block_bytes)).first()
        self._is_small = _can_broadcast(rows.sparkSession, size_bytes)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are not in the set.

        Input partitioning is preserved if the set can be broadcast. Otherwise, the result is
        repartitioned by the partition columns.
        """
        blocks_df = F.broadcast(self._blocks) if self._is_small else self._blocks
        with_block_df = rows.withColumn("_block", self._block)
        joined_df = join_on(
            with_block_df, blocks_df, self._keys, "left", null_safe=True
        )
        is_unmatched = F.isnull("_offsets") | ~F.array_contains(
            "_offsets", self._offset
        )
        unmatched_df = joined_df.filter(is_unmatched).drop("_block", "_offsets")
        return (
            unmatched_df if self._is_small else unmatched_df.repartition(*self._folders)
        )
