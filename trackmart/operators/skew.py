"""Data skew detection: find hot keys with too many rows for a single task.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Joins and
windows send all rows for a key to one task, so they measure skew first and split the hot keys.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys at or below this row count are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.trackmart.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000

# Rows are counted per hash bucket to minimize the shuffle when measuring skew. With this many
# buckets per task, a bucket can only be hot if it contains a hot key.
_BUCKETS_PER_TASK = 64


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class KeySkew:
    """The hot hash buckets for a set of key columns, with the number of tasks each one needs."""

    keys: tuple[str, ...]
    buckets: int
    tasks_per_hot_bucket: Mapping[int, int]

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key needs to be split."""
        return bool(self.tasks_per_hot_bucket)

    def is_hot(self) -> Column:
        """Return a predicate matching rows whose key is in a hot bucket."""
        return _bucket(self.keys, self.buckets).isin(list(self.tasks_per_hot_bucket))

    def tasks(self) -> Column:
        """Return the number of tasks to split a row's key across, or 1 if it is not hot."""
        map_entries = ", ".join(
            f"{bucket}, {n}" for bucket, n in self.tasks_per_hot_bucket.items()
        )
        num_tasks = F.try_element_at(
            F.expr(f"map({map_entries})"), _bucket(self.keys, self.buckets)
        )
        return F.when(self.is_hot(), num_tasks).otherwise(1)


def measure_skew(df: DataFrame, keys: Sequence[str]) -> KeySkew:
    """Scan the key columns once to find keys with more than twice the average rows per task.

    There are always fewer such keys than tasks, which bounds the data collected to the driver.
    """
    spark = df.sparkSession
    num_tasks = shuffle_tasks(spark)
    num_buckets = num_tasks * _BUCKETS_PER_TASK
    counts_df = (
        df.select(_bucket(keys, num_buckets).alias("bucket")).rollup("bucket").count()
    )
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "bucket").limit(num_tasks + 1).collect()
    )
    rows_per_task = top_counts.pop(None, 0) / num_tasks
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    threshold = max(min_hot_rows, 2 * rows_per_task)
    tasks_per_hot_bucket = {
        bucket: math.ceil(size / rows_per_task)
        for bucket, size in top_counts.items()
        if size > threshold
    }
    return KeySkew(tuple(keys), num_buckets, tasks_per_hot_bucket)


def get_or_measure_skew(
    skew: KeySkew | None, df: DataFrame, keys: Sequence[str]
) -> KeySkew:
    """Return `skew` after validating that it matches `keys`, or measure it if not provided."""
    if skew is None:
        return measure_skew(df, keys)
    if skew.keys != tuple(keys):
        raise ValueError(f"skew was measured on {skew.keys}, not on {tuple(keys)}")
    return skew
