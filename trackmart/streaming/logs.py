"""State storage for change feed jobs: a deduplicated change log and a keyed state log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.clock import utc_date
from trackmart.operators.key_sets import KeySet, key_bucket
from trackmart.sources.tables import Table

DEFAULT_MAX_DELTAS = 15

# The batch ID under which a job stores its initial state.
BEFORE_FIRST_BATCH = -1


def with_change_date(changes_df: DataFrame) -> DataFrame:
    """Add `change_date`, the UTC date used to partition the change logs."""
    return changes_df.withColumn("change_date", utc_date("changed_at"))


@dataclass(frozen=True)
class ChangeLog:
    """A deduplicated log of changes, partitioned by `change_date` and `batch_id`.

    A redelivered change keeps its original timestamp, so deduplication only needs to read that
    date's partition, however late the duplicate arrives.
    """

    table: Table

    def unseen(
        self, changes_df: DataFrame, change_dates: Sequence[date], batch_id: int
    ) -> DataFrame:
        """Return the distinct changes not logged for `change_dates` by an earlier batch."""
        logged_df = self.table.read_partitions(change_dates).filter(
            F.col("batch_id") < batch_id
        )
        duplicate_ids_df = KeySet(changes_df, ["change_id"]).matching(
            logged_df.select("change_id")
        )
        return changes_df.distinct().join(duplicate_ids_df, "change_id", "left_anti")

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, overwriting its partitions on replay."""
        self.table.replace_partitions(
            changes_df.withColumn("batch_id", F.lit(batch_id))
        )


@dataclass(frozen=True)
class KeyedLog:
    """Keyed state in a table partitioned by `batch_id` and sorted by `key_bucket`.

    A batch writes only changed rows and reads only the buckets for its own keys. `combine` merges
    the rows of several batches into one state. Compaction is tiered: once a tier has `max_deltas`
    partitions, the next write to it merges them into one. This leaves few partitions to read,
    and a row is rewritten only a logarithmic number of times.
    """

    table: Table
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    max_deltas: int = DEFAULT_MAX_DELTAS

    def read(self) -> DataFrame:
        """Read the current state of all keys."""
        batch_ids = list(map(int, self.table.partition_names()))
        df = self._own_columns(
            self._all_before(max(batch_ids, default=BEFORE_FIRST_BATCH) + 1)
        )
        return self.combine(df) if len(batch_ids) > 1 else df

    def lookup(self, keys: KeySet, before_batch_id: int) -> DataFrame:
        """Return the state of `keys` before the given batch."""
        candidates_df = self._all_before(before_batch_id).filter(
            keys.in_buckets("key_bucket")
        )
        return self.combine(keys.matching(self._own_columns(candidates_df)))

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, compacting when due. Every batch must call this, even if empty."""
        df = self._own_columns(df)
        if batch_id > 0 and (
            batches_to_compact := self._folders(self._first_covered(batch_id), batch_id)
        ):
            df = df.union(
                self._own_columns(self.table.read_partitions(batches_to_compact))
            )
        layout_columns = {
            "key_bucket": key_bucket(self.key),
            "batch_id": F.lit(batch_id),
        }
        # With dynamic partition overwrite, a batch's partition appears only once it is complete.
        self.table.replace_partitions(self.combine(df).withColumns(layout_columns))

    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the earliest batch covered by this batch's partition."""
        batch_count = 1
        while (batch_id + 1) % (batch_count * (self.max_deltas + 1)) == 0:
            batch_count *= self.max_deltas + 1
        return batch_id + 1 - batch_count

    def _folders(self, first_batch_id: int, before_batch_id: int) -> list[int]:
        batch_ids = []
        while before_batch_id > first_batch_id:
            batch_ids.append(before_batch_id - 1)
            before_batch_id = self._first_covered(before_batch_id - 1)
        return batch_ids

    def _all_before(self, batch_id: int) -> DataFrame:
        initial_batch_ids = (
            [BEFORE_FIRST_BATCH] if batch_id > BEFORE_FIRST_BATCH else []
        )
        return self.table.read_partitions(
            initial_batch_ids + self._folders(0, batch_id)
        )

    def _own_columns(self, df: DataFrame) -> DataFrame:
        names = self.table.schema.names
        return df.select(
            *(name for name in names if name not in ("key_bucket", "batch_id"))
        )
