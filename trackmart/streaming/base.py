"""Base class for streaming jobs.

Late changes must never be dropped, so there is no watermark that would let Spark evict state.
Jobs therefore keep their state in Parquet tables, and Spark's checkpoint holds only source
offsets. After a restart, Spark replays the unfinished batch with the same batch ID. Writes are
idempotent because each one overwrites that batch's previous output.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackmart.schemas import build_schema
from trackmart.sources import files
from trackmart.sources.tables import Table
from trackmart.streaming.logs import DEFAULT_MAX_DELTAS, KeyedLog
from trackmart.warehouse.store import Warehouse


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint share one warehouse directory."""

    def __init__(
        self, warehouse: Warehouse, name: str, max_deltas: int = DEFAULT_MAX_DELTAS
    ):
        if max_deltas < 1:
            raise ValueError("max_deltas must be at least 1")
        self._max_deltas = max_deltas
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._folder = f"streams/{name}"
        self._checkpoint = warehouse.path(f"{self._folder}/checkpoint")

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def table(
        self, name: str, schema: StructType, *partition_by: str, **layout: Any
    ) -> Table:
        """Return a table in the job's directory that reads as empty until first written."""
        table_dir = f"{self._folder}/{name}"
        return self.warehouse.table(
            table_dir, schema, partition_by=partition_by, **layout
        ).or_empty()

    def batch_table(self, name: str, schema: StructType, **layout: Any) -> Table:
        """Return a table partitioned by `batch_id`."""
        return self.table(name, schema, "batch_id", **layout)

    def keyed_log(
        self,
        name: str,
        schema: StructType,
        key_columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> KeyedLog:
        """Return a keyed state log in the job's directory."""
        stored_schema = StructType([*schema, *build_schema("key_bucket", "batch_id")])
        table = self.batch_table(name, stored_schema, cluster_by=("key_bucket",))
        return KeyedLog(table, key_columns, combine, self._max_deltas)

    def has_started(self) -> bool:
        """Return whether the job already has a checkpoint in this warehouse."""
        return files.exists(self.spark, self._checkpoint)

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with a trigger such as `processingTime="10 minutes"`."""
        writer = stream_df.writeStream.foreachBatch(self.apply_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self._checkpoint).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
