"""Hourly data quality monitoring of the change stream, using the quality gate's range checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, TimestampType

from trackmart.operators.rows import distinct_periods
from trackmart.quality.gate import RANGE_CHECKS, count_range_violations
from trackmart.schemas import build_schema
from trackmart.sources.scratch import cached
from trackmart.streaming.base import StreamJob
from trackmart.streaming.logs import ChangeLog, with_change_date
from trackmart.warehouse.changes import is_delete
from trackmart.warehouse.store import Warehouse

_CHECKED_COLUMNS = (
    "change_id",
    "changed_at",
    "op",
    "duration_ms",
    "popularity",
    "danceability",
)
_HOURLY_QUALITY_SCHEMA = build_schema(
    "change_date",
    window_start=TimestampType(),
    changes=LongType(),
    deletes=LongType(),
    **{check.name: LongType() for check in RANGE_CHECKS},
    passed=BooleanType(),
)


class QualityMonitor(StreamJob):
    """Maintains a quality result per UTC event-time hour. Late changes update their own hour."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "quality_monitor")
        schema = build_schema(*_CHECKED_COLUMNS, "change_date", "batch_id")
        self.log = ChangeLog(self.table("changes", schema, "change_date", "batch_id"))
        self.hours = self.table("hours", _HOURLY_QUALITY_SCHEMA, "change_date")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_change_date(batch_df.select(*_CHECKED_COLUMNS))) as changes:
            change_dates = distinct_periods(changes, "change_date")
            self.log.store(self.log.unseen(changes, change_dates, batch_id), batch_id)
        self.hours.replace_partitions(
            _compute_hourly_quality(self.log.table.read_partitions(change_dates))
        )

    def result(self) -> DataFrame:
        """Return the counts and pass/fail status for every hour that has changes."""
        return self.hours.read().drop("change_date")


def _compute_hourly_quality(changes: DataFrame) -> DataFrame:
    hourly_counts = changes.groupBy(
        "change_date", F.window("changed_at", "1 hour")
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(is_delete()).alias("deletes"),
        *count_range_violations(among=~is_delete()),
    )
    passed = F.greatest(*(check.name for check in RANGE_CHECKS)) == 0
    return hourly_counts.withColumns(
        {"window_start": F.col("window.start"), "passed": passed}
    )
