"""Streaming validation of landing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.operators.aggregates import union_all
from trackmart.schemas import STAGING_SCHEMA, build_raw_schema, build_schema
from trackmart.sources.scratch import cached
from trackmart.sources.tables import CSV
from trackmart.streaming.base import StreamJob
from trackmart.validation.routing import (
    collect_errors,
    split_valid_rejected,
    to_staging,
)
from trackmart.warehouse.store import Warehouse


class LandingValidator(StreamJob):
    """Casts valid rows and appends them to `staging`; routes rejected rows to `dead_letter`.

    Each row is validated as of its own drop, so arrival order does not affect the result.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "landing")
        self.staging = self.batch_table(
            "staging", build_schema(*STAGING_SCHEMA.names, "drop_date", "batch_id")
        )
        dead_letter_schema = build_raw_schema(
            "error_reason", "ingestion_timestamp", "drop_date", "batch_id"
        )
        self.dead_letter = self.batch_table(
            "dead_letter", dead_letter_schema, format=CSV
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(collect_errors(batch_df)) as checked_df:
            valid_df, rejected_df = split_valid_rejected(checked_df)
            self.staging.replace_partition(batch_id, to_staging(valid_df))
            self.dead_letter.replace_partition(batch_id, rejected_df)

    def result(self) -> DataFrame:
        """Count the rows in both outputs by drop date and `error_reason` (null for valid rows)."""
        outcomes_df = union_all(
            self.staging.read().select("drop_date"),
            self.dead_letter.read().select("drop_date", "error_reason"),
        )
        return outcomes_df.groupBy("drop_date", "error_reason").agg(
            F.count("*").alias("row_count")
        )
