"""Exactly-once ingestion of a folder of supplier files."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from trackmart.functions.text import strip_padding
from trackmart.operators.aggregates import sum_or_zero
from trackmart.operators.rows import last_row_per_key
from trackmart.schemas import (
    STAGING_SCHEMA,
    TRACK_COLUMNS,
    build_raw_schema,
    build_schema,
)
from trackmart.session import run_concurrently
from trackmart.sources import files, landing
from trackmart.sources.csv_records import BAD_HEADER, MALFORMED, OK, ParsedCsv
from trackmart.sources.scratch import new_scratch_path
from trackmart.sources.tables import Table, create_local_dataframe
from trackmart.streaming.base import StreamJob
from trackmart.validation.routing import (
    to_checked_rows,
    record_error_reason,
    split_valid_rejected,
    to_staging,
)
from trackmart.warehouse.store import Warehouse

FILE_METRIC_TYPES = {
    "header_ok": BooleanType(),
    "total_rows": LongType(),
    "malformed_rows": LongType(),
    "valid_rows": LongType(),
    "rejected_rows": LongType(),
    "loaded_streams": LongType(),
}
_FILE_COLUMNS = ("location", "file_name", "batch_id")
_LINEAGE_COLUMNS = ("drop_date", "record_number", "record_text", *_FILE_COLUMNS)


class SupplierIngest(StreamJob):
    """Routes supplier files to `staging`, `rejected_rows` and `rejected_files`.

    Spark's file stream source tracks processed files, so later calls read only new files and an
    interrupted call is replayed over the same ones. `loaded_files` stores per-file metrics.
    Files outside a dated subfolder are validated with `undated_as_of` as their drop date.

    The parts of a file may arrive in any order and across several calls. When a new part arrives,
    the rows already loaded from that file are rolled back and the whole file is reprocessed.
    """

    def __init__(self, warehouse: Warehouse, undated_as_of: date | None = None):
        super().__init__(warehouse, "supplier_files")
        self.undated_as_of = undated_as_of
        self.staging = self.batch_table(
            "staging", build_schema(*STAGING_SCHEMA.names, *_FILE_COLUMNS)
        )
        self.rejected_rows = self.batch_table(
            "rejected_rows",
            build_raw_schema("error_reason", "ingestion_timestamp", *_LINEAGE_COLUMNS),
        )
        self.rejected_files = self.batch_table(
            "rejected_files", build_schema(*_LINEAGE_COLUMNS)
        )
        self.loaded_files = self.batch_table(
            "loaded_files",
            build_schema("drop_date", *_FILE_COLUMNS, **FILE_METRIC_TYPES),
        )

    def ingest(self, landing_dir: str) -> DataFrame:
        """Load new files from the folder and return metrics for every file loaded so far."""
        return self.catch_up(landing.stream_supplier_lines(self.spark, landing_dir))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = ParsedCsv(
            self.spark, new_scratch_path(self.spark, "supplier_files"), TRACK_COLUMNS
        )
        loaded_files_df = self.loaded_files.read().filter(F.col("batch_id") < batch_id)
        location_rows = (
            {"location": location} for location in self._parse(parsed, batch_df)
        )
        batch_files_df = create_local_dataframe(
            self.spark, location_rows, build_schema("location")
        )
        if (
            prior_loads := loaded_files_df.join(batch_files_df, "location")
            .select("location", "batch_id")
            .collect()
        ):
            locations, batch_ids = map(set, zip(*prior_loads))
            new_file_lines = batch_df.filter(~landing.file_location().isin(locations))
            self._parse(
                parsed,
                new_file_lines.union(landing.read_lines_at(self.spark, locations)),
            )
            for table in (self.staging, self.rejected_rows, self.rejected_files):
                _roll_back_files(table, locations, batch_ids)
        self._route(to_checked_rows(parsed.records()), batch_id)
        files.remove_working_folder(self.spark, parsed.folder)

    def result(self) -> DataFrame:
        """Return the latest metrics for each loaded file."""
        latest_df = last_row_per_key(
            self.loaded_files.read(), ["location"], ["batch_id"]
        )
        return latest_df.select("file_name", *FILE_METRIC_TYPES)

    def _parse(self, parsed: ParsedCsv, lines: DataFrame) -> Collection[str]:
        """Parse and validate `lines`, and return the locations of their source files."""
        file_metadata = landing.file_identity()
        missing_date_error = F.raise_error(
            F.concat(F.lit("no delivery date for the file "), "file_name")
        )
        drop_date = F.coalesce(
            file_metadata["drop_date"], F.lit(self.undated_as_of), missing_date_error
        )
        derived_columns = {
            **file_metadata,
            "drop_date": drop_date,
            "error_reason": record_error_reason(),
        }
        return parsed.parse(lines, landing.file_location(), derived_columns).keys()

    def _route(self, checked_df: DataFrame, batch_id: int) -> None:
        has_bad_header = F.col("status") == BAD_HEADER
        records_df = checked_df.filter(~has_bad_header & (F.col("record_number") > 0))
        valid_df, rejected_df = split_valid_rejected(records_df)
        run_concurrently(
            self.spark,
            lambda: self.staging.replace_partition(batch_id, to_staging(valid_df)),
            lambda: self.rejected_rows.replace_partition(batch_id, rejected_df),
            lambda: self.rejected_files.replace_partition(
                batch_id, checked_df.filter(has_bad_header)
            ),
        )
        self.loaded_files.replace_partition(batch_id, _compute_file_metrics(checked_df))


def _roll_back_files(table: Table, locations: set[str], batch_ids: set[int]) -> None:
    remaining_df = table.read_partitions(batch_ids).filter(
        ~F.col("location").isin(locations)
    )
    table.replace_partitions(remaining_df, batch_ids)


def _compute_file_metrics(checked_df: DataFrame) -> DataFrame:
    status = F.col("status")
    is_data_row = F.col("record_number") > 0
    is_well_formed = is_data_row & (status == OK)
    is_valid = is_well_formed & F.isnull("error_reason")
    valid_streams = F.when(is_valid, strip_padding("stream_count").try_cast("long"))
    return checked_df.groupBy("location", "drop_date", "file_name").agg(
        F.bool_and(status != BAD_HEADER).alias("header_ok"),
        F.count_if(is_data_row).alias("total_rows"),
        F.count_if(status == MALFORMED).alias("malformed_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(is_well_formed & ~is_valid).alias("rejected_rows"),
        sum_or_zero(valid_streams).alias("loaded_streams"),
    )
