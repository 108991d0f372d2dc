"""Ingestion steps: validate and route raw rows, load staging, replay corrections and archive."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.functions.text import empty_as_null
from trackmart.operators.aggregates import union_all
from trackmart.operators.rows import distinct_periods
from trackmart.plans.deliveries import get_pending_delivery
from trackmart.schemas import DEAD_LETTER_SCHEMA, TRACK_COLUMNS
from trackmart.session import run_concurrently
from trackmart.sources import landing
from trackmart.sources.csv_records import ParsedCsv
from trackmart.sources.scratch import checkpoint_dataframe
from trackmart.sources.tables import CSV, Table
from trackmart.validation.routing import (
    MALFORMED_REASON,
    to_checked_rows,
    collect_errors,
    outcome_counts,
    record_error_reason,
    to_resubmitted_rows,
    split_valid_rejected,
    to_staging,
)
from trackmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def parsed_folder(warehouse: Warehouse, run_date: date) -> str:
    """Return the folder that stores a run's parsed and validated drop until it is archived."""
    return warehouse.path(f"parsed/{run_stamp(run_date)}")


def extract_and_validate(
    warehouse: Warehouse,
    landing_dir: str,
    run_date: date,
    corrected: DataFrame | None = None,
) -> dict[str, Any]:
    """Validate the pending drop and overwrite its cleansed and dead-letter partitions.

    Returns the row counts and the `delivery` digest. The files are read, parsed and validated
    once; both outputs, and later the archive, are written from the persisted result.
    Records with the wrong field count are rejected, and their raw text is stored in
    `warehouse.malformed`. `corrected` dead-letter rows for this date are validated with the drop.
    """
    delivery = get_pending_delivery(warehouse, landing_dir, run_date)
    derived_columns = {
        "drop_date": F.lit(run_date),
        "error_reason": record_error_reason(),
    }
    folder = parsed_folder(warehouse, run_date)
    parsed = landing.parse_drop(warehouse.spark, delivery.path, folder, derived_columns)
    checked_df = to_checked_rows(landing.get_data_records(parsed))
    if corrected is not None:
        resubmitted_df = to_resubmitted_rows(corrected).filter(
            F.col("drop_date") == run_date
        )
        checked_df = union_all(
            checked_df, checkpoint_dataframe(collect_errors(resubmitted_df))
        )
    valid_df, rejected_df = split_valid_rejected(checked_df)
    malformed_count = F.count_if(F.col("error_reason") == MALFORMED_REASON).alias(
        "malformed_rows"
    )
    counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: checked_df.agg(*outcome_counts(), malformed_count).first().asDict(),
        lambda: warehouse.cleansed.replace_partition(run_date, valid_df),
        lambda: warehouse.dead_letter.replace_partition(run_date, rejected_df),
    )
    if counts["malformed_rows"] or warehouse.malformed.exists():
        warehouse.malformed.replace_partition(
            run_date, rejected_df.filter("record_text IS NOT NULL")
        )
    if counts["rejected_rows"]:
        log.warning(
            "%s: %d of %d rows rejected",
            run_date,
            counts["rejected_rows"],
            counts["total_rows"],
        )
    return {**counts, "delivery": delivery.digest}


def write_cleansed(warehouse: Warehouse, raw_df: DataFrame) -> list[date]:
    """Overwrite the cleansed CSV of every drop in `raw_df` in one pass. Returns the drop dates."""
    valid_df, _ = split_valid_rejected(collect_errors(raw_df))
    drop_dates = distinct_periods(raw_df, "drop_date")
    warehouse.cleansed.replace_partitions(valid_df, drop_dates)
    return drop_dates


def write_dead_letter(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite the dead-letter CSV of every drop in `raw_df` in one pass."""
    _, rejected_df = split_valid_rejected(collect_errors(raw_df))
    warehouse.dead_letter.replace_partitions(
        rejected_df, distinct_periods(raw_df, "drop_date")
    )


def load_staging(warehouse: Warehouse, run_date: date) -> int:
    """Cast a run's cleansed rows and overwrite staging with them. Returns the row count."""
    warehouse.staging.replace(
        to_staging(warehouse.cleansed.read_partitions([run_date]))
    )
    row_count = warehouse.staging.read().count()
    log.info("%s: %d rows loaded into staging", run_date, row_count)
    return row_count


def replay_dead_letter_table(warehouse: Warehouse) -> Table:
    """Return the table of corrected rows that failed validation again.

    The original dead-letter output is left unchanged.
    """
    return warehouse.table(
        "dead_letter_replay",
        DEAD_LETTER_SCHEMA,
        partition_by=("drop_date",),
        format=CSV,
    )


def replay_rejected(
    warehouse: Warehouse, valid_df: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Revalidate corrected rows and add those that pass to their drop's rows from `valid_df`.

    Returns every row with its `outcome`: valid, recovered or rejected.
    """
    replay_outcome = F.when(F.isnull("error_reason"), "recovered").otherwise("rejected")
    # Checkpoint first, because `valid_df` may read from the cleansed output overwritten below.
    outcomes_df = checkpoint_dataframe(
        union_all(
            valid_df.withColumn("outcome", F.lit("valid")),
            collect_errors(to_resubmitted_rows(corrected)).withColumn(
                "outcome", replay_outcome
            ),
        )
    )
    accepted_df, rejected_df = split_valid_rejected(outcomes_df)
    drop_dates = distinct_periods(outcomes_df, "drop_date")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.cleansed.replace_partitions(accepted_df, drop_dates),
        lambda: replay_dead_letter_table(warehouse).replace_partitions(
            rejected_df, drop_dates
        ),
    )
    track_columns = (empty_as_null(name).alias(name) for name in TRACK_COLUMNS)
    return outcomes_df.select("drop_date", "outcome", *track_columns, "error_reason")


def archive_drop(warehouse: Warehouse, landing_dir: str, run_date: date) -> bool:
    """Copy a delivery to the archive without validation, overwriting only that date's partition.

    Returns whether there was anything to archive.
    """
    path = landing.find_drop_path(warehouse.spark, landing_dir, run_date)
    if path is None:
        log.warning("%s: no drop in %s, nothing archived", run_date, landing_dir)
        return False
    drop_df = landing.read_drop(warehouse.spark, path)
    warehouse.archive.replace_partition(run_stamp(run_date), drop_df)
    return True


def archive_parsed_drop(warehouse: Warehouse, run_date: date) -> None:
    """Archive the exact rows a run validated, even if the landing folder has since changed."""
    parsed = ParsedCsv(
        warehouse.spark, parsed_folder(warehouse, run_date), TRACK_COLUMNS
    )
    # A run interrupted right after archiving may have already deleted its parsed drop.
    if (
        parsed.exists()
        or run_stamp(run_date) not in warehouse.archive.partition_names()
    ):
        warehouse.archive.replace_partition(
            run_stamp(run_date), landing.get_data_records(parsed)
        )


def archive_snapshots(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Archive every drop in `raw_df` in one pass, overwriting only their date partitions."""
    archive_columns = {
        "record_text": F.lit(None).cast("string"),
        "run_date": F.date_format("drop_date", "yyyyMMdd"),
    }
    warehouse.archive.replace_partitions(raw_df.withColumns(archive_columns))


def read_archived_drops(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Read archived drops as raw rows with their `drop_date`, ready for revalidation."""
    archived_df = warehouse.archive.read_partitions(map(run_stamp, run_dates))
    return archived_df.withColumn("drop_date", F.to_date("run_date", "yyyyMMdd")).drop(
        "run_date"
    )


def run_stamp(run_date: date) -> str:
    """Format a run date as `yyyyMMdd` for use in archive and journal folder names."""
    return run_date.isoformat().replace("-", "")
