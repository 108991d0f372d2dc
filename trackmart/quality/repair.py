"""Remediation for quality gate failures: classify duplicates, then quarantine or deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from trackmart.operators.joins import salted_join
from trackmart.operators.windows import RowNumber, GroupTotal, with_window_measures
from trackmart.quality.gate import DUPLICATE_KEYS_CHECK, NULL_KEYS_CHECK, RANGE_CHECKS
from trackmart.schemas import STAGING_SCHEMA, STREAM_KEY, TRACK_COLUMNS, build_schema
from trackmart.sources.scratch import cached
from trackmart.sources.tables import Table
from trackmart.warehouse.store import CORE, Warehouse

QUARANTINE_SCHEMA = build_schema(*TRACK_COLUMNS, failed_checks=StringType())
DEDUPLICATED_SCHEMA = build_schema(*STAGING_SCHEMA.names, rows_dropped=LongType())


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rows quarantined by the latest repair, with their failed checks."""
    return warehouse.table("quarantine", QUARANTINE_SCHEMA)


def clean_staging_table(warehouse: Warehouse) -> Table:
    """Return the table of rows that pass all checks, stored separately from the staging table."""
    return warehouse.table(f"{CORE}/stg_tracks_clean", STAGING_SCHEMA)


def deduplicated_staging_table(warehouse: Warehouse) -> Table:
    """Return the staging table with one row per track and its count of dropped duplicates."""
    return warehouse.table(f"{CORE}/stg_tracks_deduplicated", DEDUPLICATED_SCHEMA)


def duplicate_track_ids(staging: DataFrame) -> DataFrame:
    """Classify duplicate track ids by `kind`: exact copies, one row per market, or a conflict."""
    version_counts = staging.groupBy(*TRACK_COLUMNS).count()
    market_counts = version_counts.groupBy(*STREAM_KEY).agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    track_counts = market_counts.groupBy("track_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.count("*").alias("countries"),
    )
    duplicate_kind = (
        F.when(F.col("distinct_rows") == 1, "copies")
        .when(F.col("distinct_rows") == F.col("countries"), "markets")
        .otherwise("conflict")
    )
    return track_counts.filter("row_count > 1").withColumn("kind", duplicate_kind)


def with_failed_checks(staging: DataFrame) -> DataFrame:
    """Add `failed_checks`, a comma-separated list of the gate checks a row fails (empty if none)."""
    duplicate_ids = (
        staging.groupBy("track_id")
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    failed_checks = [
        F.when(F.isnull("track_id"), NULL_KEYS_CHECK),
        F.when(F.col("repeated"), DUPLICATE_KEYS_CHECK),
        *(F.when(F.expr(check.violation), check.name) for check in RANGE_CHECKS),
    ]
    flagged = salted_join(staging, duplicate_ids, ["track_id"], "left", null_safe=True)
    return flagged.select(
        *staging.columns, F.concat_ws(",", *failed_checks).alias("failed_checks")
    )


def quarantine_violations(warehouse: Warehouse, staging: DataFrame) -> None:
    """Quarantine rows that fail any check and write the rest to the clean staging table."""
    with cached(with_failed_checks(staging)) as checked:
        clean_staging_table(warehouse).replace(checked.filter("failed_checks = ''"))
        quarantine_table(warehouse).replace(checked.filter("failed_checks <> ''"))


def deduplicate_by_play_count(warehouse: Warehouse, staging: DataFrame) -> None:
    """Write the row with the highest stream count per track; quarantine duplicates and null ids.

    Stream counts are cumulative, so the highest is the most recent. The remaining columns break
    ties, so the result does not depend on row order.
    """
    order_by = [
        F.desc_nulls_last("stream_count"),
        *staging.drop("stream_count").columns,
    ]
    ranked = with_window_measures(
        staging.withColumn("one", F.lit(1)),
        ["track_id"],
        order_by,
        place=RowNumber(),
        copies=GroupTotal("one"),
    )
    should_keep = F.isnotnull("track_id") & (F.col("place") == 1)
    failed_check = F.when(F.isnull("track_id"), NULL_KEYS_CHECK).otherwise(
        DUPLICATE_KEYS_CHECK
    )
    with cached(ranked):
        deduplicated = ranked.filter(should_keep).withColumn(
            "rows_dropped", F.col("copies") - 1
        )
        deduplicated_staging_table(warehouse).replace(deduplicated)
        rejected = ranked.filter(~should_keep).withColumn("failed_checks", failed_check)
        quarantine_table(warehouse).replace(rejected)
