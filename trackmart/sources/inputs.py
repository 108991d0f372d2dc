"""Readers for the input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmart import schemas
from trackmart.sources.files import escape_glob

INPUT_SCHEMAS = {
    "landing_tracks": schemas.LANDING_TRACKS_SCHEMA,
    "landing_records": schemas.LANDING_RECORDS_SCHEMA,
    "corrected_tracks": schemas.CORRECTED_TRACKS_SCHEMA,
    "staged_tracks": schemas.STAGING_SCHEMA,
    "track_changes": schemas.TRACK_CHANGES_SCHEMA,
}

DEFAULT_FILES_PER_BATCH = 10_000

# By default, the streaming file source ignores files over a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The streaming file source rejects a single-file path, but a glob matches a file or a directory.
    escaped_dir = escape_glob(data_dir)
    reader = spark.readStream.options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{escaped_dir}/{table_name}[.]parquet"
    )


def landing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily catalogue snapshots as unvalidated strings, identified by `drop_date`."""
    return read_input(spark, data_dir, "landing_tracks")


def corrected_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manually corrected dead-letter rows that are awaiting replay."""
    return read_input(spark, data_dir, "corrected_tracks")


def staged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed tracks before table-level quality checks; keys may be null or duplicated."""
    return read_input(spark, data_dir, "staged_tracks")


def track_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CDC inserts, updates and deletes by track and country, possibly late or duplicated."""
    return read_input(spark, data_dir, "track_changes")
