"""Readers for the landing directory, where CSV deliveries arrive under `drop_date=YYYY-MM-DD/`.

A daily drop consists of all files for one date. Supplier files are validated individually; the
consecutive parts of a multipart export go in a `file_name=<name>/` subdirectory.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.schemas import CORRECTED_TRACKS_SCHEMA, TRACK_COLUMNS
from trackmart.sources import files
from trackmart.sources.csv_records import LINE_OPTIONS, ParsedCsv, with_split_metadata
from trackmart.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS
from trackmart.sources.scratch import new_scratch_path
from trackmart.sources.tables import CSV_DIALECT, Table

_DROP_PREFIX = "drop_date="

_SUPPLIER_OPTIONS = {**LINE_OPTIONS, "recursiveFileLookup": True}
_DROP_DATE_IN_PATH = r".*/drop_date=(\d{4}-\d\d-\d\d)/"


def list_drop_dates(spark: SparkSession, landing_dir: str) -> list[date]:
    """List the available drop dates in ascending order."""
    names = files.list_entry_names(spark, landing_dir)
    date_strings = (
        name.removeprefix(_DROP_PREFIX)
        for name in names
        if name.startswith(_DROP_PREFIX)
    )
    return [date.fromisoformat(date_string) for date_string in date_strings]


def find_drop_path(spark: SparkSession, landing_dir: str, run_date: date) -> str | None:
    """Return the input path for a run, or None if nothing was delivered.

    A landing directory without date partitions is treated as the current drop.
    """
    is_partitioned = bool(list_drop_dates(spark, landing_dir))
    path = f"{landing_dir}/{_DROP_PREFIX}{run_date}" if is_partitioned else landing_dir
    has_data = any(
        not name.startswith(("_", ".")) for name in files.list_entry_names(spark, path)
    )
    return path if has_data else None


def parse_drop(
    spark: SparkSession,
    path: str,
    output_dir: str,
    derived_columns: Mapping[str, Column] | None = None,
) -> ParsedCsv:
    """Parse a drop's files into `output_dir`, adding any `derived_columns`.

    Raises ValueError if a header does not match the schema, since no row could then be trusted.
    """
    parsed = ParsedCsv(spark, output_dir, TRACK_COLUMNS)
    lines_df = with_split_metadata(spark.read.options(**LINE_OPTIONS).text(path))
    for location, header_ok in parsed.parse(
        lines_df, F.col("path"), derived_columns
    ).items():
        if not header_ok:
            raise ValueError(f"CSV header does not conform to the schema: {location}")
    return parsed


def get_data_records(parsed: ParsedCsv) -> DataFrame:
    """Return the records of a parsed drop, excluding header rows."""
    return (
        parsed.records()
        .filter("record_number > 0")
        .drop("location", "record_number", "status")
    )


def read_drop(spark: SparkSession, path: str) -> DataFrame:
    """Read a drop's track columns as strings, with `record_text` where the field count is wrong."""
    return get_data_records(parse_drop(spark, path, new_scratch_path(spark, "drop")))


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually corrected dead-letter CSV with its header and audit columns intact."""
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, CORRECTED_TRACKS_SCHEMA)


def read_supplier_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the lines of all supplier files as input for `parse_supplier_records`."""
    return with_split_metadata(
        spark.read.options(**_SUPPLIER_OPTIONS).text(landing_dir)
    )


def stream_supplier_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the same lines as `read_supplier_lines`, reading each file once regardless of age."""
    reader = spark.readStream.options(**_SUPPLIER_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS)
    return with_split_metadata(reader.text(landing_dir))


def read_lines_at(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """Read the lines of the supplier files with the given `file_location` values."""
    paths = [files.escape_glob(unquote(location)) for location in locations]
    return with_split_metadata(spark.read.options(**_SUPPLIER_OPTIONS).text(paths))


def file_location() -> Column:
    """Return a supplier file's location: its `path`, or the parent directory if it is multipart."""
    return F.regexp_replace("path", r"(/file_name=[^/]+)/[^/]+$", "$1")


def file_identity() -> dict[str, Column]:
    """Return the `file_name` and `drop_date` (null outside date partitions) of a `location`."""
    basename = _percent_decode(F.substring_index("location", "/", -1))
    # Decode twice: Spark escapes partition values, and the path's URI escapes them again.
    partition_value = _percent_decode(F.regexp_replace(basename, "^file_name=", ""))
    return {
        "file_name": F.when(F.col("location") == F.col("path"), basename).otherwise(
            partition_value
        ),
        "drop_date": F.regexp_extract("path", _DROP_DATE_IN_PATH, 1).try_cast("date"),
    }


def parse_supplier_records(lines_df: DataFrame) -> DataFrame:
    """Parse supplier lines into `ParsedCsv.records` with `location` and `file_identity` columns."""
    parsed = ParsedCsv(
        lines_df.sparkSession,
        new_scratch_path(lines_df.sparkSession, "records"),
        TRACK_COLUMNS,
    )
    parsed.parse(lines_df, file_location(), file_identity())
    return parsed.records()


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs because they are literal in paths."""
    escaped_text = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(F.regexp_replace(escaped_text, r"\+", "%2B"))


def read_landing_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all supplier data records with `file_name`, `status` and the track columns.

    `status` distinguishes valid records, records with the wrong field count, and records from files
    with an invalid header. The latter two have null fields and keep their `record_text` for review.
    """
    records_df = parse_supplier_records(read_supplier_lines(spark, landing_dir)).filter(
        "record_number > 0"
    )
    return records_df.select("file_name", "status", *TRACK_COLUMNS, "record_text")


def store_landing_records(
    spark: SparkSession, landing_dir: str, path: str
) -> DataFrame:
    """Write `read_landing_csv` output partitioned by status, so bad records are easy to query."""
    records_df = read_landing_csv(spark, landing_dir)
    table = Table(spark, path, records_df.schema, partition_by=("status",))
    table.replace(records_df)
    return table.read()
