"""Column types and explicit schemas for all input and warehouse tables.

A column has the same type in every table, so a schema is declared by listing its column names.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a supplier's track file, in file order, with their target types.
TRACK_TYPES: dict[str, DataType] = {
    "track_id": StringType(),
    "track_name": StringType(),
    "artist_name": StringType(),
    "album_name": StringType(),
    "release_date": DateType(),
    "genre": StringType(),
    "duration_ms": LongType(),
    "popularity": ShortType(),
    "danceability": DecimalType(5, 3),
    "energy": DecimalType(5, 3),
    "key": ShortType(),
    "loudness": DecimalType(6, 2),
    "mode": ShortType(),
    "instrumentalness": DecimalType(7, 4),
    "tempo": DecimalType(7, 2),
    "stream_count": LongType(),
    "country": StringType(),
    "explicit": BooleanType(),
    "label": StringType(),
}

COLUMN_TYPES: dict[str, DataType] = {
    **TRACK_TYPES,
    # Ingestion and audit columns.
    "drop_date": DateType(),
    "run_date": StringType(),
    "file_name": StringType(),
    "location": StringType(),
    "record_id": LongType(),
    "record_number": LongType(),
    "record_text": StringType(),
    "error_reason": StringType(),
    "ingestion_timestamp": TimestampType(),
    "_loaded_at": TimestampType(),
    "loaded_at": TimestampType(),
    "updated_at": TimestampType(),
    "batch_id": LongType(),
    "key_bucket": IntegerType(),
    # Change feed columns.
    "change_id": LongType(),
    "op": StringType(),
    "changed_at": TimestampType(),
    "published_at": TimestampType(),
    "change_date": DateType(),
    # Star schema columns.
    "stream_id": StringType(),
    "artist_id": StringType(),
    "album_id": StringType(),
    "duration_min": DecimalType(22, 2),
    "release_month": DateType(),
    "release_year": IntegerType(),
    # Data mart columns.
    "total_streams": LongType(),
    "avg_popularity": DecimalType(5, 2),
    "avg_danceability": DecimalType(5, 3),
    "avg_energy": DecimalType(5, 3),
    "avg_tempo": DecimalType(7, 2),
    "track_count": LongType(),
    "country_reach": LongType(),
    "rank_by_streams": LongType(),
    "unique_tracks": LongType(),
    "unique_artists": LongType(),
    "market_reach": LongType(),
    "genre_share_pct": DoubleType(),
    "prev_month_streams": LongType(),
    "mom_growth_pct": DecimalType(27, 2),
}

TRACK_COLUMNS = tuple(TRACK_TYPES)
AUDIO_FEATURES = ("danceability", "energy", "loudness", "instrumentalness", "tempo")

# Natural keys for the fact table (shared with the change feed) and for albums.
STREAM_KEY = ("track_id", "country")
ALBUM_KEY = ("album_name", "artist_name")


def build_schema(*columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from columns in `COLUMN_TYPES`, followed by any table-specific columns."""
    types = {name: COLUMN_TYPES[name] for name in columns} | extra_columns
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def build_raw_schema(*audit_columns: str) -> StructType:
    """Build a schema of the track columns as strings, then audit columns from `COLUMN_TYPES`."""
    string_fields = [StructField(name, StringType()) for name in TRACK_COLUMNS]
    return StructType(string_fields + build_schema(*audit_columns).fields)


LANDING_TRACKS_SCHEMA = build_raw_schema("drop_date")
LANDING_RECORDS_SCHEMA = build_schema(
    "record_id", "file_name", "drop_date", "record_text"
)
CORRECTED_TRACKS_SCHEMA = build_raw_schema("error_reason", "ingestion_timestamp")
TRACK_CHANGES_SCHEMA = build_schema(
    "change_id", "op", "changed_at", "published_at", *TRACK_COLUMNS
)

CLEANSED_SCHEMA = build_raw_schema("drop_date")
DEAD_LETTER_SCHEMA = build_raw_schema(
    "error_reason", "ingestion_timestamp", "drop_date"
)
ARCHIVE_SCHEMA = build_raw_schema("record_text", "run_date")
STAGING_SCHEMA = build_schema(*TRACK_COLUMNS, "_loaded_at")

DIM_ARTIST_SCHEMA = build_schema("artist_id", "artist_name", "updated_at")
DIM_ALBUM_SCHEMA = build_schema(
    "album_id",
    "artist_id",
    "album_name",
    "artist_name",
    "label",
    "genre",
    "release_date",
    "release_year",
    "updated_at",
)
DIM_DATE_SCHEMA = build_schema(
    calendar_date=DateType(),
    calendar_year=IntegerType(),
    calendar_quarter=IntegerType(),
    month_start=DateType(),
    iso_year=IntegerType(),
    iso_week=IntegerType(),
    iso_weekday=IntegerType(),
    has_releases=BooleanType(),
)
FACT_STREAMS_SCHEMA = build_schema(
    "stream_id",
    "track_id",
    "artist_id",
    "album_id",
    "track_name",
    "country",
    "genre",
    "explicit",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "instrumentalness",
    "tempo",
    "duration_ms",
    "duration_min",
    "popularity",
    "stream_count",
    "release_date",
    "release_month",
    "release_year",
    "loaded_at",
)
DAILY_TOP_ARTISTS_SCHEMA = build_schema(
    "release_date",
    "artist_name",
    "artist_id",
    "total_streams",
    "avg_popularity",
    "track_count",
    "country_reach",
    "rank_by_streams",
)
MONTHLY_GENRE_TRENDS_SCHEMA = build_schema(
    "release_month",
    "release_year",
    "genre",
    "total_streams",
    "avg_popularity",
    "avg_danceability",
    "avg_energy",
    "avg_tempo",
    "unique_tracks",
    "unique_artists",
    "market_reach",
    "genre_share_pct",
    "prev_month_streams",
    "mom_growth_pct",
)
