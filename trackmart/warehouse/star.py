"""Star schema transformations: the typed staging view, the dimensions and the fact table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart import schemas
from trackmart.functions.arithmetic import duration_minutes
from trackmart.functions.dates import date_parts
from trackmart.functions.keys import foreign_key, surrogate_key
from trackmart.operators.rows import (
    with_audit_timestamp,
    cast_columns,
    distinct_values,
    filter_not_null,
    first_row_per_key,
)

# An album takes its attributes from its earliest track; the remaining columns are tie-breakers.
ALBUM_TRACK_ORDER = ("release_date", "track_id", "label", "genre")


def typed_tracks(staging: DataFrame) -> DataFrame:
    """Cast the track columns and add the duration in minutes, release month and release year."""
    month, year = date_parts("release_date")
    columns = list(schemas.TRACK_COLUMNS)
    duration_min = duration_minutes(F.col("duration_ms")).alias("duration_min")
    columns.insert(columns.index("duration_ms") + 1, duration_min)
    return cast_columns(staging, schemas.TRACK_TYPES).select(
        *columns, month.alias("release_month"), year.alias("release_year")
    )


def artist_dimension(tracks: DataFrame, run_time: datetime) -> DataFrame:
    """Build the artist dimension with one row per artist name (exact match) and no history."""
    artist_names = distinct_values(tracks, "artist_name")
    artists = artist_names.select(
        surrogate_key("artist_name").alias("artist_id"), "artist_name"
    )
    return with_audit_timestamp(artists, "updated_at", run_time)


def album_dimension(tracks: DataFrame, run_time: datetime) -> DataFrame:
    """Build the album dimension with one row per album name and artist.

    The label, genre and release date come from the album's earliest track.
    """
    album_tracks = filter_not_null(tracks, "album_name").select(
        *schemas.ALBUM_KEY, *ALBUM_TRACK_ORDER
    )
    albums = first_row_per_key(
        album_tracks, schemas.ALBUM_KEY, ALBUM_TRACK_ORDER
    ).withColumns(
        {
            "album_id": surrogate_key(*schemas.ALBUM_KEY),
            "artist_id": surrogate_key("artist_name"),
            "release_year": F.year("release_date"),
        }
    )
    return with_audit_timestamp(albums, "updated_at", run_time).select(
        *schemas.DIM_ALBUM_SCHEMA.names
    )


def date_dimension(tracks: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first release date to the last.

    Includes both Gregorian and ISO calendar attributes.
    """
    release_dates = distinct_values(tracks, "release_date")
    date_range = release_dates.agg(
        F.min("release_date").alias("first"), F.max("release_date").alias("last")
    )
    epoch_days = F.sequence(F.unix_date("first"), F.unix_date("last"))
    date_spine = date_range.select(F.explode(epoch_days).alias("day_number")).select(
        F.date_from_unix_date("day_number").alias("calendar_date")
    )
    calendar_date = F.col("calendar_date")
    month_start, year = date_parts(calendar_date)
    return date_spine.join(
        release_dates, calendar_date == F.col("release_date"), "left"
    ).select(
        calendar_date,
        year.alias("calendar_year"),
        F.quarter(calendar_date).alias("calendar_quarter"),
        month_start.alias("month_start"),
        F.extract(F.lit("YEAROFWEEK"), calendar_date).alias("iso_year"),
        F.weekofyear(calendar_date).alias("iso_week"),
        (F.weekday(calendar_date) + 1).alias("iso_weekday"),
        F.isnotnull("release_date").alias("has_releases"),
    )


def with_surrogate_keys(tracks: DataFrame) -> DataFrame:
    """Return `typed_tracks` with a surrogate key and the artist and album foreign keys.

    Dimension IDs are hashes of natural keys already present on each track. Computing them inline
    is equivalent to a lookup join but avoids shuffling the widest table twice on skewed keys.
    """
    return typed_tracks(tracks).withColumns(
        {
            "stream_id": surrogate_key(*schemas.STREAM_KEY),
            "artist_id": foreign_key("artist_name"),
            "album_id": foreign_key(*schemas.ALBUM_KEY),
        }
    )


def stream_facts(tracks: DataFrame, run_time: datetime) -> DataFrame:
    """Build one fact row per input row, replacing artist and album attributes with foreign keys."""
    fact = with_audit_timestamp(with_surrogate_keys(tracks), "loaded_at", run_time)
    return fact.select(*schemas.FACT_STREAMS_SCHEMA.names)


@dataclass(frozen=True)
class Star:
    """A fact table and its artist and album dimensions, either materialized or lazily computed."""

    artists: DataFrame
    albums: DataFrame
    fact: DataFrame


def star_schema(tracks: DataFrame, run_time: datetime) -> Star:
    """Build both dimensions and the fact table from typed tracks, with the same audit timestamp."""
    return Star(
        artist_dimension(tracks, run_time),
        album_dimension(tracks, run_time),
        stream_facts(tracks, run_time),
    )
