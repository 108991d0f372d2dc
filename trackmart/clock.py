"""Logical run timestamps. Jobs never read the wall clock, so reruns are deterministic."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_HOUR_UTC = 2
SECONDS_PER_DAY = 86_400


def run_time_for_date(run_date: date) -> datetime:
    """Return the UTC timestamp of the daily run for a date."""
    return datetime.combine(run_date, time(RUN_HOUR_UTC), timezone.utc)


def run_time_column(run_date: Column | str) -> Column:
    """Compute `run_time_for_date` for a date column, independent of the session time zone."""
    midnight_seconds = F.unix_date(run_date).cast("long") * SECONDS_PER_DAY
    return F.timestamp_seconds(midnight_seconds + RUN_HOUR_UTC * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column, independent of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


# Default row timestamps for full builds and merges in the predefined jobs.
DEFAULT_BUILD_TIME = run_time_for_date(date(2026, 5, 15))
DEFAULT_MERGE_TIME = run_time_for_date(date(2026, 5, 24))
