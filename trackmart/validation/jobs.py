"""Predefined validation reports for the `landing_tracks` dataset in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.operators.aggregates import distinct_counts
from trackmart.sources.inputs import landing_tracks
from trackmart.validation import diagnostics
from trackmart.validation.checks import check_numeric
from trackmart.validation.routing import collect_errors, outcome_counts
from trackmart.validation.rules import FLAG_RULE, NAME_RULES, NUMBER_RULES, rules_for


def validate_landing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing row with all its errors in `error_reason`, which is null if valid."""
    return collect_errors(landing_tracks(spark, data_dir))


def validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each drop's total, valid and rejected rows as a dry run, without writing anything."""
    return (
        validate_landing_tracks(spark, data_dir)
        .groupBy("drop_date")
        .agg(*outcome_counts())
    )


def tracks_per_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct tracks and distinct artists per drop and outcome (valid or rejected)."""
    outcome = F.when(F.isnull("error_reason"), "valid").otherwise("rejected")
    checked_df = validate_landing_tracks(spark, data_dir).withColumn("outcome", outcome)
    return checked_df.groupBy("drop_date", "outcome").agg(
        F.count("*").alias("row_count"),
        *distinct_counts(tracks="track_id", artists="artist_name")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each drop's raw release date strings with their ISO date and any error message."""
    return diagnostics.summarize_date_values(landing_tracks(spark, data_dir))


def check_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid value in the ten numeric fields, with its error message and count."""
    return diagnostics.find_invalid_values(
        landing_tracks(spark, data_dir), NUMBER_RULES
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed rows per drop and field, and those that fixing only that field would recover."""
    return diagnostics.rule_failure_counts(landing_tracks(spark, data_dir))


def blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or whitespace-only track IDs, track names and artist names."""
    return diagnostics.find_invalid_values(landing_tracks(spark, data_dir), NAME_RULES)


def unknown_explicit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrecognized values of the `explicit` flag."""
    return diagnostics.find_invalid_values(landing_tracks(spark, data_dir), [FLAG_RULE])


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in numeric fields that cannot be parsed as numbers."""
    rules = [replace(rule, checks=(check_numeric,)) for rule in NUMBER_RULES]
    return diagnostics.find_invalid_values(landing_tracks(spark, data_dir), rules)


def implausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parseable release dates that are after their drop date or before 1900."""
    return _find_out_of_bounds_values(spark, data_dir, "release_date")


def numbers_below_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-positive durations and tempos, and negative play counts."""
    return _find_out_of_bounds_values(
        spark, data_dir, "duration_ms", "tempo", "stream_count"
    )


def numbers_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report popularity scores and audio features outside their valid ranges."""
    fields = ("popularity", "danceability", "energy", "instrumentalness", "loudness")
    return _find_out_of_bounds_values(spark, data_dir, *fields)


def unknown_keys_and_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers that are not a valid musical key or mode."""
    return _find_out_of_bounds_values(spark, data_dir, "key", "mode")


def _find_out_of_bounds_values(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    # For parsed fields, the first check validates the format and the second validates the bounds.
    rules = [replace(rule, checks=rule.checks[1:2]) for rule in rules_for(*fields)]
    return diagnostics.find_invalid_values(landing_tracks(spark, data_dir), rules)
