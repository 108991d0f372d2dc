"""Entry points for matching jobs that read `staged_tracks` from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.matching import artist_names, recordings
from trackmart.sources.inputs import staged_tracks


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names that differ only in case or whitespace and suggest a canonical spelling."""
    return artist_names.find_name_variants(staged_tracks(spark, data_dir))


def similar_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of normalized artist names with a Levenshtein distance of 1."""
    return artist_names.find_similar_names(staged_tracks(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist names connected by shared track ids or normalized names."""
    return artist_names.build_identity_groups(staged_tracks(spark, data_dir))


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings with multiple track ids, matching on artist, title and similar duration."""
    return recordings.find_duplicate_recordings(staged_tracks(spark, data_dir))
