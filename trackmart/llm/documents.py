"""Shared helpers for text operators: word counts, row keys, row packing and materialization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.sources.scratch import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def row_key() -> Column:
    """Build a composite key from `doc_id` and the text hash, to handle null or duplicate ids.

    Keys are never null, and sort by `doc_id` with null ids last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in df.columns)
    ).alias("row")


def unpack_row(column_names: Sequence[str], **results: Column) -> list[Column]:
    """Unpack the `row` struct and append `results`, replacing any columns with the same name."""
    columns = {name.lower(): F.col("row")[name].alias(name) for name in column_names}
    return list(
        (
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared scratch directory and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
