"""Summaries of validation failures and their frequency, for reporting to the data supplier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.functions.text import strip_padding
from trackmart.validation.rules import DATE_RULE, TRACK_RULES, FieldRule


def summarize_date_values(raw_df: DataFrame) -> DataFrame:
    """Count each drop's raw release date strings, with their ISO date and any error message."""
    # Date strings have low cardinality, so aggregate first and parse each distinct value once.
    date_counts = raw_df.groupBy(
        "drop_date", strip_padding(DATE_RULE.field).alias(DATE_RULE.field)
    ).agg(F.count("*").alias("row_count"))
    raw_date = F.col(DATE_RULE.field)
    return date_counts.select(
        "drop_date",
        raw_date.alias("raw_date"),
        DATE_RULE.parse(raw_date).cast("string").alias("iso_date"),
        DATE_RULE.message.alias("message"),
        "row_count",
    )


def find_invalid_values(raw_df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return every distinct value that fails a rule, with its error message and row count."""
    fields = [rule.field for rule in rules]
    rule_index = F.col("pos")
    return (
        raw_df.select(
            *fields, F.array(*(rule.message for rule in rules)).alias("messages")
        )
        .select(*fields, F.posexplode("messages").alias("pos", "message"))
        .filter("message IS NOT NULL")
        .groupBy(
            F.lit(fields)[rule_index].alias("field"),
            strip_padding(F.array(*fields)[rule_index]).alias("raw_value"),
            "message",
        )
        .agg(F.count("*").alias("row_count"))
    )


def rule_failure_counts(
    raw_df: DataFrame, rules: Sequence[FieldRule] = TRACK_RULES
) -> DataFrame:
    """Count, per drop and field, the rows that fail its rule and those that fail only that rule."""
    failed_fields = F.array(
        *(F.when(rule.message.isNotNull(), rule.field) for rule in rules)
    )
    # Aggregate by combination of failed fields first, so there are fewer rows to explode.
    combination_counts = (
        raw_df.groupBy("drop_date", F.array_join(failed_fields, ",").alias("failing"))
        .agg(F.count("*").alias("rows"))
        .withColumn("field", F.explode(F.lit([rule.field for rule in rules])))
    )
    row_count = F.col("rows")
    failed_rows = F.sum(
        F.when(F.find_in_set("field", "failing") > 0, row_count).otherwise(0)
    )
    only_failure_rows = F.sum(
        F.when(F.col("failing") == F.col("field"), row_count).otherwise(0)
    )
    return combination_counts.groupBy("drop_date", "field").agg(
        failed_rows.alias("failed_rows"),
        only_failure_rows.alias("only_failure_rows"),
        (failed_rows / F.sum(row_count)).alias("failed_share"),
    )
