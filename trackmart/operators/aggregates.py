"""Named aggregate expressions that can be combined in one `agg`, so a mart groups only once."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trackmart.functions.arithmetic import exact_mean


def sums(**columns: str) -> list[Column]:
    """Build a sum per `alias=column`. Nulls are ignored, and a sum of no values is null."""
    return [F.sum(column).alias(alias) for alias, column in columns.items()]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def means(**dtypes: DecimalType) -> list[Column]:
    """Build an exact unweighted mean per `column=dtype`, aliased as `avg_<column>`."""
    return [
        exact_mean(column, dtype).alias(f"avg_{column}")
        for column, dtype in dtypes.items()
    ]


def distinct_counts(**columns: str) -> list[Column]:
    """Build an exact count of distinct non-null values per `alias=column`.

    Spark shuffles these by grouping key and value, so a large group is spread across all tasks.
    """
    return [F.count_distinct(column).alias(alias) for alias, column in columns.items()]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count as `table_name` and `rows`."""
    return union_all(
        *(
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
            for name, df in tables.items()
        )
    )
