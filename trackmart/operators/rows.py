"""Projections, filters, deduplication and ordering shared by the models and reports."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from trackmart.operators.windows import RowNumber, with_window_measures


def cast_columns(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Select only the given columns, in order, and cast them to the given types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype.simpleString()}) AS `{name}`"
            for name, dtype in column_types.items()
        )
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this is pushed down to Parquet."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations of `columns` without nulls. Case- and whitespace-sensitive."""
    return filter_not_null(df, *columns).select(*columns).distinct()


def distinct_periods(df: DataFrame, column: str) -> list:
    """Collect the distinct days, months or years in a column, sorted ascending with null last.

    The result size is bounded by the number of calendar periods, regardless of row count.
    """
    periods = [period for (period,) in df.select(column).distinct().collect()]
    return sorted(periods, key=lambda period: (period is None, period))


def is_in_periods(column: str, periods: Collection[date | int | None]) -> Column:
    """Build a null-safe IN predicate for dates or years, which may include null. Never null."""
    # Build one SQL string, because `isin` would make a JVM call for each of thousands of dates.
    literals = ", ".join(
        f"DATE '{period}'" if isinstance(period, date) else str(period)
        for period in periods
        if period is not None
    )
    in_clause = f"`{column}` IN ({literals})" if literals else "false"
    null_clause = "IS NULL OR" if None in periods else "IS NOT NULL AND"
    return F.expr(f"`{column}` {null_clause} {in_clause}")


def with_audit_timestamp(
    df: DataFrame, output_col: str, run_time: datetime
) -> DataFrame:
    """Add an audit column containing the run timestamp."""
    return df.withColumn(output_col, F.lit(run_time))


def sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in ascending order, nulls last."""
    return F.struct(*(field for name in order_by for field in (F.isnull(name), name)))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ascending `order_by`, nulls last.

    Each task emits one row per key, regardless of the number of duplicates.
    """
    return _row_per_key(df, keys, [F.asc_nulls_last(name) for name in order_by])


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in the ordering used by `first_row_per_key`."""
    return _row_per_key(df, keys, [F.desc_nulls_first(name) for name in order_by])


def _row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return first_rows_per_key(df, keys, order_by, 1, "_place").drop("_place")


def first_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, with their row numbers in `rank_col`.

    For small `n`, Spark's window group limit keeps only `n` rows per key and task before the
    shuffle, so skew is harmless. Above that optimization's threshold, hot keys are split.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    top_n_df = with_window_measures(
        df, keys, order_by, **{rank_col: RowNumber()}
    ).filter(F.col(rank_col) <= n)
    return top_n_df.withColumn(rank_col, F.col(rank_col).cast("int"))


def sort_rows(
    df: DataFrame, descending: Sequence[str] = (), ascending: Sequence[str] = ()
) -> DataFrame:
    """Sort by the `descending` columns, then the `ascending` ones. Nulls compare as greatest."""
    return df.orderBy(
        *map(F.desc_nulls_first, descending), *map(F.asc_nulls_last, ascending)
    )


def top_k(
    df: DataFrame, k: int, descending: Sequence[str] = (), ascending: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows in `sort_rows` order. A per-partition top-k avoids a full sort."""
    return sort_rows(df, descending, ascending).limit(k)
