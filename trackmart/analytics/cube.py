"""OLAP cube of streams and distinct counts by release year, genre and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmart.operators.aggregates import sum_or_zero, sums, union_all
from trackmart.operators.rows import filter_not_null
from trackmart.operators.skew import shuffle_tasks

# Maps each dimension to the bit set in the `rolled_up` grouping ID when it is rolled up.
DIMENSIONS = {"release_year": 4, "genre": 2, "country": 1}
_CELL_KEY = ("rolled_up", *DIMENSIONS)
# Every grouping set is a prefix of one of these sort orders.
_SORT_ORDERS = (
    ("release_year", "genre", "country"),
    ("genre", "country"),
    ("country", "release_year"),
)
_ROWS_PER_SORT = 250_000


def streams_cube(tracks: DataFrame) -> DataFrame:
    """Count rows, streams and exact distinct tracks and artists for all eight grouping sets.

    The built-in `cube` with two distinct counts would shuffle 24 copies of every row. This
    implementation expands only the finest-grain aggregates.
    """
    df = tracks.withColumn("release_year", F.year("release_date"))
    base_totals = df.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("row_count"), *sums(total_streams="stream_count")
    )
    num_partitions = max(shuffle_tasks(df.sparkSession), df.count() // _ROWS_PER_SORT)
    partial_aggregates = union_all(
        _expand_grouping_sets(base_totals),
        _count_distinct_per_cell(df, "track_id", "unique_tracks", num_partitions),
        _count_distinct_per_cell(df, "artist_name", "unique_artists", num_partitions),
    )
    return partial_aggregates.groupBy(*_CELL_KEY).agg(
        *sums(row_count="row_count", total_streams="total_streams"),
        sum_or_zero("unique_tracks").alias("unique_tracks"),
        sum_or_zero("unique_artists").alias("unique_artists"),
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(sum(DIMENSIONS.values()))))
    masked_dimensions = {
        name: F.expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in DIMENSIONS.items()
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dimensions)


def _count_distinct_per_cell(
    df: DataFrame, value_col: str, output_col: str, num_partitions: int
) -> DataFrame:
    """Return partial counts of first occurrences, which sum to each cube cell's distinct count."""
    # Deduplicate first, so even a hot key has at most one row per finest-grain cell.
    occurrences = (
        filter_not_null(df, value_col).select(*DIMENSIONS, value_col).distinct()
    )
    occurrences = occurrences.repartition(num_partitions, value_col)
    is_first = {}
    for sort_order in _SORT_ORDERS:
        lag_col = f"before_by_{sort_order[0]}"
        window = Window.partitionBy(value_col).orderBy(*sort_order)
        occurrences = occurrences.withColumn(
            lag_col, F.lag(F.struct(*sort_order)).over(window)
        )
        grouping_id, is_new_cell = sum(DIMENSIONS.values()), F.isnull(lag_col)
        is_first[grouping_id] = is_new_cell
        for dimension in sort_order:
            grouping_id -= DIMENSIONS[dimension]
            is_new_cell = is_new_cell | ~F.col(lag_col)[dimension].eqNullSafe(
                F.col(dimension)
            )
            is_first[grouping_id] = is_new_cell
    first_counts = F.array(
        *(F.count_if(is_first[grouping_id]) for grouping_id in sorted(is_first))
    )
    base_counts = occurrences.groupBy(*DIMENSIONS).agg(first_counts.alias("firsts"))
    return _expand_grouping_sets(base_counts).select(
        *_CELL_KEY, F.get("firsts", "rolled_up").alias(output_col)
    )
