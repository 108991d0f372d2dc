"""Write and read the star schema and mart tables."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart import schemas
from trackmart.operators.aggregates import row_counts
from trackmart.session import run_concurrently
from trackmart.warehouse import marts
from trackmart.warehouse.star import Star, star_schema
from trackmart.warehouse.store import Warehouse


def store_dimensions(warehouse: Warehouse, star: Star) -> None:
    """Overwrite the artist and album dimension tables."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dim_artist.replace(star.artists),
        lambda: warehouse.dim_album.replace(star.albums),
    )


def build_star(warehouse: Warehouse, staging_df: DataFrame, run_time: datetime) -> None:
    """Overwrite the star schema, writing the fact table last so its foreign keys always resolve."""
    star = star_schema(staging_df, run_time)
    store_dimensions(warehouse, star)
    warehouse.fact_streams.replace(star.fact)


def read_star(warehouse: Warehouse) -> Star:
    """Read the stored star schema."""
    return Star(
        warehouse.dim_artist.read(),
        warehouse.dim_album.read(),
        warehouse.fact_streams.read(),
    )


def with_release_year(df: DataFrame) -> DataFrame:
    """Add `release_year`, the partition column of the daily mart."""
    return df.withColumn("release_year", F.year("release_date"))


def get_partition_years(dates: Iterable[date | None]) -> set[int | None]:
    """Return the fact table and daily mart partition years for the given release dates."""
    return {None if day is None else day.year for day in dates}


def build_daily_mart(
    warehouse: Warehouse, fact_df: DataFrame, artists: DataFrame
) -> None:
    """Rebuild and overwrite the daily artist mart."""
    warehouse.daily_top_artists.replace(
        with_release_year(marts.daily_top_artists(fact_df, artists))
    )


def read_daily_mart(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily artist mart."""
    return warehouse.daily_top_artists.read().select(
        *schemas.DAILY_TOP_ARTISTS_SCHEMA.names
    )


def build_monthly_mart(warehouse: Warehouse, fact_df: DataFrame) -> None:
    """Rebuild and overwrite the monthly genre mart."""
    monthly_trends = marts.monthly_genre_trends(fact_df)
    warehouse.monthly_genre_trends.replace(marts.sort_monthly_mart(monthly_trends))


def read_monthly_mart(warehouse: Warehouse) -> DataFrame:
    """Read the stored monthly genre mart, sorted for display."""
    return marts.sort_monthly_mart(warehouse.monthly_genre_trends.read())


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts from the stored star schema."""
    fact_df = warehouse.fact_streams.read()
    artists = warehouse.dim_artist.read()
    run_concurrently(
        warehouse.spark,
        lambda: build_daily_mart(warehouse, fact_df, artists),
        lambda: build_monthly_mart(warehouse, fact_df),
    )


def build_all_layers(
    warehouse: Warehouse, staging_df: DataFrame, run_time: datetime
) -> None:
    """Write the staging table, star schema and marts without running any quality gate."""

    def build_models() -> None:
        build_star(warehouse, staging_df, run_time)
        build_marts(warehouse)

    run_concurrently(
        warehouse.spark, lambda: warehouse.staging.replace(staging_df), build_models
    )


def layer_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the staging table, each star schema table and each mart."""
    tables = warehouse.core_tables | warehouse.mart_tables
    return row_counts({name: table.read() for name, table in tables.items()})


def read_facts_released_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read fact rows released in the inclusive date range, pruning other years' partitions."""
    fact_df = warehouse.fact_streams.read_partitions(
        range(start_date.year, end_date.year + 1)
    )
    return fact_df.filter(F.col("release_date").between(start_date, end_date))
