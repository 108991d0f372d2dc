"""Backfill the outputs that historical runs would have published."""

from pyspark.sql import DataFrame

from trackmart.functions.dates import date_parts
from trackmart.functions.keys import foreign_key
from trackmart.operators.rows import distinct_periods
from trackmart.schemas import MONTHLY_GENRE_TRENDS_SCHEMA, build_schema
from trackmart.sources.tables import Table
from trackmart.validation.routing import loadable_tracks
from trackmart.warehouse.marts import monthly_genre_trends
from trackmart.warehouse.store import MARTS, Warehouse


def genre_trends_by_run_table(warehouse: Warehouse) -> Table:
    """Return the table of backfilled monthly genre trends, partitioned by `drop_date`."""
    schema = build_schema("drop_date", *MONTHLY_GENRE_TRENDS_SCHEMA.names)
    return warehouse.table(
        f"{MARTS}/genre_trends_by_run", schema, partition_by=("drop_date",)
    )


def backfill_genre_trends(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Rebuild the monthly genre mart partition for each raw drop, bypassing the quality gate.

    All drops are processed in one aggregation. Partitions for dates not in `raw_df` are unchanged.
    """
    month, year = date_parts("release_date")
    facts_df = loadable_tracks(raw_df).withColumns(
        {
            "release_month": month,
            "release_year": year,
            "artist_id": foreign_key("artist_name"),
        }
    )
    trends_df = monthly_genre_trends(facts_df, within=["drop_date"])
    genre_trends_by_run_table(warehouse).replace_partitions(
        trends_df, distinct_periods(raw_df, "drop_date")
    )
