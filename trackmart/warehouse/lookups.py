"""Clustered copies of the fact table that use data skipping for lookups by artist or album."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackmart.schemas import FACT_STREAMS_SCHEMA, build_schema
from trackmart.sources.tables import SEGMENT, SegmentedTable, Table
from trackmart.warehouse.store import CORE, Warehouse


class FactLookup:
    """A copy of the fact table clustered by an ID column, with a per-file min/max index."""

    def __init__(self, warehouse: Warehouse, key_column: str):
        path = warehouse.path(f"{CORE}/fact_streams_by_{key_column}")
        index_schema = build_schema(
            **dict.fromkeys([SEGMENT, "lowest", "highest"], StringType())
        )
        self._column = key_column
        self.table = SegmentedTable(
            warehouse.spark, path, FACT_STREAMS_SCHEMA, cluster_by=(key_column,)
        )
        # Keep the index in the table directory so it is deleted along with the data files.
        self._ranges = Table(warehouse.spark, f"{path}/_index/ranges", index_schema)

    def replace(self, fact: DataFrame) -> None:
        """Overwrite the table with all rows of `fact` and rebuild the min/max index."""
        self.table.replace(fact)
        min_max_aggs = (
            F.min(self._column).alias("lowest"),
            F.max(self._column).alias("highest"),
        )
        self._ranges.replace(
            self.table.read_segments().groupBy(SEGMENT).agg(*min_max_aggs)
        )

    def rows_of(self, ids: Collection[str]) -> DataFrame:
        """Return the rows matching `ids`. Files pruned by the index are neither listed nor read."""
        lookup_ids = F.lit(list(ids)).cast("array<string>")
        any_id_in_range = F.exists(
            lookup_ids, lambda id_: id_.between(F.col("lowest"), F.col("highest"))
        )
        segments = self.table.segments_of(self._ranges.read().filter(any_id_in_range))
        matching_rows = self.table.read_segments(segments).filter(
            F.col(self._column).isin(list(ids))
        )
        return matching_rows.drop(SEGMENT)
