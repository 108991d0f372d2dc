"""Deduplication of the change feed and enrichment with warehouse surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackmart.functions.keys import surrogate_key
from trackmart.operators.joins import left_lookup
from trackmart.operators.key_sets import KeySet
from trackmart.operators.rows import distinct_periods
from trackmart.operators.skew import measure_skew
from trackmart.schemas import ALBUM_KEY, STREAM_KEY, build_schema
from trackmart.sources.scratch import cached
from trackmart.streaming.base import StreamJob
from trackmart.streaming.logs import ChangeLog, with_change_date
from trackmart.warehouse.changes import is_delete
from trackmart.warehouse.store import Warehouse

_PASSTHROUGH_COLUMNS = (
    "change_id",
    "changed_at",
    *STREAM_KEY,
    *ALBUM_KEY,
    "stream_count",
)
_ENRICHED_SCHEMA = build_schema(
    *_PASSTHROUGH_COLUMNS,
    "stream_id",
    "artist_id",
    "album_id",
    "change_date",
    "batch_id",
    album_label=StringType()
)


class ChangeEnricher(StreamJob):
    """Enriches every insert and update from the artist and album dimensions.

    The dimensions are filtered to a batch's join keys during the scan, so they are never shuffled.
    A change with an unknown artist is emitted with null keys, and is also written to
    `unknown_artists` for follow-up.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "enriched_changes")
        self.output = ChangeLog(
            self.table("changes", _ENRICHED_SCHEMA, "change_date", "batch_id")
        )
        self.unknown_artists = self.batch_table(
            "unknown_artists", build_schema(*_PASSTHROUGH_COLUMNS, "batch_id")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        artists_df = self.warehouse.dim_artist.read().select("artist_name", "artist_id")
        albums_df = self.warehouse.dim_album.read().selectExpr(
            *ALBUM_KEY, "album_id", "label AS album_label"
        )
        with cached(
            with_change_date(
                batch_df.filter(~is_delete()).select(*_PASSTHROUGH_COLUMNS)
            )
        ) as changes_df:
            change_dates = distinct_periods(changes_df, "change_date")
            output_df = self.output.unseen(changes_df, change_dates, batch_id)
            for dimension_df, join_key in (
                (artists_df, ["artist_name"]),
                (albums_df, ALBUM_KEY),
            ):
                lookup_df = KeySet(changes_df, join_key).matching(dimension_df)
                output_df = left_lookup(
                    output_df, lookup_df, join_key, measure_skew(changes_df, join_key)
                )
            self.output.store(
                output_df.withColumn("stream_id", surrogate_key(*STREAM_KEY)), batch_id
            )
        written_df = self.output.table.read_partitions(change_dates).filter(
            F.col("batch_id") == batch_id
        )
        self.unknown_artists.replace_partition(
            batch_id, written_df.filter("artist_id IS NULL")
        )

    def result(self) -> DataFrame:
        """Return all enriched changes written so far."""
        key_columns = ("stream_id", *STREAM_KEY, "artist_id", "album_id")
        return self.output.table.read().select(
            "change_id", "changed_at", *key_columns, "album_label", "stream_count"
        )
