"""Storage paths and physical layout of the warehouse tables."""

import re
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmart import schemas
from trackmart.functions.arithmetic import duration_minutes
from trackmart.functions.keys import surrogate_key
from trackmart.sources.scratch import new_scratch_path
from trackmart.sources.tables import CSV, ZSTD_PARQUET, SegmentedTable, Table

CORE = "core"
MARTS = "marts"


class Warehouse:
    """Table definitions under a root directory. Creating an instance writes nothing.

    `root` defaults to a new directory in the cluster's shared scratch space. `namespace` qualifies
    the table names in SQL and defaults to the sanitized name of the root directory.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        root_name = self.root.rpartition("/")[2]
        self.namespace = namespace or re.sub(r"[^a-z0-9]+", "_", root_name.lower())
        self.marts_namespace = f"{self.namespace}_{MARTS}"

        drop_date_layout = {"partition_by": ("drop_date",)}
        self.cleansed = self.table(
            "cleansed", schemas.CLEANSED_SCHEMA, format=CSV, **drop_date_layout
        )
        self.dead_letter = self.table(
            "dead_letter", schemas.DEAD_LETTER_SCHEMA, format=CSV, **drop_date_layout
        )
        self.malformed = self.table(
            "malformed",
            schemas.build_schema("record_text", "drop_date"),
            **drop_date_layout,
        )
        self.archive = self.table(
            "archive", schemas.ARCHIVE_SCHEMA, partition_by=("run_date",)
        )

        self.staging = self.table(f"{CORE}/stg_tracks", schemas.STAGING_SCHEMA)
        self.dim_artist = self.table(
            f"{CORE}/dim_artist", schemas.DIM_ARTIST_SCHEMA, format=ZSTD_PARQUET
        )
        self.dim_album = self.table(
            f"{CORE}/dim_album", schemas.DIM_ALBUM_SCHEMA, format=ZSTD_PARQUET
        )
        self.dim_date = self.table(f"{CORE}/dim_date", schemas.DIM_DATE_SCHEMA)
        self.fact_streams = SegmentedTable(
            spark,
            self.path(f"{CORE}/fact_streams"),
            schemas.FACT_STREAMS_SCHEMA,
            partition_by=("release_year",),
            cluster_by=("release_date", "artist_id"),
            format=ZSTD_PARQUET,
            derived={
                "stream_id": surrogate_key(*schemas.STREAM_KEY),
                "duration_min": duration_minutes(F.col("duration_ms")),
            },
        )

        # Include the release year so that reads by date benefit from partition pruning.
        self.daily_top_artists = SegmentedTable(
            spark,
            self.path(f"{MARTS}/daily_top_artists"),
            schemas.build_schema(
                *schemas.DAILY_TOP_ARTISTS_SCHEMA.names, "release_year"
            ),
            partition_by=("release_year",),
            cluster_by=("release_date", "rank_by_streams"),
            format=ZSTD_PARQUET,
            derived={"artist_id": surrogate_key("artist_name")},
        )
        self.monthly_genre_trends = self.table(
            f"{MARTS}/monthly_genre_trends", schemas.MONTHLY_GENRE_TRENDS_SCHEMA
        )

    def path(self, relative_path: str) -> str:
        """Resolve `relative_path` against the warehouse root."""
        return f"{self.root}/{relative_path}"

    def table(self, relative_path: str, schema: StructType, **layout: Any) -> Table:
        """Return a `Table` located at `relative_path` under the warehouse root."""
        return Table(self.spark, self.path(relative_path), schema, **layout)

    @property
    def core_tables(self) -> dict[str, Table]:
        """The staging and star schema tables, keyed by table name."""
        return {
            "stg_tracks": self.staging,
            "dim_artist": self.dim_artist,
            "dim_album": self.dim_album,
            "fact_streams": self.fact_streams,
        }

    @property
    def mart_tables(self) -> dict[str, Table]:
        """The mart tables, keyed by table name."""
        return {
            "daily_top_artists": self.daily_top_artists,
            "monthly_genre_trends": self.monthly_genre_trends,
        }
