"""Tables defined by a path, a schema and a layout, backed by Spark's built-in file sources."""

import dataclasses
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from trackmart.session import run_concurrently
from trackmart.sources import files

SEGMENT = "segment"
# Metadata columns that locate a row within its directory: file name and row index.
FILE, ROW = "_file", "_row"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has never been written."""


@dataclasses.dataclass(frozen=True)
class FileFormat:
    """A Spark file source and the options it needs to round-trip data."""

    source: str
    options: Mapping[str, Any] = dataclasses.field(default_factory=dict)


PARQUET = FileFormat("parquet")
# For tables dominated by hex digests, which the default codec cannot compress.
ZSTD_PARQUET = FileFormat(
    "parquet", {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
)

# RFC 4180 CSV in UTF-8 with a header row. Spark's defaults would treat backslashes and NUL as
# special characters, trim values, and split records at quoted line breaks.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_DIALECT = {
    **CSV_QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV = FileFormat("csv", CSV_DIALECT)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local records, such as run reports or model parameters."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


@dataclasses.dataclass(frozen=True)
class Table:
    """A file-backed table. Reading it before the first write fails unless `starts_empty` is set.

    `partition_by` creates one subdirectory per value. `cluster_by` range-partitions and sorts the
    data by those columns, so that filters on them can skip files using column statistics.
    `derived` columns are computed from the others at write time, overriding any supplied values,
    so that they do not have to be shuffled.
    Partition methods take values of the first partition column: dates, numbers or digit strings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str | Column, ...] = ()
    format: FileFormat = PARQUET
    starts_empty: bool = False
    derived: Mapping[str, Column] = dataclasses.field(default_factory=dict)

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The physical partition columns, outermost first."""
        return self.partition_by

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, including partition columns."""
        return self.schema

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.path)

    def or_empty(self) -> Self:
        """Return the same table, configured to read as empty if it does not exist."""
        return dataclasses.replace(self, starts_empty=True)

    def partition_path(self, value: Any) -> str:
        """Return the directory of one partition."""
        return self._folder([value])

    def partition_names(self) -> list[str]:
        """List the non-null partition values as sorted strings."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_entry_names(self.spark, self.path)
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [value for value in values if value != _NULL_PARTITION]

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_local_dataframe(self.spark, [], self.schema)

    def read(self) -> DataFrame:
        """Read all rows with the declared column order and types."""
        return self._own_columns(self._load([self.path]))

    def read_partitions(self, values: Iterable[Any]) -> DataFrame:
        """Read the given partitions without listing or opening any others."""
        return self._own_columns(
            self._load([self.partition_path(value) for value in set(values)])
        )

    def replace(self, df: DataFrame) -> None:
        """Create or fully overwrite the table."""
        writer = self._writer(self._laid_out(df)).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(self.path, mode="overwrite")

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `transform` to the table in place and return the result, with any extra columns.

        An overwrite deletes the old files first, so the result is staged in a sibling directory.
        If the overwrite is interrupted, the next call restores the table from the staged copy.
        """
        staging_table = dataclasses.replace(self, path=f"{self.path}_last_rewrite")
        if staging_table._is_complete() and not self._is_complete():
            self.replace(staging_table.read())
        transformed_df = transform(self.or_empty().read())
        staging_table = dataclasses.replace(staging_table, schema=transformed_df.schema)
        staging_table.replace(transformed_df)
        self.replace(staging_table.read())
        return staging_table.read()

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._writer(self._laid_out(df)).save(self.path, mode="append")

    def replace_partition(self, value: Any, df: DataFrame) -> None:
        """Overwrite one partition with `df`, which may omit the partition column."""
        partition_column, *subpartition_columns = self.partition_by
        schema = StructType(
            [field for field in self.schema if field.name != partition_column]
        )
        path = self.partition_path(value)
        dataclasses.replace(
            self, path=path, schema=schema, partition_by=tuple(subpartition_columns)
        ).replace(df)

    def replace_partitions(self, df: DataFrame, values: Collection[Any] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `values`.

        Partitions are committed only after all are written, so `df` may read from this table.
        """
        self._swap_in(
            self._laid_out(df), [self.partition_path(value) for value in values]
        )

    def _swap_in(self, prepared_df: DataFrame, paths: Sequence[str]) -> None:
        old_entries = [files.first_entry(self.spark, path) for path in paths]
        writer = self._writer(prepared_df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path, mode="overwrite")
        # File names are unique per write, so a partition with the same first entry got no rows.
        schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        stale_partitions = [
            Table(self.spark, path, schema, format=self.format)
            for path, old_entry in zip(paths, old_entries)
            if files.first_entry(self.spark, path) == old_entry
        ]
        run_concurrently(
            self.spark,
            *(partial(table.replace, table.no_rows()) for table in stale_partitions),
        )

    def _is_complete(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def _folder(self, values: Sequence[Any]) -> str:
        path_values = (_NULL_PARTITION if value is None else value for value in values)
        return "/".join(
            [self.path, *map("{}={}".format, self.folder_columns, path_values)]
        )

    def _load(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            if not (self.starts_empty or self.exists()):
                raise MissingTableError(f"there is no table in {self.path}")
            return create_local_dataframe(self.spark, [], self.stored_schema)
        reader = self.spark.read.options(**self.format.options, basePath=self.path)
        return reader.load(existing_paths, self.format.source, self.stored_schema)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self._own_columns(df)
        return self._sorted(self._in_ranges(df)) if self.cluster_by else df

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        # Hashing spreads the many small partitions across write tasks, while a large one spans
        # several ranges. The input partition ID breaks ties, so even identical rows can be split.
        hash_keys = [F.hash(*self.partition_by)] if self.partition_by else []
        return (
            df.withColumn("_split", F.spark_partition_id())
            .repartitionByRange(*hash_keys, *self.cluster_by, "_split")
            .drop("_split")
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.folder_columns, *self.cluster_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.derived:
            df = df.withColumns(dict(self.derived))
        writer = df.write.format(self.format.source).options(**self.format.options)
        return (
            writer.partitionBy(*self.folder_columns) if self.folder_columns else writer
        )


class SegmentedTable(Table):
    """A clustered table that stores each file in its own `SEGMENT` subdirectory.

    Spark overwrites and lists by directory, so this lets updates and lookups target single files.
    A segment is identified by its `folder_columns` values.
    """

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (*self.partition_by, SEGMENT)

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(SEGMENT, StringType())])

    def read_segments(
        self, segments: Iterable[Sequence[Any]] | None = None
    ) -> DataFrame:
        """Read the given segments (all by default), including the `SEGMENT` column."""
        return self._load(
            [self.path] if segments is None else list(map(self._folder, segments))
        )

    def read_placed(self, segments: Iterable[Sequence[Any]] | None = None) -> DataFrame:
        """Return `read_segments` with each row's file name (`FILE`) and row index (`ROW`)."""
        df = self.read_segments(segments)
        if not df.inputFiles():
            return df.withColumns({FILE: F.lit(""), ROW: F.lit(0).cast("long")})
        return df.selectExpr(
            "*", f"_metadata.file_name {FILE}", f"_metadata.row_index {ROW}"
        )

    def segments_of(self, df: DataFrame) -> list[Sequence[Any]]:
        """Collect the distinct segments in `df`. The list is bounded by the table's file count."""
        return df.select(*self.folder_columns).distinct().collect()

    def patch(
        self,
        segments: Collection[Sequence[Any]],
        filter_rows: Callable[[DataFrame], DataFrame],
        inserts_df: DataFrame,
    ) -> None:
        """Rewrite `segments` using `filter_rows`, and write `inserts_df` to new segments.

        No other file is read or written, and only the inserts are shuffled. `filter_rows` takes the
        output of `read_placed` and returns the rows to retain. Each segment gets one file per task
        that then holds some of its rows.
        """
        retained_df = filter_rows(self.read_placed(segments)).drop(FILE, ROW)
        patched_df = self._in_ranges(self._own_columns(inserts_df)).unionByName(
            retained_df
        )
        self._swap_in(self._sorted(patched_df), list(map(self._folder, segments)))

    def replace_partitions(self, df: DataFrame, values: Collection[Any] = ()) -> None:
        raise TypeError("a segmented table is changed by `patch`")

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        segment_id = F.concat(
            F.lit(f"{uuid.uuid4().hex[:12]}-"), F.spark_partition_id().cast("string")
        )
        return super()._in_ranges(df).withColumn(SEGMENT, segment_id)


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
