"""Helpers for running Python in Spark tasks on size-limited Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trackmart
from trackmart.sources import files
from trackmart.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, Iterable]

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(trackmart.__file__).parent
    # If the package is not a directory, it is in an archive already distributed by `--py-files`.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of column names to arrays or lists."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            # Arrow's pool would otherwise retain freed memory, and the worker outlives the task.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def get_passthrough_ddl(df: DataFrame, *columns: str) -> str:
    """Return the DDL schema fragment for columns that a task passes through unchanged."""
    return ", ".join(f"{name} {df.select(name).dtypes[0][1]}" for name in columns)


def split_batches(
    batches: Batches, column: str, max_bytes: int, max_rows: int = 10_000
) -> Batches:
    """Split batches to fit `max_bytes` and `max_rows`. An oversized row gets its own batch.

    A row's size is the byte length of its value in `column`, or the value itself for integers.
    """
    for batch in batches:
        values = batch[column]
        sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
        offsets = np.concatenate(
            [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
        )
        start = 0
        while start < len(batch):
            rows_in_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(int(rows_in_limit), 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
