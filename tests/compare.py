"""Helpers for comparing DataFrames with each other and with reference SQL results."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trackmart.sources.inputs import INPUT_SCHEMAS
from trackmart.sources.tables import Table
from trackmart.warehouse.store import Warehouse


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.register(
            f"{name}_source", pq.read_table(f"{data_dir}/{name}.parquet")
        )
        connection.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_source")
    return pa.table(connection.sql(sql))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = actual_df.toArrow()
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, wanted)), f"\ngot    {got}\nwanted {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Compare two DataFrames using `assert_same_table`."""
    assert_same_table(actual_df, expected_df.toArrow())


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with nulls last and timestamps in UTC."""
    return _sorted_rows(df.select(*(columns or ["*"])).toArrow())


def read_warehouse_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return the rows of every existing warehouse table, keyed by name."""
    tables = {
        name: table
        for name, table in vars(warehouse).items()
        if isinstance(table, Table)
    }
    return {
        name: rows_of(table.read()) for name, table in tables.items() if table.exists()
    }


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
