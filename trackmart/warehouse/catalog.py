"""Register warehouse tables in the Spark catalog so analysts can query them with SQL."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from trackmart.schemas import TRACK_COLUMNS
from trackmart.session import run_concurrently
from trackmart.sources import files
from trackmart.sources.tables import SEGMENT, Table
from trackmart.warehouse.store import CORE, MARTS, Warehouse

TYPED_VIEW = "stg_tracks_typed"


def register_tables(warehouse: Warehouse) -> None:
    """Register every stored table, creating any missing namespaces and catalog entries.

    Staging, its typed view and the star schema go in `warehouse.namespace` and the marts in
    `warehouse.marts_namespace`. The tables are external, so dropping one does not delete its data.
    """
    spark = warehouse.spark
    layers = (
        (
            warehouse.namespace,
            CORE,
            warehouse.core_tables | {"dim_date": warehouse.dim_date},
        ),
        (warehouse.marts_namespace, MARTS, warehouse.mart_tables),
    )
    tasks = []
    for namespace, layer_dir, tables in layers:
        _create_namespace(spark, namespace, warehouse.path(layer_dir))
        existing_tables = {
            f"`{namespace}`.{name}": table
            for name, table in tables.items()
            if table.exists()
        }
        tasks += [
            partial(_register_table, name, table)
            for name, table in existing_tables.items()
        ]
    run_concurrently(spark, *tasks)
    if warehouse.staging.exists():
        _create_typed_view(spark, warehouse.namespace)


def read_catalog_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a registered table or view by its unqualified name, resolving its namespace."""
    namespace = (
        warehouse.marts_namespace
        if name in warehouse.mart_tables
        else warehouse.namespace
    )
    return warehouse.spark.table(f"`{namespace}`.{name}").drop(SEGMENT)


def run_sql(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run SQL against the warehouse. `{core}` and `{marts}` are placeholders for its namespaces."""
    register_tables(warehouse)
    sql = sql.replace("{core}", f"`{warehouse.namespace}`")
    return warehouse.spark.sql(sql.replace("{marts}", f"`{warehouse.marts_namespace}`"))


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def _create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` {_location_clause(spark, path)}"
    )
    details = dict(spark.sql(f"DESCRIBE DATABASE `{namespace}`").collect())
    if unquote(details["Location"]) != files.qualify_path(spark, path):
        raise ValueError(
            f"namespace {namespace} already belongs to {details['Location']}"
        )


def _register_table(name: str, table: Table) -> None:
    spark = table.spark
    partition_columns = ", ".join(table.folder_columns)
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema.toDDL()}) USING parquet"
        f" {partition_clause} {_location_clause(spark, table.path)}"
    )
    if partition_columns:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _create_typed_view(spark: SparkSession, namespace: str) -> None:
    """Create the typed view. Mirrors `star.typed_tracks` in SQL, as catalog views need SQL text."""
    columns = [f"`{name}`" for name in TRACK_COLUMNS]
    minutes_expr = "CAST(CAST(duration_ms AS DECIMAL(19,0)) / 60000 AS DECIMAL(22,2)) AS duration_min"
    columns.insert(TRACK_COLUMNS.index("duration_ms") + 1, minutes_expr)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS `{namespace}`.{TYPED_VIEW} AS SELECT {', '.join(columns)},"
        " trunc(release_date, 'month') AS release_month, year(release_date) AS release_year"
        f" FROM `{namespace}`.stg_tracks"
    )
