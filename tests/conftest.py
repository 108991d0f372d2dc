"""Shared fixtures for the Spark session, data directories and warehouses."""

import os
import uuid
from pathlib import Path

import pytest

from tests.builders import (
    CLUSTER_PLAN_CONF,
    generate_edge_case_tables,
    session_settings,
    write_inputs,
)
from trackmart.session import build_session
from trackmart.warehouse.store import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries generate a lot of code and short-lived objects.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to a generated dataset large enough to measure the accuracy of estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to edge-case input tables with nulls, ties, duplicates, hot keys and extreme values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def new_warehouse(spark, tmp_path):
    """Factory for empty warehouses, each with a unique namespace and a space in its path."""
    return lambda: Warehouse(spark, str(tmp_path / f"ware house {uuid.uuid4().hex}"))


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse()


@pytest.fixture
def cluster_plans(spark):
    with session_settings(spark, CLUSTER_PLAN_CONF):
        yield
