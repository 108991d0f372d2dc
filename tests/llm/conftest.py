"""Fixtures for the LLM training data tests."""

import pytest

from tests.builders import session_settings


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small inputs keep multiple shuffle partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
