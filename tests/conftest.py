"""Shared fixtures for Spark sessions and small test datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerdock import Database, build_session
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_SETTINGS, new_session_with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # `work_of` reads metrics from completed stages, which Spark would otherwise evict.
        "spark.ui.retainedStages": "1000000",
        "spark.driver.memory": "6g",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark) -> SparkSession:
    """Return a session that runs small inputs through the code paths for large and skewed data."""
    return new_session_with_settings(spark, LARGE_DATA_SETTINGS)


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark, "test")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )
