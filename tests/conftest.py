"""Shared SparkSession and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.building import generate_edge_case_tables, write_tables
from tilth.session import build_session
from tilth.sources.schemas import INPUT_TABLES

pytest.register_assert_rewrite("tests.comparing")

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 200 watersheds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table.name: [] for table in INPUT_TABLES}
    )
