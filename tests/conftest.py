"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tariffmill.operators.groups import MAX_GROUP_ROWS
from tariffmill.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # The suite's hundreds of small queries spend most of their time on codegen and explain output.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(data_root: Path) -> str:
    """Return the mid-sized data directory, preferring the copy with extra nulls and duplicates."""
    dirty_path = data_root / "odd"
    return str(dirty_path if dirty_path.is_dir() else data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_grouping(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with the default group size limit, then with three rows to force slicing."""
    if request.param == "sliced groups":
        spark.conf.set(MAX_GROUP_ROWS, "3")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)
