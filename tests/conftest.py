"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.operators.sizing import SKEWED_KEY_MIN_ROWS_CONF
from millrace.session import session_settings
from millrace.tables import Table
from tests.awkward_data import write_data_sets

# Force large-table code paths on small inputs: no broadcast joins, no partition coalescing, minimal skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SKEWED_KEY_MIN_ROWS_CONF: "1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries failed tasks once and uses a non-UTC zone to expose time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = (
        SparkSession.builder.master("local[4,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_dir) -> str:
    return write_data_sets(tmp_path_factory.mktemp("awkward"), Path(data_dir))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir) -> str:
    return write_data_sets(tmp_path_factory.mktemp("empty"), Path(data_dir), empty=True)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request, spark) -> Iterator[str]:
    """Parametrize over the standard, edge-case and empty data. The edge-case data runs with ``LARGE_SCALE_CONF``."""
    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "awkward_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table handle for an unused path that needs escaping in file URIs."""
    return Table(spark, str(tmp_path / "my table 100%"))
