"""Pytest fixtures for the Spark session and source datasets."""

from __future__ import annotations

import os

import pytest

from sidelined.jobs.run import RunContext
from sidelined.operators.ordering import MIN_RANGE_ROWS_CONF
from sidelined.operators.timeline import HOT_KEY_ROWS_CONF
from sidelined.session import build_session, settings
from sidelined.sinks.warehouse import Warehouse
from sidelined.sources.catalog import Catalog
from tests.support import awkward
from tests.support.tables import write_sources

# Force small tables through the large-table code paths, in a session time zone far from UTC.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    HOT_KEY_ROWS_CONF: "20",
    MIN_RANGE_ROWS_CONF: "2",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the optimising JIT compiler (C2) would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), awkward.sources(), files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample dataset with default settings, then the edge-case dataset with large-scale settings."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, small_dir, warehouse) -> RunContext:
    return RunContext(Catalog(spark, small_dir), warehouse)
