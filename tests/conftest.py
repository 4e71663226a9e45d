"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from lintel.runtime import local_table
from lintel.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("lintel-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: local_table(spark, rows, schema)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_dir, target_dir)
    return target_dir
