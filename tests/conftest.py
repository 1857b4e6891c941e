"""Shared SparkSession and source data fixtures."""

import os

import pytest

from shopsignal.session import build_session
from tests.inputs import make_edge_case_tables, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a non-UTC time zone to expose time-zone-dependent behavior."""
    config = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
