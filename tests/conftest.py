"""Shared fixtures for the local Spark session and the test data directories."""

import logging
import os
from pathlib import Path

import pytest

from starmart.runtime.session import build_session
from starmart.sources.warehouse import Warehouse
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedStages": "100000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def quiet_library_log():
    logging.getLogger("starmart").setLevel(logging.WARNING)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def sample_tables(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)


@pytest.fixture(scope="session")
def small_source():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_source():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))
