"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from epitherm.plans.climate import build_climate_features
from epitherm.plans.training import train_without_rate
from epitherm.session import build_session
from tests import awkward_tables
from tests.support import INPUT_TABLES, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "epitherm-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # The tables are tiny, so query planning and code generation dominate the runtime.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_input_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def trained(spark, small_data, tmp_path_factory) -> str:
    """Return an output directory with climate features and the rate-free model trained with default settings."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    build_climate_features(spark, small_data, output_dir)
    train_without_rate(spark, small_data, output_dir)
    return output_dir


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def data(tmp_path) -> str:
    """Return a data directory path for the test to populate."""
    return str(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
