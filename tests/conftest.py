"""Shared pytest fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardscreen import build_session
from cardscreen.operators.timelines import GROUP_ROWS_SETTING
from cardscreen.storage.warehouse import Warehouse
from tests.dirty_inputs import write_dirty_inputs

SMALL_GROUP_LIMIT = 40


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Shared SparkSession. Uses a non-UTC time zone because results must not depend on the session zone."""
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_groups(spark: SparkSession) -> Iterator[int]:
    """Treat every key with more than ``SMALL_GROUP_LIMIT`` rows as a hot key."""
    spark.conf.set(GROUP_ROWS_SETTING, SMALL_GROUP_LIMIT)
    yield SMALL_GROUP_LIMIT
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse in a temporary directory."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small raw inputs with many ties, duplicates, boundary cases and malformed values."""
    return write_dirty_inputs(tmp_path_factory.mktemp("dirty"))


def _get_test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Path to realistic raw inputs with about 2,000 payments."""
    return _get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Path to realistic raw inputs with about 20,000 payments, enough to evaluate estimates and models."""
    return _get_test_data_folder("sf0.01")
