"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from revtally.operators.hot_keys import HOT_KEY_ROWS_SETTING
from revtally.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session that exercises large-scale code paths on small inputs.

    Automatic broadcast joins and partition coalescing are off, and the hot key threshold is 12 rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> DataFolder:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Return a data directory of empty tables for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
