"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leadledger import Warehouse
from leadledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Spark session with a time zone far from UTC, to expose results that depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        # Spark evicts skipped stages first, even from a job whose metrics a test is collecting.
        "spark.ui.retainedStages": "100000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables covering about fifty tenants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small input tables consisting mostly of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def outgrown(spark) -> SparkSession:
    """Spark session with automatic broadcast joins effectively disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
