"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import build_session
from tallyhouse.runtime import BROADCAST_ROWS, PARTITION_IDS, SINGLE_TASK_ROWS
from tests.awkward import make_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that rejects implicit cross joins and, like a cluster, retries failed tasks."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Create a session that forces large-scale code paths on small inputs, avoiding coalescing and broadcasts.

    Its time zone has a fractional-hour UTC offset, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "2")
    session.conf.set(SINGLE_TASK_ROWS, "2")
    session.conf.set(PARTITION_IDS, "32")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def generated() -> str:
    """Return the path to a generated dataset with two years of sales and about 800 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
