"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bidwright.schema import TABLE_SCHEMAS
from bidwright.session import MAX_GROUP_ROWS_SETTING, create_session
from tests.awkward_data import make_edge_case_tables
from tests.support import make_arrow_table, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """A session that forces large-table code paths: no auto-broadcast and a tiny group size limit.

    It also changes the time zone and ANSI mode, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "2")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request) -> SparkSession:
    """Run a test against both the small-table and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    tables = {
        name: make_arrow_table(schema, []) for name, schema in TABLE_SCHEMAS.items()
    }
    return write_data_dir(tmp_path_factory.mktemp("empty"), tables)
