"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from provender.session import start_session
from tests.support import SCHEMAS, make_df, settings, write_tables
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs: enlarge the code cache and limit plan history.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def typical_dir() -> str:
    """Return the sample data directory: one year of a small distributor's exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    """Write small dirty tables with nulls, ties, duplicates, negative amounts and unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("untidy"), generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty table for each schema."""
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["typical_dir", "untidy_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the typical, dirty and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory for source tables from column names and rows. Other columns are null."""

    def make_table(name: str, columns: str, *rows: tuple) -> DataFrame:
        return make_df(
            spark, name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
        )

    return make_table


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing so small tables behave like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, overrides):
        yield
