"""Shared fixtures for the Spark session and the sample tables used by the job tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from sparkfit.runtime.folders import Folder
from sparkfit.runtime.frames import create_small_dataframe
from sparkfit.runtime.session import build_session
from sparkfit.sources.tables import SCHEMAS


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="the folder under TEST_DATA_DIR to read"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The logs span a DST transition here, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task, so failed tasks are retried as they would be on a cluster.
    session = build_session("sparkfit-tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for every sample table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def query(database: duckdb.DuckDBPyConnection) -> Callable[[str], pd.DataFrame]:
    """Query the sample tables with DuckDB, independently of Spark."""
    return lambda sql: database.sql(sql).df()


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a small DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))
