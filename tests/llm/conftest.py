"""Small corpus fixtures for the text operator tests. All text these tests build is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import Writer


@pytest.fixture
def writer() -> Writer:
    return Writer(seed=7)


@pytest.fixture
def documents(table) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a three-partition DataFrame of texts with zero-based IDs."""
    return lambda texts: table(
        "doc_id long, text string", enumerate(texts)
    ).repartition(3)


@pytest.fixture(scope="session")
def corpus_sql(data_dir: str) -> Callable[[str], list[tuple]]:
    """Return a function that queries the sample corpus with DuckDB, independently of Spark."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return lambda sql: connection.sql(sql).fetchall()
