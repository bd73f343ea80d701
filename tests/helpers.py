"""Helpers that compare results with a floating-point tolerance and distinguish null from NaN."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(entry) for entry in value]
    if value is None or value != value:
        return (int(value is not None),)
    return 2, round(value, 7) if isinstance(value, float) else value


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"
