"""Single-pass sufficient statistics for least-squares models.

Ridge, lasso, their cross-validation and full-batch gradient descent depend on the data only
through its means and co-moments, so one table scan is enough to fit any number of models.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import quoted
from sparkfit.runtime.patterns import tree_reduce


class Moments(NamedTuple):
    """Row count, means, centred scatter matrix, minima and maxima. The last column is the label."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def scaled_like(self, training: Moments) -> Moments:
        """Return the moments min-max scaled by the training ranges. Constant columns become 0."""
        data_range = training.high - training.low
        scale = np.divide(
            1, data_range, out=np.zeros_like(data_range), where=data_range > 0
        )
        mean, low, high = (
            (x - training.low) * scale for x in (self.mean, self.low, self.high)
        )
        return Moments(
            self.rows, mean, self.scatter * np.outer(scale, scale), low, high
        )

    def mean_squared_error(self, weights: np.ndarray, intercept: float = 0.0) -> float:
        """Return the mean squared error of a linear model over the summarised rows."""
        coeffs = np.append(weights, -1.0)
        bias = self.mean @ coeffs + intercept
        return float(
            np.maximum(coeffs @ self.scatter @ coeffs / self.rows, 0) + bias * bias
        )

    def error_gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean squared error for a model with no intercept."""
        coeffs = np.append(weights, -1.0)
        return (
            2
            * (self.scatter @ coeffs / self.rows + self.mean * (self.mean @ coeffs))[
                :-1
            ]
        )


def _summarise(matrix: np.ndarray) -> tuple:
    low, high = matrix.min(axis=0), matrix.max(axis=0)
    mean = np.clip(matrix.mean(axis=0), low, high)
    centred = matrix - mean
    return len(matrix), mean, centred.T @ centred, low, high


def _merge_summaries(first: tuple, second: tuple) -> tuple:
    """Merge two summaries, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    a, b = Moments(*first), Moments(*second)
    row_count = a.rows + b.rows
    delta = b.mean - a.mean
    scatter = (
        a.scatter + b.scatter + np.outer(delta, delta) * (a.rows * b.rows / row_count)
    )
    mean = a.mean + delta * (b.rows / row_count)
    return (
        row_count,
        mean,
        scatter,
        np.minimum(a.low, b.low),
        np.maximum(a.high, b.high),
    )


def pooled(moments: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint sets of rows."""
    return Moments(*reduce(_merge_summaries, moments))


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[int, Moments]:
    """Compute the moments of finite columns for each group.

    ``group_expr`` is a SQL expression that evaluates to a small integer, such as a fold index.
    """

    def summarise_batch(batch: pa.RecordBatch) -> dict[int, tuple]:
        group_keys, *values = (column.to_numpy() for column in batch.columns)
        matrix = np.column_stack(values)
        return {
            int(key): _summarise(matrix[group_keys == key])
            for key in np.unique(group_keys)
        }

    def merge(first: dict[int, tuple], second: dict[int, tuple]) -> dict[int, tuple]:
        merged = {
            key: _merge_summaries(first[key], second[key])
            for key in first.keys() & second.keys()
        }
        return first | second | merged

    value_exprs = (
        f"double({quoted(column)}) AS x{i}" for i, column in enumerate(columns)
    )
    summaries = tree_reduce(
        df.selectExpr(f"int({group_expr}) AS part", *value_exprs),
        summarise_batch,
        merge,
    )
    return {
        key: Moments(*summary) for key, summary in sorted((summaries or {}).items())
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of finite columns over all rows. Raises ValueError on empty input."""
    moments_by_group = compute_grouped_moments(df, columns, "0")
    if not moments_by_group:
        raise ValueError("there are no usable rows")
    return moments_by_group[0]
