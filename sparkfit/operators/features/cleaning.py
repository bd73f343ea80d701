"""Imputation, clipping and scaling based on training data statistics.

Statistics use finite values only. Null means missing; NaN passes through every fitted stage. Fitted
columns that are absent at transform time are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from sparkfit.functions.expressions import (
    clamp,
    is_finite,
    number,
    quoted,
    array_from_columns,
)
from sparkfit.operators.features.stage import (
    FeatureEstimator,
    FeatureTransformer,
    resolve_columns,
    project,
)
from sparkfit.operators.quantiles import (
    POSITION_RULES,
    RankIndex,
    column_medians,
    column_quantiles,
)
from sparkfit.operators.statistics import (
    compute_column_modes,
    compute_column_statistics,
)

IMPUTER_STRATEGIES = ("median", "mean", "mode", "constant")
CLIPPER_METHODS = ("iqr", "percentile")


@dataclass
class NonFiniteToNull(FeatureTransformer):
    """Replace NaN and infinite values with null, for models that do not support them."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        finite_exprs = {
            c: f"IF({is_finite(quoted(c))}, {quoted(c)}, NULL)" for c in self.columns
        }
        return project(df, finite_exprs)


@dataclass
class Imputer(FeatureEstimator):
    """Learn fill values for nulls in numeric columns: exact median, mean, mode or a constant."""

    columns: Sequence[str] | None = None
    strategy: str = "median"
    fill_value: float = 0.0
    add_indicator: bool = False
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.strategy not in IMPUTER_STRATEGIES:
            raise ValueError(
                f"unknown strategy {self.strategy!r}; use {IMPUTER_STRATEGIES}"
            )

    def _fit(self, df: DataFrame) -> ImputerModel:
        columns = resolve_columns(df, self.columns, self.exclude)
        if self.strategy == "median":
            fill_values = column_medians(df, columns)
        elif self.strategy == "mean":
            fill_values = {
                name: stats.mean
                for name, stats in compute_column_statistics(df, columns).items()
            }
        elif self.strategy == "mode":
            fill_values = compute_column_modes(df, columns)
        else:
            fill_values = dict.fromkeys(columns, self.fill_value)
        return ImputerModel(
            {column: fill_values.get(column) for column in columns}, self.add_indicator
        )


@dataclass
class ImputerModel(FeatureTransformer):
    """Cast columns to double and impute nulls, optionally adding ``<column>_was_missing``.

    A column with no finite training values has a fill value of None and keeps its nulls.
    """

    fills: dict[str, float | None]
    add_indicator: bool = False

    def filled(self, column: str) -> str:
        """Return the SQL expression that imputes nulls in ``column``."""
        return f"coalesce(double({quoted(column)}), {number(self.fills[column])})"

    def _transform(self, df: DataFrame) -> DataFrame:
        present_columns = [column for column in self.fills if column in df.columns]
        indicator_exprs = {
            f"{column}_was_missing": f"{quoted(column)} IS NULL"
            for column in present_columns
        }
        imputed_exprs = {column: self.filled(column) for column in present_columns}
        return project(
            df, imputed_exprs, indicator_exprs if self.add_indicator else None
        )


def _iqr_bounds(
    first_quartile: float, third_quartile: float, multiplier: float
) -> list[float]:
    margin = multiplier * (third_quartile - first_quartile)
    return [first_quartile - margin, third_quartile + margin]


@dataclass
class Clipper(FeatureEstimator):
    """Learn outlier bounds from exact quantiles; by default for all floating-point columns.

    ``iqr`` sets the bounds ``iqr_multiplier`` interquartile ranges below Q1 and above Q3.
    ``percentile`` uses the values at ``lower_quantile`` and ``upper_quantile`` directly.
    """

    columns: Sequence[str] | None = None
    method: str = "iqr"
    iqr_multiplier: float = 1.5
    lower_quantile: float = 0.01
    upper_quantile: float = 0.99
    interpolation: str = "nearest"
    count_column: str | None = None
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.method not in CLIPPER_METHODS:
            raise ValueError(f"unknown method {self.method!r}; use {CLIPPER_METHODS}")

    def _fit(self, df: DataFrame) -> ClipperModel:
        columns = resolve_columns(
            df, self.columns, self.exclude, (DoubleType, FloatType)
        )
        if self.method == "percentile":
            probabilities = [self.lower_quantile, self.upper_quantile]
            bounds = column_quantiles(df, columns, probabilities, self.interpolation)
        else:
            quartiles = column_quantiles(df, columns, [0.25, 0.75], self.interpolation)
            bounds = {
                name: _iqr_bounds(*q1_q3, self.iqr_multiplier)
                for name, q1_q3 in quartiles.items()
            }
        return ClipperModel(bounds, self.count_column)


@dataclass
class ClipperModel(FeatureTransformer):
    """Clip columns to their bounds, optionally counting the clipped values in each row."""

    bounds: dict[str, list[float]]
    count_column: str | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        present_bounds = {
            name: bounds for name, bounds in self.bounds.items() if name in df.columns
        }
        clipped_exprs = {
            name: clamp(quoted(name), *bounds)
            for name, bounds in present_bounds.items()
        }
        if self.count_column is None:
            return project(df, clipped_exprs)
        clipped_flags = [
            f"int(NOT {quoted(name)} <=> ({sql}))"
            for name, sql in clipped_exprs.items()
        ]
        return project(
            df, clipped_exprs, {self.count_column: " + ".join(clipped_flags) or "0"}
        )


@dataclass
class RobustCleaner(FeatureEstimator):
    """A median ``Imputer`` followed by an ``iqr`` ``Clipper``, fitted in half as many passes.

    Imputation only inserts copies of the median into a column's sorted values. The imputed column's
    quartiles can therefore be derived from order statistics of the original column, which are
    computed together with the median.
    """

    columns: Sequence[str]
    iqr_multiplier: float = 1.5

    def _fit(self, df: DataFrame) -> PipelineModel:
        # Count each column's nulls as a separate group, keyed by the bitwise NOT of its index.
        rank_index = RankIndex(
            df.selectExpr(
                f"posexplode({array_from_columns(self.columns)}) AS (place, cell)"
            )
            .filter(f"cell IS NULL OR {is_finite('cell')}")
            .selectExpr(
                "IF(cell IS NULL, ~place, place) AS grp", "coalesce(cell, 0) AS value"
            )
        )
        sizes = {
            col_idx: size
            for col_idx, size in sorted(rank_index.sizes.items())
            if col_idx >= 0
        }
        ranks = {}
        for col_idx, size in sizes.items():
            null_count = rank_index.sizes.get(~col_idx, 0)
            q1_rank, q3_rank = (
                POSITION_RULES["nearest"](size + null_count, q) for q in (0.25, 0.75)
            )
            ranks[col_idx] = [
                (size - 1) // 2,
                size // 2,
                q1_rank - null_count,
                q1_rank,
                q3_rank - null_count,
                q3_rank,
            ]
        rank_values = rank_index.values_at(
            {i: [r for r in ranks[i] if 0 <= r < sizes[i]] for i in ranks}
        )

        fill_values = dict.fromkeys(self.columns)
        bounds = {}
        for col_idx, col_ranks in ranks.items():
            low, high, *limits = (
                rank_values.get((col_idx, r), math.copysign(math.inf, r))
                for r in col_ranks
            )
            fill_values[self.columns[col_idx]] = median = (
                low if low == high else low / 2 + high / 2
            )
            quartiles = np.clip(median, limits[::2], limits[1::2]).tolist()
            bounds[self.columns[col_idx]] = _iqr_bounds(*quartiles, self.iqr_multiplier)
        return PipelineModel([ImputerModel(fill_values), ClipperModel(bounds)])


@dataclass
class MinMaxScaler(FeatureEstimator):
    """Learn the minimum and maximum finite values of each numeric column."""

    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> MinMaxModel:
        column_stats = compute_column_statistics(
            df, resolve_columns(df, self.columns, self.exclude)
        )
        return MinMaxModel(
            {column: [stats.low, stats.high] for column, stats in column_stats.items()}
        )


@dataclass
class MinMaxModel(FeatureTransformer):
    """Scale each column's training range to [0, 1], without clipping out-of-range values.

    Finite values become 0 if the training column was constant, and null if it had no values.
    """

    ranges: dict[str, list[float | None]]

    def _scaled(self, column: str) -> str:
        value, (low, high) = f"double({quoted(column)})", self.ranges[column]
        if low == high:
            return (
                f"IF({is_finite(value)}, {number(None if low is None else 0)}, {value})"
            )
        return f"({value} - {number(low)}) / {number(high - low)}"

    def _transform(self, df: DataFrame) -> DataFrame:
        return project(df, {column: self._scaled(column) for column in self.ranges})
