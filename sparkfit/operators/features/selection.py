"""Feature selection. Only candidate columns are dropped, so ids and labels are preserved."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkfit.operators.features.stage import (
    FeatureEstimator,
    FeatureTransformer,
    resolve_columns,
)
from sparkfit.operators.statistics import (
    compute_column_correlations,
    compute_column_statistics,
)

# Round correlations to this many decimals so that summation order does not affect ties.
CORRELATION_DECIMALS = 12


@dataclass
class FeatureSelectorModel(FeatureTransformer):
    """Drop the candidate columns that were not selected.

    ``scores`` maps each candidate to the number of rows used to score it and its score.
    """

    selected: list[str]
    scores: dict[str, list]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(
            *(column for column in self.scores if column not in self.selected)
        )


@dataclass
class VarianceSelector(FeatureEstimator):
    """Select the numeric columns whose sample variance is above a threshold."""

    columns: Sequence[str] | None = None
    threshold: float = 0.01
    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> FeatureSelectorModel:
        column_stats = compute_column_statistics(
            df, resolve_columns(df, self.columns, self.exclude)
        )
        selected = [
            column
            for column, stats in column_stats.items()
            if stats.variance is not None and stats.variance > self.threshold
        ]
        return FeatureSelectorModel(
            selected, {c: [s.finite_rows, s.variance] for c, s in column_stats.items()}
        )


@dataclass
class CorrelationSelector(FeatureEstimator):
    """Select the top ``keep`` columns by absolute correlation with the label, or all if None.

    The fitted scores are in rank order: undefined correlations last, ties in column order.
    """

    label: str
    columns: Sequence[str] | None = None
    keep: int | None = None
    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> FeatureSelectorModel:
        candidates = resolve_columns(df, self.columns, [self.label, *self.exclude])
        correlations = compute_column_correlations(df, candidates, self.label)

        def sort_key(column: str) -> float:
            correlation = correlations[column].correlation
            return (
                1
                if correlation is None
                else -round(abs(correlation), CORRELATION_DECIMALS)
            )

        ranking = sorted(candidates, key=sort_key)
        return FeatureSelectorModel(
            ranking[: self.keep],
            {column: list(correlations[column]) for column in ranking},
        )
