"""Composable augmentation steps. A step is any function from a DataFrame to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkfit.functions.draws import normal
from sparkfit.functions.expressions import number, quoted
from sparkfit.operators.statistics import compute_column_statistics

AugmentationStep = Callable[[DataFrame], DataFrame]


def augment(df: DataFrame, steps: Iterable[AugmentationStep]) -> DataFrame:
    """Apply the steps in order."""
    return reduce(DataFrame.transform, steps, df)


def gaussian_noise(
    columns: Sequence[str], id_column: str, level: float = 0.01, seed: int = 42
) -> AugmentationStep:
    """Return a step that adds Gaussian noise to the given columns.

    The noise scale is ``level`` times the column's sample standard deviation. Missing and constant
    columns are skipped.
    """

    def add_noise(df: DataFrame) -> DataFrame:
        present_columns = [column for column in columns if column in df.columns]
        noisy_columns = {}
        for column, stats in compute_column_statistics(df, present_columns).items():
            if stats.variance:
                noise = normal(f"noise:{seed}:{column}", quoted(id_column))
                scale = number(level * stats.variance**0.5)
                noisy_columns[column] = expr(f"{quoted(column)} + {scale} * {noise}")
        return df.withColumns(noisy_columns)

    return add_noise
