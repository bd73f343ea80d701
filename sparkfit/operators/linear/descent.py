"""Gradient descent with per-step history, using zero-initialised weights and no intercept.

To fit an intercept, add a column of ones to the features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import quoted, array_from_columns
from sparkfit.operators.batches import sample_batches
from sparkfit.operators.linear.moments import Moments
from sparkfit.runtime.frames import to_list_array, to_matrix

DIVERGENCE_LIMIT = 1e12

# Each schedule decays the learning rate as base_rate / step ** power.
SCHEDULE_POWERS = {"constant": 0.0, "sqrt": 0.5, "inverse": 1.0}
LOSSES = ("squared", "logistic")

HISTORY_SCHEMA = (
    "series int, step int, rate double, ids array<bigint>, weights array<double>, "
    "batch_loss double, held_out_mse double"
)


class FullBatchStep(NamedTuple):
    """The state after a full-batch step. Weights and losses are None after divergence."""

    step: int
    weights: list[float] | None = None
    objective: float | None = None
    norm_loss: float | None = None
    diverged: bool = True


def full_batch_descent(
    moments: Moments, learning_rate: float, penalty: float, steps: int
) -> Iterator[FullBatchStep]:
    """Yield each step of full-batch gradient descent on the ridge objective.

    Exact gradients are computed from the moments, without rescanning the data.
    """
    weights = np.zeros(len(moments.mean) - 1)
    for step in range(1, steps + 1):
        weights = weights - learning_rate * (
            moments.error_gradient(weights) + 2 * penalty * weights
        )
        mse = moments.mean_squared_error(weights)
        norm = math.hypot(*weights)
        objective = mse + penalty * norm * norm
        if not objective <= DIVERGENCE_LIMIT:
            yield from map(FullBatchStep, range(step, steps + 1))
            return
        norm_loss = math.sqrt(mse / moments.rows) + penalty * norm
        yield FullBatchStep(
            step, weights.tolist(), objective, norm_loss, diverged=False
        )


@dataclass(frozen=True)
class DescentConfig:
    """Hyperparameters for one mini-batch gradient descent run.

    The ``squared`` loss averages the gradient over the batch, while the ``logistic`` loss (labels
    0 and 1) sums it. ``penalty`` is the L2 coefficient applied to the sum of squared weights.
    """

    batch_size: int
    rate: float
    schedule: str = "constant"
    penalty: float = 0.0
    loss: str = "squared"

    def __post_init__(self) -> None:
        if self.schedule not in SCHEDULE_POWERS:
            raise ValueError(
                f"unknown schedule {self.schedule!r}; use {list(SCHEDULE_POWERS)}"
            )
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}; use {LOSSES}")

    def run(
        self, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Train on batches stacked on axis 0 and return per-step rates, weights and losses."""
        rates = self.rate / np.arange(1, len(x) + 1) ** SCHEDULE_POWERS[self.schedule]
        history = np.empty((len(x), x.shape[-1]))
        weights = np.zeros(x.shape[-1])
        for step, (rate, batch, labels) in enumerate(zip(rates, x, y)):
            gradient = (
                self._slopes(batch @ weights, labels) @ batch
                + 2 * self.penalty * weights
            )
            history[step] = weights = weights - rate * gradient
        losses = self._losses(np.einsum("sbf,sf->sb", x, history), y)
        return rates, history, losses.mean(axis=1)

    def _slopes(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if self.loss == "squared":
            return 2 * (scores - labels) / self.batch_size
        return np.exp(-np.logaddexp(0, -scores)) - labels

    def _losses(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if self.loss == "squared":
            return (scores - labels) ** 2
        return np.logaddexp(0, scores) - labels * scores


def run_minibatch_descents(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    id_column: str,
    configs: Sequence[DescentConfig],
    steps: int,
    held_out: Moments | None = None,
    seed: int = 42,
    row_count: int | None = None,
) -> DataFrame:
    """Run gradient descent for each config in parallel, on independently sampled mini-batches.

    Returns one row per config and step. ``series`` is the config's index and ``ids`` holds the
    batch's row ids. ``batch_loss`` and ``held_out_mse`` are evaluated after the weight update.

    Batches for all steps are fetched together to avoid one job per step. Each run's task therefore
    holds ``steps * batch_size`` rows, regardless of table size.
    """

    def train_series(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by([("step", "ascending"), ("id", "ascending")])
        series = samples["series"][0].as_py()
        shape = steps, configs[series].batch_size
        x = to_matrix(samples["x"]).reshape(*shape, -1)
        y = samples["y"].to_numpy().reshape(shape)
        with np.errstate(over="ignore", invalid="ignore"):
            rates, history, losses = configs[series].run(x, y)
            errors = [
                held_out and held_out.mean_squared_error(weights) for weights in history
            ]
        return pa.table(
            {
                "series": np.full(steps, series, np.int32),
                "step": np.arange(1, steps + 1, dtype=np.int32),
                "rate": rates,
                "ids": to_list_array(samples["id"].to_numpy().reshape(shape)),
                "weights": to_list_array(history),
                "batch_loss": losses,
                "held_out_mse": pa.array(errors, pa.float64()),
            }
        )

    examples_df = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"{array_from_columns(feature_columns)} AS x",
        f"double({quoted(label_column)}) AS y",
    )
    batch_sizes = [config.batch_size for config in configs]
    batches_df = sample_batches(examples_df, "id", batch_sizes, steps, seed, row_count)
    return batches_df.groupBy("series").applyInArrow(train_series, HISTORY_SCHEMA)
