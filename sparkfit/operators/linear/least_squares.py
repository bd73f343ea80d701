"""Ridge and lasso regression with cross-validation, computed from a table's moments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import number, quoted, text, weighted_sum
from sparkfit.operators.linear.moments import Moments, compute_grouped_moments, pooled
from sparkfit.operators.splits import with_folds

MAX_SWEEPS = 100_000
SWEEP_TOLERANCE = 1e-13


class LinearFit(NamedTuple):
    """Fitted weights and an unpenalised intercept."""

    weights: np.ndarray
    intercept: float

    def prediction(self, feature_columns: Sequence[str]) -> str:
        """Return a SQL expression that computes the prediction from the feature columns."""
        return f"({weighted_sum(feature_columns, self.weights)} + {number(self.intercept)})"

    def terms(self, feature_columns: Sequence[str]) -> list[tuple[str, float]]:
        """Return a (name, weight) pair for each feature, followed by the intercept."""
        return [
            *zip(feature_columns, self.weights.tolist(), strict=True),
            ("intercept", self.intercept),
        ]


Solver = Callable[[Moments, float], LinearFit]


def _with_intercept(moments: Moments, weights: np.ndarray) -> LinearFit:
    return LinearFit(weights, float(moments.mean[-1] - moments.mean[:-1] @ weights))


def ridge(moments: Moments, alpha: float) -> LinearFit:
    """Minimise the sum of squared errors plus alpha times the squared L2 norm of the weights."""
    gram = moments.scatter[:-1, :-1]
    xty = moments.scatter[:-1, -1]
    return _with_intercept(
        moments, np.linalg.solve(gram + alpha * np.eye(len(gram)), xty)
    )


def lasso(moments: Moments, alpha: float) -> LinearFit:
    """Minimise half the mean squared error plus alpha times the L1 norm of the weights.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010), which
    produces exact zeros.
    """
    covariance = moments.scatter / moments.rows
    gram = covariance[:-1, :-1]
    xty = covariance[:-1, -1]
    std = np.sqrt(np.diag(covariance))
    weights = np.zeros(len(gram))
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in np.flatnonzero(std[:-1]):
            residual_cov = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (residual_cov - min(max(residual_cov, -alpha), alpha)) / gram[
                j, j
            ]
        if np.abs(weights - previous_weights) @ std[:-1] <= SWEEP_TOLERANCE * std[-1]:
            return _with_intercept(moments, weights)
    raise ArithmeticError(
        f"lasso did not converge at alpha {alpha}; are features collinear?"
    )


@dataclass(frozen=True)
class CrossValidationResult:
    """Held-out mean squared errors, one row per alpha and one column per fold."""

    alphas: Sequence[float]
    errors: np.ndarray

    @property
    def mean_errors(self) -> np.ndarray:
        """The unweighted mean error across folds for each alpha."""
        return self.errors.mean(axis=1)

    @property
    def best(self) -> tuple[float, float]:
        """The lowest mean error and its alpha. Ties are broken by the smallest alpha."""
        error, alpha = min(zip(self.mean_errors, self.alphas))
        return float(error), float(alpha)


def compute_fold_moments(
    df: DataFrame, columns: Sequence[str], id_column: str, num_folds: int = 10
) -> list[Moments]:
    """Compute the moments of each contiguous fold in id order, scanning the columns once."""
    return list(
        compute_grouped_moments(
            with_folds(df, id_column, num_folds), columns, "fold"
        ).values()
    )


def cross_validate(
    folds: Sequence[Moments], solver: Solver, alphas: Sequence[float]
) -> CrossValidationResult:
    """Run k-fold cross-validation for each alpha, using per-fold moments."""
    errors = np.empty((len(alphas), len(folds)))
    for i, held_out in enumerate(folds):
        training = pooled([*folds[:i], *folds[i + 1 :]])
        errors[:, i] = [
            held_out.mean_squared_error(*solver(training, alpha)) for alpha in alphas
        ]
    return CrossValidationResult(alphas, errors)


def ridge_objective(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    weights: np.ndarray,
    penalty: float,
) -> DataFrame:
    """Evaluate the ridge objective for fixed weights and no intercept.

    Returns one row per feature with its weight and gradient.
    ``objective`` is the mean squared error plus ``penalty * norm(weights) ** 2``.
    ``norm_loss`` is ``norm(residuals) / row_count + penalty * norm(weights)``.
    """
    norm = float(np.linalg.norm(weights))
    gradients_sql = ", ".join(
        f"named_struct('feature', {text(name)}, 'weight', {number(weight)}, "
        f"'gradient', 2 * avg(_error * {quoted(name)}) + {number(2 * penalty * weight)})"
        for name, weight in zip(feature_columns, weights)
    )
    return (
        df.selectExpr(
            "*",
            f"{weighted_sum(feature_columns, weights)} - {quoted(label_column)} AS _error",
        )
        .selectExpr(
            f"array({gradients_sql}) AS gradients",
            f"avg(_error * _error) + {number(penalty * norm * norm)} AS objective",
            f"try_divide(sqrt(sum(_error * _error)), count(*)) + {number(penalty * norm)} "
            "AS norm_loss",
        )
        .selectExpr("inline(gradients)", "objective", "norm_loss")
    )
