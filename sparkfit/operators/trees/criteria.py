"""Split criteria and leaf estimators, expressed as sums so that Spark can pre-aggregate them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

ABSOLUTE_TOLERANCE = 1e-12
RELATIVE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Criterion:
    """A built-in or user-defined impurity measure and leaf estimator.

    ``statistics`` are SQL expressions over the label column ``y``. ``impurity`` and ``estimate``
    take SQL expressions for a non-empty set's row count and each statistic's sum, all doubles, and
    return SQL. Adding rows to a set must never decrease its row count times its impurity, which
    holds for every concave, non-negative impurity.

    If ``centered``, ``y`` is centered on the node mean. This keeps sums of squares numerically
    stable, and losses are then compared with a tolerance relative to the node's impurity.
    """

    statistics: Sequence[str]
    impurity: Callable[..., str]
    estimate: Callable[..., str]
    centered: bool = False

    def sums(self, prefix: str) -> dict[str, str]:
        """Return the aggregate expressions by alias, starting at ``<prefix>0`` (the row count)."""
        agg_exprs = [
            "double(count(*))",
            *(f"sum(double({stat}))" for stat in self.statistics),
        ]
        return {f"{prefix}{i}": expr for i, expr in enumerate(agg_exprs)}

    def tolerance(self, impurity: str) -> str:
        """Return SQL for the tolerance within which two losses at a node are considered equal."""
        return (
            f"{RELATIVE_TOLERANCE}D * {impurity}"
            if self.centered
            else f"{ABSOLUTE_TOLERANCE}D"
        )


def _majority_class_sql(rows: str, *counts: str) -> str:
    counts_array = f"array({', '.join(counts)})"
    return f"(array_position({counts_array}, array_max({counts_array})) - 1)"


def _build_class_criterion(num_classes: int, impurity: Callable[..., str]) -> Criterion:
    return Criterion(
        [f"y = {label}" for label in range(num_classes)], impurity, _majority_class_sql
    )


def gini(num_classes: int) -> Criterion:
    """Build a Gini impurity criterion for zero-based class labels.

    Leaves predict the majority class, with ties going to the lowest label.
    """

    def impurity(rows: str, *counts: str) -> str:
        return f"(1 - ({' + '.join(f'{k} * {k}' for k in counts)}) / ({rows} * {rows}))"

    return _build_class_criterion(num_classes, impurity)


def entropy(num_classes: int) -> Criterion:
    """Build an entropy criterion (in bits) for zero-based class labels.

    Leaves predict the majority class, with ties going to the lowest label.
    """

    def impurity(rows: str, *counts: str) -> str:
        terms = (f"IF({k} > 0, {k} * log2({rows} / {k}), 0)" for k in counts)
        return f"(({' + '.join(terms)}) / {rows})"

    return _build_class_criterion(num_classes, impurity)


def variance() -> Criterion:
    """Build a population variance criterion for a numeric label. Leaves predict the mean."""

    def impurity(rows: str, total: str, sum_squares: str) -> str:
        return f"greatest(({sum_squares} - {total} / {rows} * {total}) / {rows}, 0)"

    def mean(rows: str, total: str, sum_squares: str) -> str:
        return f"({total} / {rows})"

    return Criterion(["y", "y * y"], impurity, mean, centered=True)
