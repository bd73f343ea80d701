"""Regression trees whose split loss and leaf estimator are chosen independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkfit.operators.trees.criteria import Criterion, variance
from sparkfit.operators.trees.growing import TreeGrower
from sparkfit.operators.trees.median import MedianTreeGrower, with_medians
from sparkfit.operators.trees.reports import describe_nodes
from sparkfit.operators.trees.tree import Tree
from sparkfit.runtime.frames import collect_bounded

LOSSES = ("mse", "mae")
ESTIMATORS = ("mean", "median")
NODE_SCHEMA = (
    "node bigint, feature string, threshold double, row_count bigint, prediction double"
)

_MEAN_CRITERION = Criterion(
    ["y"], lambda count, total: "0", lambda count, total: f"{total} / {count}"
)


class RegressionSplits:
    """A tree structure fitted with one loss and reusable with any leaf estimator.

    ``mse`` minimizes variance using exact split search. ``mae`` minimizes mean absolute deviation
    from the median using quantile bins. A node is split if it has at least ``min_split_rows`` rows
    and the split reduces the loss.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        loss: str = "mse",
        max_depth: int = 10,
        min_split_rows: int = 6,
    ):
        validate_losses_and_estimators([loss], [])
        params = {"max_depth": max_depth, "min_split_rows": min_split_rows}
        grower = (
            TreeGrower(variance(), **params)
            if loss == "mse"
            else MedianTreeGrower(**params)
        )
        self._rows = df
        self._label = label
        self._has_medians = loss == "mae"
        self._tree = grower.grow(df, features, label)
        nodes_df = describe_nodes(self._tree, df, label, _MEAN_CRITERION)
        self._nodes = collect_bounded(
            nodes_df, len(self._tree.nodes), "nodes"
        ).to_pylist()

    def tree(self, estimator: str) -> Tree:
        """Return a tree where each node predicts the exact ``mean`` or ``median`` of its labels."""
        validate_losses_and_estimators([], [estimator])
        fitted_tree = self._tree
        if estimator == "median":
            return (
                fitted_tree
                if self._has_medians
                else with_medians(fitted_tree, self._rows, self._label)
            )
        means = {record["node"]: record["prediction"] for record in self._nodes}
        return Tree(
            fitted_tree.features,
            {
                node_id: fitted_tree.nodes[node_id]._replace(value=means[node_id])
                for node_id in means
            },
        )

    def node_records(self, tree: Tree) -> list[tuple]:
        """Return records matching ``NODE_SCHEMA`` for a tree built from these splits."""
        return [
            (
                n["node"],
                n["feature"],
                n["threshold"],
                n["row_count"],
                tree.nodes[n["node"]].value,
            )
            for n in self._nodes
        ]


def validate_losses_and_estimators(
    losses: Sequence[str], estimators: Sequence[str]
) -> None:
    """Raise ``ValueError`` if any loss or estimator is unsupported."""
    for option, requested, supported in (
        ("loss", losses, LOSSES),
        ("estimator", estimators, ESTIMATORS),
    ):
        if unknown := [name for name in requested if name not in supported]:
            raise ValueError(f"unknown {option} {unknown[0]!r}; use {supported}")
