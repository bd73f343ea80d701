"""Gradient-boosted trees (Friedman, 2001) with exact split search, for any differentiable loss."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from sparkfit.functions.expressions import constant, number, quoted, array_from_columns
from sparkfit.operators.trees.criteria import variance
from sparkfit.operators.trees.growing import TreeGrower
from sparkfit.operators.trees.split_search import MAX_DIRECT_SEARCH_ROWS
from sparkfit.operators.trees.tree import ROOT, Tree
from sparkfit.runtime.frames import checkpoint_reliably, to_list_array, to_matrix
from sparkfit.runtime.patterns import replace_column

# Maps (label, score) to the derivative of the loss with respect to the score.
Gradient = Callable[[Column, Column], Column]

TREES_PER_CHECKPOINT = 5


def squared_gradient(label: Column, score: Column) -> Column:
    """Return the gradient of half the squared error."""
    return score - label


def logistic_gradient(label: Column, score: Column) -> Column:
    """Return the gradient of ln(1 + exp(-label * score)) for labels -1 and 1."""
    return -label / (1 + exp(label * score))


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose score is the sum of the leaf values, scaled by ``rate``."""

    trees: Sequence[Tree]
    rate: float

    def describe(self) -> dict:
        """Return the ensemble as a JSON-serializable dict."""
        return {"rate": self.rate, "trees": [tree.describe() for tree in self.trees]}

    @classmethod
    def from_description(cls, description: Mapping) -> Ensemble:
        """Rebuild an ensemble from the output of ``describe``."""
        return cls(
            list(map(Tree.from_description, description["trees"])), description["rate"]
        )

    def staged_scores(self, df: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Return one row per input row and ensemble size, with ``rounds`` and cumulative ``score``.

        Scoring uses Arrow batches because a hundred trees would exceed the codegen method size limit.
        """
        if not 1 <= min(sizes) <= max(sizes) <= len(self.trees):
            raise ValueError(f"the ensemble has sizes from 1 to {len(self.trees)}")

        def score_batch(vectors: pa.Array) -> list[pa.Array]:
            columns = to_matrix(vectors).T.copy()
            score, scores_by_size = np.zeros(len(vectors)), {}
            for size, tree in enumerate(self.trees[: max(sizes)], start=1):
                scores_by_size[size] = score = score + self.rate * predict_leaf_values(
                    tree.nodes, columns
                )
            return [
                to_list_array(np.column_stack([scores_by_size[size] for size in sizes]))
            ]

        features_df = df.selectExpr(
            "*", f"{array_from_columns(self.trees[0].features)} AS _x"
        )
        return (
            replace_column(features_df, "_x", "_scores array<double>", score_batch)
            .selectExpr("*", "posexplode(_scores) AS (_stage, score)")
            .selectExpr(
                f"{constant(list(sizes), 'array<int>')}[_stage] AS rounds",
                *map(quoted, df.columns),
                "score",
            )
        )


def predict_leaf_values(
    nodes: Mapping[int, tuple], columns: np.ndarray, node_id: int = ROOT
):
    """Return the value of the leaf each row reaches, given one array per feature."""
    value, feature, threshold = nodes[node_id]
    if feature is None:
        return value
    left, right = (
        predict_leaf_values(nodes, columns, 2 * node_id + side) for side in (0, 1)
    )
    return np.where(columns[feature] <= threshold, left, right)


@dataclass(frozen=True)
class Booster:
    """Fits successive trees to the negative gradient with exact split search, starting at score 0.

    Each level of each tree shuffles the table. For many trees, ``HistogramBooster`` is far cheaper.
    """

    gradient: Gradient
    rounds: int
    rate: float = 0.1
    max_depth: int = 3
    min_split_rows: int = 5
    direct_rows: int = MAX_DIRECT_SEARCH_ROWS

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> Ensemble:
        """Fit the ensemble on rows whose features and label are finite."""
        grower = TreeGrower(
            variance(),
            self.max_depth,
            self.min_split_rows,
            midpoints=True,
            direct_rows=self.direct_rows,
        )
        residual = -self.gradient(col("y"), col("score"))
        trees = []
        with grower.prepared(df, features, label) as train_df:
            scored_df = train_df.selectExpr("*", "0D AS score")
            for iteration in range(self.rounds):
                if iteration and iteration % TREES_PER_CHECKPOINT == 0:
                    scored_df = checkpoint_reliably(scored_df)
                tree = grower.grow_prepared(
                    scored_df.withColumn("y", residual), len(features)
                )
                updated_score = expr(
                    f"score + {number(self.rate)} * {tree.prediction()}"
                )
                scored_df = scored_df.withColumn("score", updated_score)
                trees.append(Tree(features, tree.nodes))
        return Ensemble(trees, self.rate)
