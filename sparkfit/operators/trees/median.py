"""Robust regression trees with absolute-error splits and median leaf predictions.

Absolute error cannot be computed from a few additive statistics, so the features and label are both
discretized into fine quantile bins and splits are scored on a fixed-size feature-by-label
histogram. The fitted tree's medians are exact, as are its splits if there are no more rows than bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import is_finite, quoted
from sparkfit.operators.bins import with_quantile_bins
from sparkfit.operators.quantiles import RankIndex, group_quantiles
from sparkfit.operators.trees.criteria import ABSOLUTE_TOLERANCE
from sparkfit.operators.trees.growing import (
    feature_column_names,
    select_training_columns,
)
from sparkfit.operators.trees.tree import ROOT, Node, Tree, path_to
from sparkfit.runtime.frames import (
    rebalance_for_reuse,
    cached,
    collect_bounded,
    aliased_columns,
)

_SPLIT_SCHEMA = "node int, feature int, threshold double, loss double"


def with_medians(tree: Tree, df: DataFrame, label: str) -> Tree:
    """Return a copy of the tree where each node predicts the exact median of its finite labels."""
    routed_df = df.selectExpr(
        f"double({quoted(label)}) AS value", f"{tree.leaf()} AS leaf"
    )
    exploded_df = routed_df.where(is_finite("value")).selectExpr(
        "*", f"explode({path_to('leaf')}) AS grp"
    )
    medians = group_quantiles(RankIndex(exploded_df), [0.5], "linear")
    updated_nodes = {
        node_id: tree.nodes[node_id]._replace(value=median)
        for node_id, (median,) in medians.items()
    }
    return Tree(tree.features, {**tree.nodes, **updated_nodes})


@dataclass(frozen=True)
class MedianTreeGrower:
    """Fits a tree in which every node, including internal nodes, stores its median label."""

    max_depth: int = 6
    min_split_rows: int = 2
    bins: int = 1024

    def grow(self, df: DataFrame, features: Sequence[str], label: str) -> Tree:
        """Fit one tree. Features and labels must be finite."""
        feature_cols = feature_column_names(len(features))
        train_df = select_training_columns(df, features, label)
        row_count = train_df.count()
        if row_count == 0:
            raise ValueError("there are no rows to grow a tree on")
        binned_df = with_quantile_bins(train_df, [*feature_cols, "y"], self.bins)
        with cached(rebalance_for_reuse(binned_df, row_count)) as binned_df:
            nodes, active_nodes = {ROOT: Node(None)}, [ROOT]
            for _ in range(self.max_depth):
                splits = self._best_splits(
                    binned_df, Tree(feature_cols, nodes), active_nodes
                )
                active_nodes = [
                    2 * node_id + side for node_id in splits for side in (0, 1)
                ]
                nodes |= splits | dict.fromkeys(active_nodes, Node(None))
                if not splits:
                    break
            return Tree(
                features, with_medians(Tree(feature_cols, nodes), binned_df, "y").nodes
            )

    def _best_splits(
        self, binned_df: DataFrame, tree: Tree, active_nodes: list[int]
    ) -> dict[int, Node]:
        feature_structs = ", ".join(
            f"struct({i} AS feature, {column}_bin AS x_bin, {column} AS x)"
            for i, column in enumerate(tree.features)
        )
        splits_df = (
            tree.routed(binned_df, active_nodes, "node")
            .selectExpr(
                "node",
                "y",
                "y_bin",
                f"inline(IF(node IS NULL, NULL, array({feature_structs})))",
            )
            .groupBy("node", "feature", "x_bin", "y_bin")
            .agg(*aliased_columns(size="count(*)", total="sum(y)", high="max(x)"))
            .groupBy("node", "feature")
            .applyInArrow(
                lambda histogram: _find_best_split(histogram, self.min_split_rows),
                _SPLIT_SCHEMA,
            )
        )
        splits_pdf = collect_bounded(
            splits_df, len(active_nodes) * len(tree.features), "cuts"
        ).to_pandas()
        tied_pdf = splits_pdf[
            splits_pdf.loss
            <= splits_pdf.groupby("node").loss.transform("min") + ABSOLUTE_TOLERANCE
        ]
        best_pdf = tied_pdf.sort_values("feature").drop_duplicates("node")
        return {
            active_nodes[row.node]: Node(None, row.feature, row.threshold)
            for row in best_pdf.itertuples()
        }


def _find_best_split(histogram: pa.Table, min_rows: int) -> pa.Table:
    """Return the best split for one node and feature, or an empty table if none reduces error."""
    x, y = (
        np.unique(histogram[name], return_inverse=True)[1]
        for name in ("x_bin", "y_bin")
    )
    counts, sums = np.zeros((2, x.max() + 1, y.max() + 1))
    counts[x, y], sums[x, y] = (
        histogram["size"].to_numpy(),
        histogram["total"].to_numpy(),
    )
    counts = counts.cumsum(axis=0)
    sums = sums.cumsum(axis=0)
    row_count = counts[-1].sum()
    errors = _absolute_errors(counts, sums) + _absolute_errors(
        counts[-1] - counts, sums[-1] - sums
    )
    losses = errors / row_count
    best_index = np.argmax(losses <= losses.min() + ABSOLUTE_TOLERANCE)
    # The last candidate has an empty right child, so its loss equals that of the unsplit node.
    should_split = (
        row_count >= min_rows and losses.min() < losses[-1] - ABSOLUTE_TOLERANCE
    )
    split = {
        "node": histogram["node"][:1],
        "feature": histogram["feature"][:1],
        "threshold": [histogram["high"].to_numpy()[x == best_index].max()],
        "loss": [losses.min()],
    }
    return pa.table(split).slice(0, int(should_split))


def _absolute_errors(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each label histogram's total absolute deviation from its median.

    This equals the sum of the upper half of the labels minus the sum of the lower half.
    """
    cumulative_counts = counts.cumsum(axis=1)
    lower_half_counts = np.clip(
        cumulative_counts[:, -1:] / 2 - (cumulative_counts - counts), 0, counts
    )
    return (sums * (1 - 2 * lower_half_counts / np.maximum(counts, 1))).sum(axis=1)
