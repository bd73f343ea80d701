"""Histogram-based gradient boosting of many shallow trees, on any number of features.

Rows in the same cell of a quantile grid always have the same score, so the input is pre-aggregated
to one row per non-empty cell. The cells stay distributed. For each tree level, executors aggregate
the residuals by node, feature and bin, and only that histogram is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import array_from_columns
from sparkfit.operators.bins import with_quantile_bins
from sparkfit.operators.trees.boosting import Ensemble, predict_leaf_values
from sparkfit.operators.trees.criteria import RELATIVE_TOLERANCE
from sparkfit.operators.trees.growing import (
    midpoint,
    feature_column_names,
    select_training_columns,
)
from sparkfit.operators.trees.tree import ROOT, Node, Tree
from sparkfit.runtime.frames import (
    checkpoint_reliably,
    aliased_columns,
    task_count,
    to_matrix,
)
from sparkfit.runtime.patterns import FAN_IN, tree_reduce

LOSSES = ("squared", "logistic")
# Checkpoint interval for scores. Each pass reapplies the trees added since the last checkpoint.
TREES_PER_CHECKPOINT = 25
# Above this many tasks, merge histograms on the executors to avoid collecting them all per level.
FETCHED_HISTOGRAMS = 2

# Tree representation sent to executors: node id -> (value, feature, threshold).
_Nodes = dict[int, tuple]


@dataclass(frozen=True)
class HistogramBooster:
    """Gradient boosting with ``squared`` loss, or ``logistic`` loss for labels -1 and 1.

    Each feature is discretized into about ``bins`` equal-frequency bins, and thresholds fall
    between bins. The result matches ``Booster`` when there are no more rows than bins.
    """

    loss: str
    rounds: int
    rate: float = 0.1
    max_depth: int = 3
    min_split_rows: int = 5
    bins: int = 1024

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}; use {LOSSES}")
        if self.max_depth < 1:
            raise ValueError("a boosted tree has at least one level")

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> Ensemble:
        """Fit a boosted ensemble. Features and labels must be finite."""
        cells = self._cells(select_training_columns(df, features, label), len(features))
        trees, pending_trees = [], []
        for _ in range(self.rounds):
            if len(pending_trees) == TREES_PER_CHECKPOINT:
                cells, pending_trees = _with_scores(cells, pending_trees, self.rate), []
            pending_trees.append(self._fit_tree(cells, pending_trees))
            trees.append(
                Tree(
                    features,
                    {
                        node_id: Node(*node)
                        for node_id, node in pending_trees[-1].items()
                    },
                )
            )
        return Ensemble(trees, self.rate)

    def _cells(self, train_df: DataFrame, width: int) -> DataFrame:
        """Aggregate the training data to one row per non-empty grid cell.

        Each row holds the bins, per-feature min and max, row count, mean label and a score of 0.
        """
        feature_cols = feature_column_names(width)
        row_count = train_df.count()
        if row_count == 0:
            raise ValueError("there are no rows to boost on")
        bin_cols = [f"{x}_bin" for x in feature_cols]
        # The logistic gradient is not linear in the label, so aggregate each class separately.
        class_key = "y > 0" if self.loss == "logistic" else "TRUE"
        grouped = with_quantile_bins(train_df, feature_cols, self.bins).groupBy(
            *bin_cols, *aliased_columns(side=class_key)
        )
        cells = grouped.agg(
            *aliased_columns(
                size="double(count(*))",
                label="avg(y)",
                low=f"array({', '.join(f'min({x})' for x in feature_cols)})",
                high=f"array({', '.join(f'max({x})' for x in feature_cols)})",
            )
        ).selectExpr(
            f"{array_from_columns(bin_cols, 'int')} AS bins",
            "low",
            "high",
            "size",
            "label",
        )
        num_partitions = max(2, task_count(train_df.sparkSession, row_count))
        return checkpoint_reliably(
            cells.selectExpr("*", "0D AS score").repartition(num_partitions, "bins")
        )

    def _fit_tree(self, cells: DataFrame, pending_trees: list[_Nodes]) -> _Nodes:
        nodes, frontier = {}, [ROOT]
        for _ in range(self.max_depth):
            histograms = self._histograms(cells, pending_trees, nodes, frontier)
            parents, frontier = frontier, []
            for node_id, histogram in zip(parents, histograms):
                counts, sums, _, min_values, max_values = histogram
                nodes[node_id] = (float(sums[0].sum() / counts[0].sum()), None, None)
                if counts[0].sum() >= self.min_split_rows and (
                    split := _find_best_split(*histogram[:3])
                ):
                    left = (split[0], slice(split[1] + 1))
                    right = (split[0], slice(split[1] + 1, None))
                    threshold = float(
                        midpoint(max_values[left].max(), min_values[right].min())
                    )
                    nodes[node_id] = (nodes[node_id][0], split[0], threshold)
                    for child_id, child_bins in enumerate(
                        (left, right), start=2 * node_id
                    ):
                        nodes[child_id] = (
                            float(sums[child_bins].sum() / counts[child_bins].sum()),
                            None,
                            None,
                        )
                        frontier.append(child_id)
            if not frontier:
                break
        return nodes

    def _histograms(
        self,
        cells: DataFrame,
        pending_trees: list[_Nodes],
        nodes: _Nodes,
        frontier: list[int],
    ) -> np.ndarray:
        """Compute a histogram by feature and bin for each frontier node.

        Each bin holds the row count, residual sum, residual sum of squares and feature min and max.
        """
        is_squared = self.loss == "squared"
        rate = self.rate
        num_bins = self.bins + 1
        # Route cells in finalized leaves to an extra slot that is dropped from the result.
        routing_tree = {
            node_id: (len(frontier), *node[1:]) for node_id, node in nodes.items()
        }
        routing_tree |= {node_id: (i, None, None) for i, node_id in enumerate(frontier)}

        def build_histogram(batch: pa.RecordBatch) -> np.ndarray:
            bins = to_matrix(batch["bins"], np.int64)
            max_values = to_matrix(batch["high"])
            counts = batch["size"].to_numpy()
            label = batch["label"].to_numpy()
            score = _scores(batch, pending_trees, rate)
            num_features = bins.shape[1]
            if is_squared:
                residual = label - score
            else:
                residual = label * np.exp(-np.logaddexp(0, label * score))
            slot = np.broadcast_to(
                predict_leaf_values(routing_tree, max_values.T), len(counts)
            )
            flat_indices = (
                (slot[:, None] * num_features + np.arange(num_features)) * num_bins
                + bins
            ).ravel()
            stats = np.empty((5, (len(frontier) + 1) * num_features * num_bins))
            for power in range(3):
                weights = np.repeat(counts * residual**power, num_features)
                stats[power] = np.bincount(flat_indices, weights, stats.shape[1])
            stats[3], stats[4] = np.inf, -np.inf
            np.minimum.at(stats[3], flat_indices, to_matrix(batch["low"]).ravel())
            np.maximum.at(stats[4], flat_indices, max_values.ravel())
            return stats.reshape(5, -1, num_features, num_bins)[:, :-1]

        return tree_reduce(
            cells, build_histogram, _merge_histograms, FAN_IN, FETCHED_HISTOGRAMS
        ).swapaxes(0, 1)


def _merge_histograms(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    min_max = np.minimum(ours[3], theirs[3]), np.maximum(ours[4], theirs[4])
    return np.stack([*(ours[:3] + theirs[:3]), *min_max])


def _scores(cells: pa.RecordBatch, trees: list[_Nodes], rate: float) -> np.ndarray:
    feature_values = to_matrix(cells["high"]).T.copy()
    return cells["score"].to_numpy() + rate * sum(
        predict_leaf_values(tree, feature_values) for tree in trees
    )


def _with_scores(cells: DataFrame, trees: list[_Nodes], rate: float) -> DataFrame:
    def update_scores(batches):
        for batch in batches:
            scores = pa.array(_scores(batch, trees, rate))
            yield batch.drop_columns("score").append_column("score", scores)

    return checkpoint_reliably(cells.mapInArrow(update_scores, cells.schema))


def _find_best_split(
    counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> tuple[int, int] | None:
    """Return the (feature, last left bin) that most reduces squared error, or None if no gain.

    Ties go to the lowest feature index, then the lowest bin.
    """
    row_count = counts[0].sum()
    mean = sums[0].sum() / counts[0].sum()
    left_counts = counts.cumsum(axis=1)
    centered_left_sums = (sums - counts * mean).cumsum(axis=1)
    count_products = left_counts * (row_count - left_counts)
    gains = np.divide(
        row_count * centered_left_sums**2,
        count_products,
        out=np.zeros_like(count_products),
        where=count_products > 0,
    )
    # With constant residuals the squared error is only rounding noise, which must not count as gain.
    squared_error = max(
        sum_squares[0].sum() - row_count * mean**2,
        RELATIVE_TOLERANCE * sum_squares[0].sum(),
    )
    tolerance = RELATIVE_TOLERANCE * squared_error
    if gains.max() <= tolerance:
        return None
    return divmod(int(np.argmax(gains >= gains.max() - tolerance)), counts.shape[1])
