"""Level-wise decision tree training with exact splits.

One query per level searches all active nodes and collects only their best splits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkfit.functions.expressions import constant, quoted
from sparkfit.operators.bins import with_quantile_bins
from sparkfit.operators.trees.criteria import Criterion
from sparkfit.operators.trees.split_search import (
    MAX_DIRECT_SEARCH_ROWS,
    SplitSearch,
    bucket_count,
)
from sparkfit.operators.trees.tree import MAX_DEPTH, ROOT, Node, Tree
from sparkfit.runtime.frames import rebalance_for_reuse, cached, collect_bounded


def midpoint(left: float, right: float) -> float:
    """Return the midpoint, or ``left`` if rounding puts it outside ``[left, right)``."""
    middle = left / 2 + right / 2
    return middle if left <= middle < right else left


def feature_column_names(num_features: int) -> list[str]:
    """Return the internal feature column names used during training."""
    return [f"x{i}" for i in range(num_features)]


def select_training_columns(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Select the features as x0, x1, ... and the label as y, all cast to double."""
    renames = zip([*features, label], [*feature_column_names(len(features)), "y"])
    return df.selectExpr(*(f"double({quoted(old)}) AS {new}" for old, new in renames))


@dataclass(frozen=True)
class TreeGrower:
    """Fits a decision tree to rows with finite features and labels.

    A node shallower than ``max_depth`` with at least ``min_split_rows`` rows is split if its best
    split reduces impurity. The threshold is the left child's maximum value or, with ``midpoints``,
    the midpoint between that and the right child's minimum.
    """

    criterion: Criterion
    max_depth: int = 10
    min_split_rows: int = 6
    midpoints: bool = False
    direct_rows: int = MAX_DIRECT_SEARCH_ROWS

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth lies between 0 and {MAX_DEPTH}")

    def grow(self, df: DataFrame, features: Sequence[str], label: str) -> Tree:
        """Fit one tree."""
        with self.prepared(df, features, label) as train_df:
            return Tree(features, self.grow_prepared(train_df, len(features)).nodes)

    @contextmanager
    def prepared(
        self, df: DataFrame, features: Sequence[str], label: str
    ) -> Iterator[DataFrame]:
        """Yield the cached training data, with a bin column per feature for large inputs."""
        train_df = select_training_columns(df, features, label)
        feature_cols = feature_column_names(len(features))
        row_count = train_df.count()
        if row_count == 0:
            raise ValueError("there are no rows to grow a tree on")
        if row_count > self.direct_rows:
            train_df = with_quantile_bins(
                train_df, feature_cols, bucket_count(row_count)
            )
        with cached(rebalance_for_reuse(train_df, row_count)) as train_df:
            yield train_df

    def grow_prepared(self, train_df: DataFrame, num_features: int) -> Tree:
        """Fit one tree to the output of ``prepared``. The caller may have replaced ``y``."""
        estimate_sql = self.criterion.estimate(*self.criterion.sums("t").values())
        row_count, root_value = train_df.selectExpr(
            "count(*)", f"double({estimate_sql})"
        ).first()
        nodes, frontier = {ROOT: Node(root_value)}, {ROOT: row_count}
        for _ in range(self.max_depth):
            active_nodes = [
                node_id
                for node_id, count in frontier.items()
                if count >= self.min_split_rows
            ]
            if not active_nodes:
                break
            tree = Tree(feature_column_names(num_features), nodes)
            use_buckets = max(frontier.values()) > self.direct_rows
            unpivoted_df = self._cells(train_df, tree, active_nodes, use_buckets)
            active_row_count = sum(frontier[node_id] for node_id in active_nodes)
            splits_df = SplitSearch(self.criterion).best(
                unpivoted_df, active_row_count * num_features
            )
            frontier = {}
            for split in collect_bounded(
                splits_df, len(active_nodes), "splits"
            ).to_pylist():
                frontier |= self._split_node(nodes, active_nodes[split["node"]], split)
        return Tree(feature_column_names(num_features), nodes)

    def _cells(
        self,
        train_df: DataFrame,
        tree: Tree,
        active_nodes: list[int],
        use_buckets: bool,
    ) -> DataFrame:
        """Unpivot the features of rows in active nodes. ``node`` indexes into ``active_nodes``."""
        node_means = constant(
            [tree.nodes[node_id].value for node_id in active_nodes], "array<double>"
        )
        feature_structs = []
        for i, column in enumerate(tree.features):
            bucket_field = f", {column}_bin AS bucket" if use_buckets else ""
            feature_structs.append(
                f"struct(slot AS node, {i} AS feature, {column} AS value{bucket_field})"
            )
        is_large = "x0_bin" in train_df.columns
        return tree.routed(train_df, active_nodes, "slot", is_large).selectExpr(
            f"y - {node_means}[slot] AS y" if self.criterion.centered else "y",
            f"inline(IF(slot IS NULL, NULL, array({', '.join(feature_structs)})))",
        )

    def _split_node(
        self, nodes: dict[int, Node], node_id: int, split: dict
    ) -> dict[int, int]:
        """Apply a split to ``nodes`` and return row counts for children that may split further."""
        value = nodes[node_id].value
        centered = self.criterion.centered
        threshold = split["value"]
        if self.midpoints:
            threshold = midpoint(threshold, split["next_value"])
        nodes[node_id] = Node(value, split["feature"], threshold)
        child_counts = {}
        for child_id, side in enumerate(("left", "right"), start=2 * node_id):
            nodes[child_id] = Node(
                split[f"{side}_estimate"] + (value if centered else 0)
            )
            # A small variance can round to 0 when centered on the parent's mean, so keep the
            # child active and recompute the variance around its own mean.
            if centered or split[f"{side}_impurity"] > 0:
                child_counts[child_id] = split[f"{side}_rows"]
        return child_counts
