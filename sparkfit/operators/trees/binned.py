"""Histogram-based training of multiple trees at once, with one pass over the data per level.

Rows are cached as blocks of bin indices. Each task builds histograms of the frontier nodes from its
blocks, a shuffle merges them per tree, and only the selected splits are collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from sparkfit.functions.draws import random_key
from sparkfit.functions.expressions import quoted, array_from_columns
from sparkfit.operators.bins import compute_quantile_edges
from sparkfit.operators.quantiles import unpivot_finite_values
from sparkfit.runtime.frames import cached, collect_bounded, to_matrix

# No bin index exceeds this threshold, so a leaf routes every row to its left child: itself.
LEAF_CUT = np.iinfo(np.uint16).max
# Target number of cells (nodes x bins) per histogram, and across all histograms one task merges.
CELLS_PER_HISTOGRAM = 1 << 20
CELLS_PER_TASK = 1 << 23


class Block(NamedTuple):
    """A batch of rows: bin indices per feature, labels, random keys, and scores per model.

    Blocks, splits and trees pass through Spark as plain tuples, which deserialize without a class.
    """

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray | None
    scores: np.ndarray | None = None


class TreePlan(NamedTuple):
    """Specification of a least-squares tree. For 0/1 targets, its splits match Gini impurity.

    ``examples`` returns the bins, weights and targets of a block's rows. Each node considers
    ``max_features`` features sampled using ``seed``, or all features if it is None.
    """

    examples: Callable[[Block], tuple[np.ndarray, np.ndarray | int, np.ndarray]]
    max_depth: int
    max_features: int | None = None
    seed: int = 0


class _Splits(NamedTuple):
    """Mean targets for a range of nodes, and the best split of each node that has one."""

    means: np.ndarray
    nodes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    child_means: np.ndarray


class BinnedTree(NamedTuple):
    """A tree stored in level order. Rows whose bin exceeds the threshold go to node ``left + 1``.

    The frontier (the deepest nodes, which may still be split) starts at index ``first_open``.
    """

    values: np.ndarray = np.zeros(1)
    features: np.ndarray = np.zeros(1, np.intp)
    cuts: np.ndarray = np.full(1, LEAF_CUT, np.uint16)
    left: np.ndarray = np.zeros(1, np.intp)
    depth: int = 0
    first_open: int = 0

    def reached(self, bins: np.ndarray, max_depth: float = math.inf) -> np.ndarray:
        """Return the index of the node each row reaches within ``max_depth`` levels."""
        n_rows = bins.shape[1]
        nodes = np.zeros(n_rows, np.intp)
        row_indices = np.arange(n_rows)
        offsets = self.features * n_rows
        for _ in range(min(self.depth, max_depth)):
            go_right = bins.take(offsets.take(nodes) + row_indices) > self.cuts.take(
                nodes
            )
            nodes = self.left.take(nodes) + go_right
        return nodes

    def predict(self, bins: np.ndarray, max_depth: float = math.inf) -> np.ndarray:
        """Return the mean target of the node each row reaches."""
        return self.values.take(self.reached(bins, max_depth))

    def deepened(self, splits: _Splits) -> BinnedTree:
        """Return a new tree with ``splits`` applied to the frontier nodes."""
        size = len(self.values)
        n_added = 2 * len(splits.nodes)
        values = [
            self.values[: self.first_open],
            splits.means,
            splits.child_means.ravel(),
        ]
        features = np.append(self.features, np.zeros(n_added, np.intp))
        thresholds = np.append(self.cuts, np.full(n_added, LEAF_CUT, np.uint16))
        left = np.append(self.left, np.arange(size, size + n_added))
        features[splits.nodes], thresholds[splits.nodes] = splits.features, splits.cuts
        left[splits.nodes] = np.arange(size, size + n_added, 2)
        depth = self.depth + (n_added > 0)
        return BinnedTree(
            np.concatenate(values), features, thresholds, left, depth, size
        )


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute edges per feature: midpoints for up to ``max_bins`` distinct values, else quantiles."""
    if not 2 <= max_bins <= LEAF_CUT:
        raise ValueError(f"a feature has from 2 to {LEAF_CUT} bins")
    with cached(unpivot_finite_values(df, features).distinct()) as distinct_df:
        counts = collect_bounded(
            distinct_df.groupBy("grp").count(), len(features), "features"
        )
        high_cardinality = [
            row["grp"] for row in counts.to_pylist() if row["count"] > max_bins
        ]
        discrete_df = distinct_df.where(~distinct_df.grp.isin(high_cardinality))
        discrete_df = collect_bounded(
            discrete_df, len(features) * max_bins, "values"
        ).to_pandas()
    sorted_values = (
        np.sort(discrete_df.value[discrete_df.grp == i]) for i in range(len(features))
    )
    edges = [values[:-1] / 2 + values[1:] / 2 for values in sorted_values]
    if high_cardinality:
        quantiles = compute_quantile_edges(
            df, [features[i] for i in high_cardinality], max_bins - 1
        )
        for i, feature_edges in zip(high_cardinality, quantiles):
            edges[i] = np.array(feature_edges)
    return edges


def to_bins(vectors: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index (the number of edges below it), shaped (features, rows)."""
    bins = [
        np.searchsorted(bounds, values)
        for bounds, values in zip(edges, to_matrix(vectors).T)
    ]
    return np.array(bins, np.min_scalar_type(max(map(len, edges))))


def to_blocks(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    edges: Sequence[np.ndarray],
    n_partitions: int,
) -> RDD[tuple]:
    """Repartition evenly by the unique ``key`` and pack binned features and ``label`` into blocks."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            random_keys = batch["draw"].to_numpy().astype(np.uint64)
            block = to_bins(batch["x"], edges), batch["label"].to_numpy(), random_keys
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    key_expr = f"{random_key('bagging', quoted(key))} AS draw"
    train_df = df.selectExpr(
        f"{array_from_columns(features)} AS x", "tinyint(label) AS label", key_expr
    )
    blocks_df = train_df.repartition(n_partitions, "draw").mapInArrow(
        serialize_blocks, "block binary"
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


class _LevelSplitSearch:
    """Finds the best splits for all frontier nodes at one depth.

    Work is divided into chunks (``pieces``), each a range of one tree's nodes. Histograms are
    complex-valued, with weights in the real part and weighted targets in the imaginary part, so a
    single scatter-add accumulates both.
    """

    def __init__(
        self,
        plans: Sequence[TreePlan],
        trees: Sequence[BinnedTree],
        bin_counts: list[int],
        depth: int,
    ):
        self.plans = plans
        self.trees = trees
        self.sizes = bin_counts
        self.starts = np.cumsum([0, *bin_counts])
        self.width = sum(bin_counts)
        chunk_size = math.ceil(CELLS_PER_HISTOGRAM / self.width)
        self.pieces = [
            (tree_id, range(start, min(start + chunk_size, len(tree.values))))
            for tree_id, tree in enumerate(trees)
            if depth < max(plans[tree_id].max_depth, 1)
            for start in range(tree.first_open, len(tree.values), chunk_size)
        ]

    def search(self, blocks: RDD[tuple]) -> list[tuple[int, tuple]]:
        """Find the best splits for every chunk in a single Spark job."""
        n_cells = self.width * sum(len(nodes) for _, nodes in self.pieces)
        n_partitions = max(
            blocks.context.defaultParallelism, math.ceil(n_cells / CELLS_PER_TASK)
        )
        shuffled = blocks.mapPartitions(self.histograms).partitionBy(
            min(n_partitions, len(self.pieces)), int
        )
        chunk_splits = shuffled.mapPartitions(self.splits).collect()
        # Clean up now, or every level's shuffle files stay on disk until the next JVM GC.
        shuffled.cleanShuffleDependencies()
        return chunk_splits

    def histograms(self, blocks: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        """Yield a sparse histogram (bitmask, sums) per chunk. The partition must fit in memory."""
        blocks = [Block(*fields) for fields in blocks]
        for chunk_id, (tree_id, nodes) in enumerate(self.pieces):
            sums = self._histogram(
                blocks, self.plans[tree_id], self.trees[tree_id], nodes
            )
            mask = (sums.real > 0) & self._tried(self.plans[tree_id], nodes)
            sums = sums[mask]
            downcast = sums.astype(np.complex64)
            yield chunk_id, (
                np.packbits(mask),
                downcast if (downcast == sums).all() else sums,
            )

    def _histogram(
        self, blocks: list[Block], plan: TreePlan, tree: BinnedTree, nodes: range
    ) -> np.ndarray:
        # Rows in nodes outside this range accumulate in an extra slot, which is dropped.
        node_offsets = np.full(len(tree.values), len(nodes) * self.width)
        node_offsets[nodes.start : nodes.stop] = np.arange(len(nodes)) * self.width
        sums = np.zeros((len(nodes) + 1) * self.width, complex)
        for bins, weights, targets in map(plan.examples, blocks):
            row_offsets = node_offsets.take(tree.reached(bins))
            terms = np.empty(len(targets), complex)
            terms.real, terms.imag = weights, weights * targets
            for start, feature_bins in zip(self.starts, bins):
                np.add.at(sums[start:], row_offsets + feature_bins, terms)
        return sums.reshape(-1, self.width)[:-1]

    def _tried(self, plan: TreePlan, nodes: range) -> np.ndarray | bool:
        if plan.max_features is None:
            return True
        rng = np.random.default_rng([plan.seed, nodes.start])
        ranks = rng.random((len(nodes), len(self.sizes))).argsort(axis=1)
        return (ranks < plan.max_features).repeat(self.sizes, axis=1)

    def splits(
        self, histograms: Iterable[tuple[int, tuple]]
    ) -> Iterator[tuple[int, tuple]]:
        """Merge each chunk's partial histograms and yield its best splits."""
        totals = {}
        for chunk_id, (mask, sums) in histograms:
            if chunk_id not in totals:
                totals[chunk_id] = np.zeros(
                    len(self.pieces[chunk_id][1]) * self.width, complex
                )
            np.add.at(
                totals[chunk_id], np.flatnonzero(np.unpackbits(mask).view(bool)), sums
            )
        for chunk_id, sums in totals.items():
            yield chunk_id, tuple(
                self._best(sums.reshape(-1, self.width), *self.pieces[chunk_id])
            )

    def _best(self, sums: np.ndarray, tree_id: int, nodes: range) -> _Splits:
        """Select the splits that most reduce squared error; ties go to the first feature and bin."""
        for start, stop in pairwise(self.starts):
            np.cumsum(sums[:, start:stop], axis=1, out=sums[:, start:stop])
        indices = np.arange(len(nodes))
        totals = sums[indices, sums.real.argmax(axis=1)]
        weight = totals.real[:, None]
        target = totals.imag[:, None]
        denom = sums.real * (weight - sums.real)
        deviation = sums.imag * weight - sums.real * target
        gains = np.divide(
            deviation**2, denom, out=np.zeros_like(denom), where=denom > 0
        )
        best = gains.argmax(axis=1)
        splittable = np.flatnonzero(
            (gains[indices, best] > 0) & (self.plans[tree_id].max_depth > 0)
        )
        features = np.searchsorted(self.starts, best[splittable], side="right") - 1
        left = sums[splittable, best[splittable]]
        children = np.column_stack([left, totals[splittable] - left])
        means = totals.imag / np.where(totals.real > 0, totals.real, np.nan)
        thresholds = best[splittable] - self.starts[features]
        return _Splits(
            means,
            nodes.start + splittable,
            features,
            thresholds,
            children.imag / children.real,
        )

    def deepened(self, found: Iterable[tuple[int, tuple]]) -> list[BinnedTree]:
        """Return the trees with the splits from all chunks applied."""
        found = dict(found)
        splits_by_tree = [[] for _ in self.trees]
        for chunk_id, (tree_id, _) in enumerate(self.pieces):
            splits_by_tree[tree_id].append(found[chunk_id])
        return [
            (
                tree.deepened(_Splits(*map(np.concatenate, zip(*splits))))
                if splits
                else tree
            )
            for tree, splits in zip(self.trees, splits_by_tree)
        ]


def grow_trees(
    blocks: RDD[tuple], edges: Sequence[np.ndarray], plans: Sequence[TreePlan]
) -> list[BinnedTree]:
    """Grow one tree per plan on cached blocks. A tree with no training examples predicts NaN."""
    bin_counts = [len(feature_edges) + 1 for feature_edges in edges]

    def grow(
        search: Callable[[_LevelSplitSearch], Iterable[tuple[int, tuple]]],
    ) -> list[BinnedTree]:
        trees, depth = [BinnedTree()] * len(plans), 0
        while (level := _LevelSplitSearch(plans, trees, bin_counts, depth)).pieces:
            trees = level.deepened(search(level))
            depth = depth + 1
        return trees

    def grow_in_partition(partition: Iterable[tuple]) -> Iterator[tuple]:
        partition = list(partition)
        return map(tuple, grow(lambda level: level.splits(level.histograms(partition))))

    # A single partition needs no shuffle, so all levels run in one job.
    if blocks.getNumPartitions() == 1:
        return [
            BinnedTree(*fields)
            for fields in blocks.mapPartitions(grow_in_partition).collect()
        ]
    return grow(lambda level: level.search(blocks))
