"""Binary classifiers of many binned trees. Several settings share each pass over the rows.

All sums are exact, so a model depends neither on the rows' order nor on the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from sparkfit.functions.draws import stream_seed
from sparkfit.operators.trees.binned import (
    BinnedTree,
    Block,
    TreePlan,
    grow_trees,
    to_bins,
)

ROUNDS_PER_CHECKPOINT = 20
# Residuals are multiples of this, which keeps their sums exact up to 268 million rows.
RESIDUAL_UNIT = 2.0**-24

# From 16 random bits to the times that a row is drawn for a tree: Poisson with a mean of 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(16)])
_TIMES_DRAWN = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


@dataclass(frozen=True)
class RandomForest:
    """Gini trees on bootstrap samples, whose nodes each try ``max_features`` (Breiman, 2001)."""

    trees: int
    max_depth: int
    max_features: int
    seed: int = 42

    min_task_rows: ClassVar[int] = 10_000

    def __post_init__(self) -> None:
        if min(self.trees, self.max_features) < 1 or self.max_depth < 0:
            raise ValueError(
                "a forest needs a tree, a feature to try, and a depth from 0"
            )

    def chances(self, trees: Sequence[BinnedTree], bins: np.ndarray) -> np.ndarray:
        """Each row's chance of class 1."""
        shares = (tree.predict(bins, self.max_depth) for tree in trees)
        return sum(shares, np.zeros(bins.shape[1])) / max(len(trees), 1)

    def _draws(self) -> list[tuple[int, int]]:
        seeds = (
            stream_seed(f"forest:{self.seed}:{number}") for number in range(self.trees)
        )
        return [(self.max_features, seed) for seed in seeds]

    @staticmethod
    def fit_all(
        settings: Sequence[RandomForest],
        blocks: RDD[tuple],
        edges: Sequence[np.ndarray],
    ) -> list[list[BinnedTree]]:
        """Each setting's trees, which predict exactly as if it had been fitted alone.

        A tree's draws depend neither on its depth nor on the size of its forest. So a tree that
        several forests have in common is grown once, as deep as any of them reads it.
        """
        plans = {
            (features, seed): TreePlan(
                partial(_bootstrap_sample, seed), each.max_depth, features, seed
            )
            for each in sorted(settings, key=lambda each: each.max_depth)
            for features, seed in each._draws()
        }
        try:
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            grown = dict(zip(plans, grow_trees(blocks, edges, list(plans.values()))))
        finally:
            blocks.unpersist()
        # The sample of a tiny table may be empty, and such a tree has no vote.
        return [
            [
                grown[draw]
                for draw in each._draws()
                if not np.isnan(grown[draw].values[0])
            ]
            for each in settings
        ]


def _bootstrap_sample(
    seed: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows drawn for one tree, by a multiply-shift hash of their random keys."""
    times = _TIMES_DRAWN[block.draws * np.uint64(2 * seed + 1) >> 48]
    drawn = np.flatnonzero(times > 0)
    return block.bins.take(drawn, axis=1), times[drawn], block.labels[drawn]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting on logistic loss (Friedman, 2001), where a score is half the log odds.

    The first tree is the starting score and counts in full. The rate applies from the second on.
    """

    rounds: int
    rate: float
    max_depth: int

    # A pass grows few trees, so it takes many rows to outweigh the cost of its shuffle.
    min_task_rows: ClassVar[int] = 150_000

    def __post_init__(self) -> None:
        if self.rounds < 1 or self.max_depth < 0 or not 0 < self.rate <= 1:
            raise ValueError(
                "boosting needs a round, a depth from 0, and a rate above 0 up to 1"
            )

    def weight(self, done: int) -> float:
        """A tree's factor in the score. The loss falls at twice the residual that it fits."""
        return 2 * self.rate if done else 1.0

    def chances(self, trees: Sequence[BinnedTree], bins: np.ndarray) -> np.ndarray:
        """Each row's chance of class 1."""
        scores = sum(
            self.weight(done) * tree.predict(bins) for done, tree in enumerate(trees)
        )
        return np.exp(-np.logaddexp(0, -2 * scores))

    @staticmethod
    def fit_all(
        settings: Sequence[BoostedTrees],
        blocks: RDD[tuple],
        edges: Sequence[np.ndarray],
    ) -> list[list[BinnedTree]]:
        """Each setting's trees. The scores are cached with the rows, and renewed every round."""
        fitted, newest = [[] for _ in settings], {}
        try:
            for done in range(max(each.rounds for each in settings)):
                before, blocks = blocks, blocks.map(
                    partial(_update_scores, len(settings), newest)
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                if done and done % ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                active = [at for at, each in enumerate(settings) if done < each.rounds]
                plans = [
                    TreePlan(partial(_compute_residuals, at), settings[at].max_depth)
                    for at in active
                ]
                try:
                    trees = grow_trees(blocks, edges, plans)
                finally:
                    before.unpersist()
                newest = {
                    at: (settings[at].weight(done), tree)
                    for at, tree in zip(active, trees)
                }
                for at, tree in zip(active, trees):
                    fitted[at].append(tree)
        finally:
            blocks.unpersist()
        return fitted


def _update_scores(
    models: int, newest: dict[int, tuple[float, BinnedTree]], block: tuple
) -> tuple:
    bins, labels, _, scores = Block(*block)
    scores = np.zeros((models, len(labels))) if scores is None else scores.copy()
    for at, (weight, tree) in newest.items():
        scores[at] += weight * tree.predict(bins)
    return bins, labels, None, scores


def _compute_residuals(model: int, block: Block) -> tuple[np.ndarray, int, np.ndarray]:
    residuals = 2 * block.labels - 1 - np.tanh(block.scores[model])
    return block.bins, 1, np.rint(residuals / RESIDUAL_UNIT) * RESIDUAL_UNIT


class BinnedModel(NamedTuple):
    """A fitted classifier."""

    setting: RandomForest | BoostedTrees
    edges: Sequence[np.ndarray]
    trees: Sequence[BinnedTree]

    def chances(self, vectors: pa.Array) -> np.ndarray:
        """Each feature vector's chance of class 1, inside a task."""
        return self.setting.chances(self.trees, to_bins(vectors, self.edges))
