"""Tests for binned tree ensembles that share passes over the training data."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier

from sparkfit.operators.trees import binned, binned_ensembles, ensembles
from sparkfit.operators.trees.binned_ensembles import BoostedTrees, RandomForest
from sparkfit.operators.trees.ensembles import (
    Candidate,
    fit_candidates,
    score_candidates,
)
from tests.helpers import to_sorted_pandas

FEATURES = ["a", "b", "c", "constant"]
ROW_COUNT = 2000


@pytest.fixture(scope="module")
def rows(spark):
    features = (
        f"pmod(xxhash64(id, {n}), {n}) AS {name}"
        for name, n in zip(FEATURES, (20, 7, 2, 1))
    )
    label = "int(a + 3 * b * c + pmod(xxhash64(id), 30) > 28) AS label"
    return (
        spark.range(0, ROW_COUNT, 1, 2)
        .selectExpr("id", *features)
        .selectExpr("*", label)
    )


@pytest.fixture
def passes(monkeypatch):
    """Force training to use three tasks and return a list that records each data pass."""
    calls = []
    original_search = binned._LevelSplitSearch.search
    monkeypatch.setattr(ensembles, "task_count", lambda *_: 3)
    monkeypatch.setattr(
        binned._LevelSplitSearch,
        "search",
        lambda *args: calls.append(1) or original_search(*args),
    )
    return calls


def chances(df, *classifiers):
    candidates = [
        Candidate({"model": i}, classifier) for i, classifier in enumerate(classifiers)
    ]
    fitted = fit_candidates(df, FEATURES, "id", candidates, ROW_COUNT)
    scored = to_sorted_pandas(score_candidates(df, FEATURES, fitted), "model", "id")
    return scored.probability.to_numpy().reshape(-1, ROW_COUNT)


def test_boosted_models_share_passes_and_match_mllib(rows, passes, monkeypatch):
    monkeypatch.setattr(binned, "CELLS_PER_HISTOGRAM", 70)
    monkeypatch.setattr(binned_ensembles, "ROUNDS_PER_CHECKPOINT", 2)
    configs = [
        BoostedTrees(4, 0.5, 3),
        BoostedTrees(3, 0.1, 2),
        BoostedTrees(2, 0.1, 0),
    ]
    estimators = (
        GBTClassifier(
            maxIter=config.rounds, stepSize=config.rate, maxDepth=config.max_depth
        )
        for config in configs
    )
    batched_probs = chances(rows, *configs)
    assert len(passes) == 4 * 3
    np.testing.assert_allclose(batched_probs, chances(rows, *estimators), atol=1e-6)
    monkeypatch.undo()
    np.testing.assert_array_equal(batched_probs, chances(rows.repartition(5), *configs))


def test_bin_edges_preserve_rare_values_and_split_high_cardinality_features_evenly(
    spark,
):
    df = spark.range(1000).selectExpr("least(id, 2) AS rare", "id AS crowded")
    rare_edges, high_cardinality_edges = binned.compute_bin_edges(df, df.columns, 5)
    assert rare_edges.tolist() == [0.5, 1.5]
    np.testing.assert_allclose(high_cardinality_edges, [125, 375, 625, 875], atol=32)


def test_forests_share_passes_and_match_individual_fits(rows, passes, monkeypatch):
    configs = [RandomForest(6, 3, 2), RandomForest(3, 2, 2), RandomForest(4, 3, 1)]
    batched_probs = chances(rows, *configs)
    assert len(passes) == 3 and len(np.unique(batched_probs, axis=0)) == 3
    monkeypatch.undo()
    np.testing.assert_array_equal(
        batched_probs, [chances(rows, config)[0] for config in configs]
    )


def test_single_tree_forest_without_sampling_matches_gini_tree(rows, monkeypatch):
    monkeypatch.setattr(binned_ensembles, "_TIMES_DRAWN", np.full(1 << 16, 2, np.uint8))
    gini_probs = chances(rows, DecisionTreeClassifier(maxDepth=3))
    np.testing.assert_array_equal(
        chances(rows, RandomForest(1, 3, 4)) > 0.5, gini_probs > 0.5
    )


def test_bootstrap_samples_are_poisson_and_independent():
    draws = np.random.default_rng(3).integers(0, 2**64, 50_000, np.uint64)
    block = binned.Block(np.zeros((1, len(draws))), np.arange(len(draws)), draws)
    samples = (
        binned_ensembles._bootstrap_sample(seed, block)
        for _, seed in RandomForest(20, 1, 1)._draws()
    )
    counts = np.array(
        [np.bincount(indices, weights, len(draws)) for _, weights, indices in samples]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(counts), np.eye(20), atol=0.03)
