"""Tests for tree training, including the bucketed split search normally used only on large tables."""

import math

import numpy as np
import pandas as pd
import pytest

from sparkfit.operators.trees import histogram_boosting
from sparkfit.operators.trees.boosting import (
    Booster,
    Ensemble,
    logistic_gradient,
    squared_gradient,
)
from sparkfit.operators.trees.criteria import entropy, gini, variance
from sparkfit.operators.trees.growing import TreeGrower, midpoint
from sparkfit.operators.trees.histogram_boosting import HistogramBooster
from sparkfit.operators.trees.median import MedianTreeGrower
from sparkfit.operators.trees.reports import describe_nodes, with_gains
from sparkfit.operators.trees.split_search import (
    SplitSearch,
    find_best_split_per_feature,
)
from sparkfit.operators.trees.tree import MAX_INLINE_NODES, Node, Tree
from sparkfit.runtime.patterns import tree_reduce
from tests.brute_force import trees as slow
from tests.helpers import assert_rows_equal, to_sorted_pandas

FEATURES = ["smooth", "hot", "twin"]


@pytest.fixture(scope="module")
def data():
    """Return training data where `hot` is skewed to one value and `twin` ties with `smooth` on every split."""
    continuous, skewed, noise = np.random.default_rng(3).normal(size=(3, 3000))
    skewed[::2] = 0
    y = np.sin(3 * continuous) + skewed + 0.5 * noise
    labels = {"y": y + 1e6, "label": np.digitize(y, [-0.5, 0.7])}
    return pd.DataFrame(
        {"smooth": continuous, "hot": skewed, "twin": 2 * continuous, **labels}
    )


@pytest.mark.parametrize(
    ("criterion", "label", "impurity", "estimate"),
    [
        (gini(3), "label", slow.gini, slow.majority),
        (entropy(3), "label", slow.entropy, slow.majority),
        (variance(), "y", slow.variance, np.mean),
    ],
)
def test_bucketed_search_matches_brute_force(
    spark, data, criterion, label, impurity, estimate
):
    df = spark.createDataFrame(data)
    tree = TreeGrower(criterion, 3, midpoints=True, direct_rows=0).grow(
        df, FEATURES, label
    )
    x = data[FEATURES].to_numpy()
    y = data[label].to_numpy()
    expected = slow.node_rows(
        slow.grow(x, y, impurity, estimate, 3, midpoints=True), FEATURES
    )
    assert_rows_equal(describe_nodes(tree, df, label, criterion).drop("sums"), expected)


@pytest.mark.parametrize("slack", [0, 0.005, 0.1])
def test_bucketed_split_loss_is_within_slack_of_optimum(spark, data, slack):
    df = spark.createDataFrame(data).selectExpr(
        "*", "1D AS flat", "double('nan') AS empty"
    )
    search = SplitSearch(entropy(3), slack, require_gain=False)
    columns = ["smooth", "hot", "flat", "empty"]
    best_splits = to_sorted_pandas(
        find_best_split_per_feature(df, columns, "label", search, direct_rows=0),
        "place",
    )
    assert (
        best_splits.row_count.tolist() == [3000, 3000, 3000, 0]
        and best_splits.loss[2:].isna().all()
    )
    for split in best_splits[:2].itertuples():
        candidates = slow.split_losses(
            data[split.feature].values, data.label.values, slow.entropy
        )
        assert split.loss == pytest.approx(
            {low: loss for loss, low, _ in candidates}[split.threshold]
        )
        assert split.loss <= min(candidates)[0] + slack + 1e-12


def test_split_requires_distinct_values_and_positive_gain(table):
    grower = TreeGrower(gini(2), min_split_rows=2)
    schema = "`x 1` int, y int"
    separable_tree = grower.grow(
        table(schema, [(1, 0), (2, 0), (3, 1), (4, 1)]), ["x 1"], "y"
    )
    assert separable_tree.nodes == {1: Node(0, 0, 2), 2: Node(0), 3: Node(1)}
    no_gain_tree = grower.grow(
        table(schema, [(1, 0), (1, 1), (2, 0), (2, 1)]), ["x 1"], "y"
    )
    assert no_gain_tree.nodes == {1: Node(0)}
    with pytest.raises(ValueError, match="no rows"):
        grower.grow(table(schema, []), ["x 1"], "y")


def test_midpoint_of_adjacent_doubles_returns_left_value():
    left = math.nextafter(1, 2)
    assert midpoint(left, math.nextafter(left, 2)) == left


@pytest.mark.parametrize("depth", [2, 8])
def test_null_and_nan_route_to_right_child_in_small_and_large_trees(table, depth):
    num_leaves = 2**depth
    nodes = {
        node_id: Node(0.0, 0, 0.0) if node_id < num_leaves else Node(node_id / 2)
        for node_id in range(1, 2 * num_leaves)
    }
    tree = Tree(["x"], nodes)
    assert (len(nodes) > MAX_INLINE_NODES) == (depth == 8)
    df = table("x float", [(0.0,), (-math.inf,), (1.0,), (math.nan,), (None,)])
    expected = [
        (leaf_id, leaf_id / 2)
        for leaf_id in [num_leaves] * 2 + [2 * num_leaves - 1] * 3
    ]
    assert_rows_equal(df.selectExpr(tree.leaf(), tree.prediction()), expected)
    routed_df = tree.routed(df, [num_leaves + 1, 2 * num_leaves - 1], "slot").select(
        "slot"
    )
    assert_rows_equal(routed_df, [(None,)] * 2 + [(1,)] * 3)


def test_rejects_invalid_trees():
    with pytest.raises(ValueError, match="two children"):
        Tree(["x"], {1: Node(0, 0, 1.0), 2: Node(0)})
    with pytest.raises(ValueError, match="feature"):
        Tree(["x"], {1: Node(0, 1, 1.0), 2: Node(0), 3: Node(0)})


def test_report_includes_nodes_with_no_rows(table):
    nodes = {1: Node(0, 0, 5.0), 2: Node(0, 0, 1.0), 3: Node(0), 4: Node(0), 5: Node(1)}
    df = table("x int, y int", [(1, 0), (2, 1)])
    report_df = describe_nodes(Tree(["x"], nodes), df, "y", gini(2))
    assert_rows_equal(
        with_gains(report_df).select("node", "row_count", "impurity", "gain"),
        [
            (1, 2, 0.5, 0),
            (2, 2, 0.5, 1),
            (3, 0, None, None),
            (4, 1, 0, None),
            (5, 1, 0, None),
        ],
    )


@pytest.mark.parametrize(
    ("loss", "gradient"),
    [("squared", squared_gradient), ("logistic", logistic_gradient)],
)
def test_histogram_boosting_matches_exact_boosting_on_small_input(
    spark, data, loss, gradient, monkeypatch
):
    monkeypatch.setattr(histogram_boosting, "TREES_PER_CHECKPOINT", 2)
    df = spark.createDataFrame(data[:200].round(1)).selectExpr(
        "*", "IF(label > 0, 1, -1) AS s"
    )
    params = {"rounds": 6, "max_depth": 1 if loss == "squared" else 2}
    scores = [
        to_sorted_pandas(
            booster.fit(df, FEATURES[:2], "s").staged_scores(df, [1, 6]),
            "rounds",
            *FEATURES,
        )
        for booster in (HistogramBooster(loss, **params), Booster(gradient, **params))
    ]
    np.testing.assert_allclose(scores[0].score, scores[1].score, atol=1e-12)


def test_ensemble_json_round_trip(spark, data, folder):
    ensemble = HistogramBooster("squared", rounds=3).fit(
        spark.createDataFrame(data), FEATURES, "y"
    )
    folder.write_json("ensemble.json", ensemble.describe())
    assert Ensemble.from_description(folder.read_json("ensemble.json")) == ensemble


def test_median_tree_is_exact_on_small_input_and_approximate_with_coarse_bins(
    spark, data
):
    sample_pdf = data[:300].assign(
        y=lambda pdf: np.where(pdf.index % 20, pdf.y - 1e6, 500)
    )
    x = sample_pdf[FEATURES].to_numpy()
    y = sample_pdf.y.to_numpy()
    df = spark.createDataFrame(sample_pdf)
    reference_tree = slow.grow(
        x, y, slow.median_deviation, np.median, depth=3, min_rows=2
    )
    tree = MedianTreeGrower(max_depth=3).grow(df, FEATURES, "y")
    expected = [
        (node_id, value, feature, threshold)
        for node_id, (_, _, feature, threshold, value) in reference_tree.items()
    ]
    assert_rows_equal(
        [(node_id, *node) for node_id, node in tree.nodes.items()], expected
    )

    coarse_tree = MedianTreeGrower(max_depth=3, bins=64).grow(df, FEATURES, "y")
    mae = df.selectExpr(f"avg(abs(y - {coarse_tree.prediction()}))").first()[0]
    assert mae == pytest.approx(
        np.abs(slow.predict(reference_tree, x) - y).mean(), rel=0.01
    )


def make_synthetic_rows(spark, num_rows, num_partitions):
    feature_exprs = [f"xxhash64(id, {i}) / 9e18 AS x{i}" for i in range(5)]
    df = spark.range(0, num_rows, 1, num_partitions).selectExpr(*feature_exprs)
    return df.selectExpr("*", "sin(3 * x4) + x0 * x1 AS y"), df.columns


def test_training_on_large_input_is_independent_of_partitioning(spark):
    def fit_and_list_nodes(num_partitions):
        df, features = make_synthetic_rows(spark, 140_000, num_partitions)
        boosted_trees = (
            HistogramBooster("squared", 2, max_depth=2).fit(df, features, "y").trees
        )
        trees = [
            *boosted_trees,
            MedianTreeGrower(max_depth=1).grow(df, features[-1:], "y"),
        ]
        return [
            (i, node_id, *node)
            for i, tree in enumerate(trees)
            for node_id, node in tree.nodes.items()
        ]

    assert_rows_equal(fit_and_list_nodes(2), fit_and_list_nodes(4))


def test_boosting_collects_same_histogram_size_regardless_of_row_count(
    spark, monkeypatch
):
    histograms = []

    def spy_tree_reduce(*args):
        histograms.append(tree_reduce(*args))
        return histograms[-1]

    monkeypatch.setattr(histogram_boosting, "tree_reduce", spy_tree_reduce)
    for num_rows in (500, 50_000):
        HistogramBooster("squared", 1, max_depth=1, bins=16).fit(
            *make_synthetic_rows(spark, num_rows, 2), "y"
        )
    assert [histogram.size for histogram in histograms] == [5 * 5 * 17] * 2


def test_boosting_collects_one_merged_histogram_from_many_tasks(spark, monkeypatch):
    df, features = make_synthetic_rows(spark, 500, 2)
    booster = HistogramBooster("squared", 1, bins=16)
    collected_row_counts = []
    to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        arrow_table = to_arrow(self)
        if arrow_table.column_names == ["summary"]:
            collected_row_counts.append(len(arrow_table))
        return arrow_table

    def fit_and_list_nodes():
        return [
            (node_id, *node)
            for node_id, node in booster.fit(df, features, "y").trees[0].nodes.items()
        ]

    expected = fit_and_list_nodes()
    monkeypatch.setattr(histogram_boosting, "task_count", lambda *_: 12)
    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    assert_rows_equal(fit_and_list_nodes(), expected)
    assert collected_row_counts == [1, 1, 1]
