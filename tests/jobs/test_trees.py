"""Compare tree and boosting jobs with reference trees built by exhaustive split search."""

import numpy as np
import pytest

from sparkfit.plans import points, trees
from sparkfit.plans.catalog import get_result_queries
from sparkfit.sources.tables import FLOWER_MEASURES, HOME_FEATURES
from tests.brute_force import trees as slow
from tests.helpers import assert_rows_equal, to_sorted_pandas

COMPLETE_HOME_SALES_QUERY = (
    "FROM home_deals WHERE isfinite(COLUMNS(* EXCLUDE source_file))"
)


@pytest.fixture(scope="module")
def point_files(query):
    """Return the features, targets and training mask of the well-formed lines in each dataset."""
    lines = query(
        f"FROM ({get_result_queries()['numeric_text_ingest']}) WHERE well_formed"
    )
    lines = lines.sort_values("line_id")
    return {
        kind: (
            np.stack(df.features),
            df.y.values,
            df.source_file.str.endswith("train").values,
        )
        for kind, df in lines.groupby(lines.source_file.str[:3])
    }


def test_entropy_tree(spark, data_dir, query):
    rows = query("FROM flower_samples WHERE isfinite(COLUMNS(*))")
    x = rows[FLOWER_MEASURES].to_numpy()
    y = rows.label.to_numpy(int)
    nodes = slow.grow(x, y, slow.entropy, slow.majority, depth=10)
    assert_rows_equal(
        trees.entropy_tree(spark, data_dir), slow.node_rows(nodes, FLOWER_MEASURES)
    )


def test_regression_tree(spark, data_dir, query):
    rows = query(f"{COMPLETE_HOME_SALES_QUERY} AND source_file = 'train'")
    x = rows[HOME_FEATURES].to_numpy(float)
    y = rows.unit_price.to_numpy()
    nodes = slow.grow(x, y, slow.variance, np.mean, depth=10)
    result_df = trees.regression_tree(spark, data_dir)
    assert_rows_equal(result_df, slow.node_rows(nodes, HOME_FEATURES))
    assert result_df.where("impurity = 0").count() == sum(
        node[1] == 0 for node in nodes.values()
    )


def test_custom_impurity_tree(spark, data_dir, query):
    features = ["age", "balance", "duration", "pdays"]
    rows = query("FROM campaign_contacts WHERE y IN ('yes', 'no')").dropna(
        subset=features
    )
    x = rows[features].to_numpy(float)
    y = (rows.y == "yes").to_numpy(int)
    nodes = slow.grow(
        x, y, np.std, lambda labels: (labels.sum() + 1) / (len(labels) + 2), depth=4
    )
    assert_rows_equal(
        trees.custom_impurity_tree(spark, data_dir), slow.node_rows(nodes, features)
    )


def test_custom_loss_boosting(spark, data_dir, query):
    def pseudo_residual(price, score):
        return np.where(score < price, 4, 1) * (price - score)

    rows = query(COMPLETE_HOME_SALES_QUERY)
    x = rows[HOME_FEATURES].to_numpy(float)
    y = rows.unit_price.to_numpy()
    score = slow.boost(x, y, pseudo_residual, depth=3, trees=10, points=x)[10]
    expected = zip(rows.deal_no, score, pseudo_residual(y, score))
    assert_rows_equal(trees.custom_loss_boosting(spark, data_dir), expected)


def test_approximate_splits_have_exact_statistics_and_near_optimal_loss(
    spark, data_dir, query
):
    rows = query("FROM feature_rows WHERE target IS NOT NULL")
    splits = trees.approx_split_per_feature(spark, data_dir).collect()
    assert len(splits) == 20
    for split in splits:
        finite_rows = rows[np.isfinite(rows[split.feature])]
        x, y = finite_rows[split.feature].to_numpy(), finite_rows.target.to_numpy(int)
        losses = {
            threshold: loss
            for loss, threshold, _ in slow.split_losses(x, y, slow.entropy)
        }
        assert (split.row_count, split.parent_entropy) == (
            len(y),
            pytest.approx(slow.entropy(y)),
        )
        if not losses:
            assert (split.threshold, split.left_rows, split.loss) == (None, None, None)
            continue
        assert split.left_rows == (x <= split.threshold).sum()
        assert split.loss == pytest.approx(losses[split.threshold])
        assert split.loss <= min(losses.values()) + 0.005


def test_gini_tree_regions(spark, data_dir, query, point_files, folder):
    x, y, is_train = point_files["cls"]
    nodes = slow.grow(
        x[is_train], (y[is_train] > 0) * 1, slow.gini, slow.majority, depth=6
    )
    axes = [
        np.arange(column.min() - 1, column.max() + 1, 0.1) for column in x[is_train].T
    ]
    mesh = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, 2)
    result = to_sorted_pandas(
        points.gini_tree_regions(spark, data_dir, folder.path), "i", "j"
    )
    for depth in range(1, 7):
        grid = result[result.max_depth == depth]
        np.testing.assert_allclose(grid[["x0", "x1"]], mesh, atol=1e-9)
        assert (
            grid.prediction == slow.predict(nodes, grid[["x0", "x1"]].to_numpy(), depth)
        ).all()
    lines = query("FROM point_lines WHERE source_file LIKE 'cls%'")
    assert folder.read_json("report.json") == {"dropped_lines": len(lines) - len(y)}


def test_tree_depth_sweep(spark, data_dir, point_files):
    x, y, is_train = point_files["cls"]
    y, expected = (y > 0) * 1, []
    for criterion in ("gini", "entropy"):
        nodes = slow.grow(
            x[is_train], y[is_train], getattr(slow, criterion), slow.majority, depth=6
        )
        for depth in range(1, 7):
            for file, mask in (("cls_train", is_train), ("cls_test", ~is_train)):
                correct = slow.predict(nodes, x[mask], depth) == y[mask]
                expected.append(
                    (
                        criterion,
                        depth,
                        file,
                        len(correct),
                        correct.sum(),
                        correct.mean(),
                    )
                )
    assert_rows_equal(points.tree_depth_sweep(spark, data_dir), expected)


def test_median_trees_have_exact_leaves_and_near_exact_mae(
    spark, data_dir, point_files, folder
):
    x, y, is_train = point_files["reg"]
    nodes = slow.grow(
        x[is_train], y[is_train], slow.median_deviation, np.median, 6, min_rows=2
    )
    result = to_sorted_pandas(
        points.median_tree_curves(spark, data_dir, folder.path), "line_id"
    )
    for depth in range(1, 7):
        train = result[result.max_depth == depth][is_train].sort_values("x")
        leaves = train.groupby((train.prediction.diff() != 0).cumsum())
        assert leaves.ngroups <= 2**depth
        np.testing.assert_allclose(train.prediction, leaves.y.transform("median"))
        expected_mae = np.abs(
            slow.predict(nodes, x[is_train], depth) - y[is_train]
        ).mean()
        assert (train.prediction - train.y).abs().mean() == pytest.approx(
            expected_mae, rel=0.02
        )
    assert spark.read.parquet((folder / "curves").path).count() == 6 * 1000


@pytest.mark.parametrize(
    ("job", "kind", "depth", "logistic"),
    [
        (points.boosting_squared_classifier, "cls", 2, False),
        (points.boosting_logistic_classifier, "cls", 3, True),
        (points.boosting_regression_curves, "reg", 2, False),
    ],
)
def test_boosting_approximates_reference(
    spark, data_dir, point_files, folder, job, kind, depth, logistic
):
    def pseudo_residual(label, score):
        return label / (1 + np.exp(label * score)) if logistic else label - score

    def mean_loss(label, score):
        return np.mean(
            np.log1p(np.exp(-label * score)) if logistic else (label - score) ** 2
        )

    x, y, is_train = point_files[kind]
    y = np.where(y > 0, 1, -1) if logistic else y
    exact_scores = slow.boost(
        x[is_train], y[is_train], pseudo_residual, depth, trees=100, points=x
    )
    result = to_sorted_pandas(job(spark, data_dir, folder.path), "line_id")
    for num_rounds in (1, 5, 10, 20, 50, 100):
        score = result.score[result.rounds == num_rounds].to_numpy()
        for mask in (is_train, ~is_train):
            expected_loss = mean_loss(y[mask], exact_scores[num_rounds][mask])
            assert mean_loss(y[mask], score[mask]) == pytest.approx(
                expected_loss, rel=0.05
            )
    assert kind == "reg" or (result.prediction == np.sign(result.score)).all()

    output_dir = folder / ("curves" if kind == "reg" else "regions")
    mesh = to_sorted_pandas(spark.read.parquet(output_dir.path), "i")
    mesh = mesh[mesh.rounds == 20]
    grid = mesh[["x"] if kind == "reg" else ["x0", "x1"]].to_numpy()
    expected = 0
    for tree in folder.read_json("ensemble.json")["trees"][:20]:
        nodes = {
            n["node"]: (0, 0, n["feature"], n["threshold"], n["value"])
            for n in tree["nodes"]
        }
        expected += 0.1 * slow.predict(nodes, grid)
    np.testing.assert_allclose(mesh.score, expected, atol=1e-12)


def test_tree_selection_covers_all_loss_and_estimator_combinations(
    spark, data_dir, query, folder
):
    rows = query(f"{COMPLETE_HOME_SALES_QUERY} ORDER BY deal_no")
    x = rows[HOME_FEATURES].to_numpy(float)
    y = rows.unit_price.to_numpy()
    is_train = (rows.source_file == "train").to_numpy()
    result = to_sorted_pandas(
        trees.regression_tree_selection(spark, data_dir, folder.path), "deal_no"
    )
    metrics = {
        (m["loss"], m["estimator"]): m for m in folder.read_json("report.json")["test"]
    }
    losses = {"mse": (slow.variance, 1e-9), "mae": (slow.median_deviation, 0.1)}
    for loss, (impurity_fn, tolerance) in losses.items():
        nodes = slow.grow(
            x[is_train], y[is_train], impurity_fn, np.mean, depth=10
        ).values()
        expected_loss = sum(
            n * impurity for n, impurity, feature, _, _ in nodes if feature is None
        )
        for estimator in ("mean", "median"):
            subset = result[(result.loss == loss) & (result.estimator == estimator)]
            assert subset.deal_no.tolist() == rows.deal_no.tolist()
            leaves = subset[is_train].groupby("leaf").unit_price
            np.testing.assert_allclose(
                subset.prediction, leaves.agg(estimator)[subset.leaf]
            )
            actual_loss = sum(
                len(prices) * impurity_fn(prices.to_numpy()) for _, prices in leaves
            )
            assert actual_loss <= expected_loss * (1 + tolerance)
            errors = (subset.prediction - subset.unit_price)[~is_train].abs()
            assert metrics[loss, estimator]["mae"] == pytest.approx(errors.mean())
    assert result.groupby(["loss", "deal_no"]).leaf.nunique().max() == 1
    roots_df = spark.read.parquet((folder / "nodes").path).where("node = 1")
    assert_rows_equal(roots_df.select("row_count"), [(is_train.sum(),)] * 4)
    with pytest.raises(ValueError, match="unknown estimator 'mode'"):
        trees.regression_tree_selection(spark, data_dir, estimators=["mode"])
