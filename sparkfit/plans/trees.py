"""Decision tree jobs: impurity, split search, exact training, and stored tree scoring and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sparkfit.functions.expressions import text
from sparkfit.operators.impurity import class_impurity, regression_impurity
from sparkfit.operators.mesh import Axis, plane_mesh
from sparkfit.operators.statistics import compute_column_statistics
from sparkfit.operators.trees.boosting import Booster, Gradient
from sparkfit.operators.trees.criteria import (
    ABSOLUTE_TOLERANCE,
    Criterion,
    entropy,
    gini,
    variance,
)
from sparkfit.operators.trees.growing import TreeGrower
from sparkfit.operators.trees.regression import (
    ESTIMATORS,
    LOSSES,
    NODE_SCHEMA,
    RegressionSplits,
    validate_losses_and_estimators,
)
from sparkfit.operators.trees.reports import describe_nodes, with_gains
from sparkfit.operators.trees.split_search import (
    SplitSearch,
    find_best_split_per_feature,
)
from sparkfit.operators.trees.tree import Tree, path_to
from sparkfit.plans.inputs import (
    IS_TEST,
    IS_TRAIN,
    label_answered_contacts,
    load_complete_home_sales,
    load_labelled_features,
    load_labelled_flowers,
)
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.frames import (
    broadcast_if_small,
    collect_bounded,
    aliased_columns,
    create_small_dataframe,
)
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.tables import FEATURES, FLOWER_MEASURES, HOME_FEATURES, read_table
from sparkfit.sources.weights import load_tensors

# A custom criterion for binary labels: standard deviation as the impurity, and the
# Laplace-smoothed positive rate as the leaf estimate.
SMOOTHED_PROPORTION_CRITERION = Criterion(
    statistics=["y"],
    impurity=lambda count, positives: f"sqrt({positives} * ({count} - {positives})) / {count}",
    estimate=lambda count, positives: f"({positives} + 1) / ({count} + 2)",
)


def class_impurity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class impurity of campaign responses for each branch."""
    return class_impurity(
        read_table(spark, data_dir, "campaign_contacts"), "branch", "y"
    )


def regression_impurity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median house price, and the dispersion around each, by store count."""
    sales = read_table(spark, data_dir, "home_deals")
    return regression_impurity(sales, "store_count", "unit_price").withColumnsRenamed(
        {"mean": "mean_price", "median": "median_price"}
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's exact best Gini split, and flag the one with the highest gain."""
    df = read_table(spark, data_dir, "feature_rows")
    splits = find_best_split_per_feature(
        df, FEATURES, "target", SplitSearch(gini(2))
    ).selectExpr(
        "feature",
        "row_count",
        "threshold",
        "left_rows",
        "loss",
        "impurity - loss AS gain",
    )
    split_records = collect_bounded(splits, len(FEATURES), "features").to_pylist()
    gains = {
        split["feature"]: split["gain"]
        for split in split_records
        if split["gain"] is not None
    }
    gain_threshold = max(gains.values(), default=0) - ABSOLUTE_TOLERANCE
    best_feature = next(
        (name for name in FEATURES if name in gains and gains[name] >= gain_threshold),
        None,
    )
    return create_small_dataframe(
        spark,
        (
            (*split.values(), split["feature"] == best_feature)
            for split in split_records
        ),
        f"{splits.schema.toDDL()}, is_best boolean",
    )


def approx_split_per_feature(
    spark: SparkSession, data_dir: str, slack: float = 0.005
) -> DataFrame:
    """Find an entropy split for each feature, guaranteed to be within ``slack`` of the optimum."""
    df = read_table(spark, data_dir, "feature_rows")
    search = SplitSearch(entropy(2), slack, require_gain=False)
    return find_best_split_per_feature(df, FEATURES, "target", search).selectExpr(
        "feature",
        "row_count",
        "impurity AS parent_entropy",
        "threshold",
        "left_rows",
        "loss",
    )


def _grow_and_describe_tree(
    grower: TreeGrower, df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    tree = grower.grow(df, features, label)
    return describe_nodes(tree, df, label, grower.criterion).drop("sums")


def entropy_tree(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Fit an exact entropy tree for the three flower classes and return its nodes."""
    grower = TreeGrower(entropy(3), max_depth)
    nodes = _grow_and_describe_tree(
        grower, load_labelled_flowers(spark, data_dir), FLOWER_MEASURES, "label"
    )
    return nodes.withColumn("prediction", nodes.prediction.cast("int"))


def regression_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 10
) -> DataFrame:
    """Fit an exact variance-reduction tree for house prices and return its nodes."""
    train_df = load_complete_home_sales(spark, data_dir).filter(IS_TRAIN)
    return _grow_and_describe_tree(
        TreeGrower(variance(), max_depth), train_df, HOME_FEATURES, "unit_price"
    )


def regression_tree_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    losses: Sequence[str] = LOSSES,
    estimators: Sequence[str] = ESTIMATORS,
    max_depth: int = 10,
) -> DataFrame:
    """Predict house prices for each combination of split loss and leaf estimator.

    Writes each tree's nodes and reports the test MSE and MAE of each combination.
    """
    validate_losses_and_estimators(losses, estimators)
    output = resolve_output_folder(spark, output_dir, "regression_tree_selection")
    sales = load_complete_home_sales(spark, data_dir)
    train_df = sales.filter(IS_TRAIN)

    def fit_and_predict(loss: str) -> DataFrame:
        splits = RegressionSplits(
            train_df, HOME_FEATURES, "unit_price", loss, max_depth
        )
        trees = {estimator: splits.tree(estimator) for estimator in estimators}
        records = [
            (name, *node) for name in trees for node in splits.node_records(trees[name])
        ]
        nodes = create_small_dataframe(
            spark, records, f"estimator string, {NODE_SCHEMA}"
        )
        output.write_table(f"nodes/loss={loss}", nodes.coalesce(1))
        leaves = nodes.selectExpr("estimator", "node AS leaf", "prediction")
        leaf_assignments = sales.selectExpr(
            "*", f"{trees[estimators[0]].leaf()} AS leaf"
        )
        columns = (
            "estimator",
            "deal_no",
            "source_file",
            "unit_price",
            "leaf",
            "prediction",
        )
        scored_df = leaf_assignments.join(
            broadcast_if_small(leaves, len(records)), "leaf", "left"
        )
        return scored_df.selectExpr(f"{text(loss)} AS loss", *columns)

    combined_df = reduce(
        DataFrame.union, run_concurrently(spark, fit_and_predict, losses)
    )
    predictions = output.write_table("predictions", combined_df)
    test_groups = predictions.filter(IS_TEST).groupBy("loss", "estimator")
    error_expr = "prediction - unit_price"
    test_metrics = test_groups.agg(
        *aliased_columns(
            mse=f"avg(pow({error_expr}, 2))", mae=f"avg(abs({error_expr}))"
        )
    )
    output.report(
        test=collect_bounded(
            test_metrics, len(losses) * len(estimators), "trees"
        ).to_pylist()
    )
    return predictions


def custom_impurity_tree(
    spark: SparkSession,
    data_dir: str,
    criterion: Criterion = SMOOTHED_PROPORTION_CRITERION,
    max_depth: int = 4,
) -> DataFrame:
    """Fit a tree on campaign contacts using a custom impurity measure and leaf estimator."""
    features = ["age", "balance", "duration", "pdays"]
    contacts = label_answered_contacts(
        read_table(spark, data_dir, "campaign_contacts")
    ).dropna(subset=features)
    return _grow_and_describe_tree(
        TreeGrower(criterion, max_depth), contacts, features, "label"
    )


def underpricing_gradient(price: Column, score: Column) -> Column:
    """Return the gradient of an asymmetric squared loss that weights underprediction by 4."""
    return when(score < price, 4).otherwise(1) * (score - price)


def custom_loss_boosting(
    spark: SparkSession,
    data_dir: str,
    gradient: Gradient = underpricing_gradient,
    trees: int = 10,
) -> DataFrame:
    """Boost exact trees on house prices with a custom gradient; return scores and pseudo-residuals."""
    sales = load_complete_home_sales(spark, data_dir)
    ensemble = Booster(gradient, trees).fit(sales, HOME_FEATURES, "unit_price")
    residual = -gradient(col("unit_price"), col("score"))
    scored_df = ensemble.staged_scores(sales, [trees])
    return scored_df.select("deal_no", "score", residual.alias("residual"))


def _load_stored_tree(spark: SparkSession, data_dir: str) -> Tree:
    weights = read_table(spark, data_dir, "model_weights")
    return Tree.from_matrix(
        FEATURES, load_tensors(weights, "tree", {"nodes": (None, 4)})["nodes"]
    )


def stored_tree_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tree's predicted class and decision path for each feature row."""
    tree = _load_stored_tree(spark, data_dir)
    node_classes = ((node_id, int(node.value)) for node_id, node in tree.nodes.items())
    leaves = create_small_dataframe(
        spark, node_classes, "leaf int, prediction int"
    ).selectExpr("*", f"{path_to('leaf')} AS path")
    return (
        read_table(spark, data_dir, "feature_rows")
        .selectExpr("row_id", f"int({tree.leaf()}) AS leaf")
        .join(broadcast_if_small(leaves, len(tree.nodes)), "leaf", "left")
        .selectExpr("row_id", "path", "leaf", "prediction")
    )


def tree_node_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the row count, positive count, Gini impurity and gain per node of the stored tree."""
    output = resolve_output_folder(spark, output_dir, "tree_node_report")
    tree = _load_stored_tree(spark, data_dir)
    df = load_labelled_features(spark, data_dir)
    nodes = with_gains(describe_nodes(tree, df, "target", gini(2))).selectExpr(
        "int(node) AS node",
        "feature",
        "row_count",
        "bigint(sums[1]) AS positives",
        "impurity AS gini",
        "gain",
    )
    nodes = output.write_table("nodes", nodes)
    feature_gains = (
        nodes.filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(*aliased_columns(gain="sum(gain)"))
    )
    output.write_table("feature_gains", feature_gains)
    return nodes


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored tree on a grid of the first two features, fixing the rest at their means."""
    tree = _load_stored_tree(spark, data_dir)
    grid_features = FEATURES[:2]
    stats = compute_column_statistics(
        read_table(spark, data_dir, "feature_rows"), FEATURES
    )
    axes = (Axis.around(name, stats[name]) for name in grid_features)
    grid_df = plane_mesh(
        spark, *axes, held={name: stats[name].mean for name in FEATURES[2:]}
    )
    return grid_df.selectExpr(
        "i", "j", *grid_features, f"int({tree.prediction()}) AS prediction"
    )
