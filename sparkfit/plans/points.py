"""Decision tree and boosting jobs for the point datasets, with decision regions and curves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import text
from sparkfit.functions.scores import is_positive, sign
from sparkfit.operators.mesh import Axis, line_mesh, plane_mesh
from sparkfit.operators.metrics import accuracy
from sparkfit.operators.statistics import compute_column_statistics
from sparkfit.operators.trees.criteria import entropy, gini
from sparkfit.operators.trees.growing import TreeGrower
from sparkfit.operators.trees.histogram_boosting import HistogramBooster
from sparkfit.operators.trees.median import MedianTreeGrower
from sparkfit.operators.trees.tree import Tree
from sparkfit.plans.inputs import point_records
from sparkfit.runtime.folders import Folder, resolve_output_folder
from sparkfit.runtime.frames import checkpoint_reliably
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.tables import read_table

CLASSIFICATION_FEATURES = ["x0", "x1"]
REGRESSION_FEATURES = ["x"]
UNIT_INTERVAL = Axis("x", 0.0, 1.0, 0.001)
ENSEMBLE_SIZES = (1, 5, 10, 20, 50, 100)


class _PointDatasets(NamedTuple):
    everything: DataFrame
    train: DataFrame

    def with_label(self, label_expr: str) -> _PointDatasets:
        return _PointDatasets(
            *(df.selectExpr("*", f"{label_expr} AS label") for df in self)
        )


def _load_points(
    data_dir: str, prefix: str, columns: Sequence[str], out: Folder
) -> _PointDatasets:
    """Parse and checkpoint the ``cls`` or ``reg`` files, and report the dropped line count."""
    file_filter = f"source_file IN ('{prefix}_train', '{prefix}_test')"
    feature_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(columns)
    )
    records_df = point_records(out.spark, data_dir).filter(
        f"{file_filter} AND well_formed"
    )
    points_df = checkpoint_reliably(
        records_df.selectExpr("line_id", "source_file", *feature_exprs, "y")
    )
    lines_df = read_table(out.spark, data_dir, "point_lines").filter(file_filter)
    out.report(dropped_lines=lines_df.count() - points_df.count())
    return _PointDatasets(
        points_df, points_df.filter(f"source_file = '{prefix}_train'")
    )


def _build_mesh_grid(train_df: DataFrame) -> DataFrame:
    stats = compute_column_statistics(train_df, CLASSIFICATION_FEATURES)
    return plane_mesh(
        train_df.sparkSession,
        *(Axis.around(name, stats[name]) for name in CLASSIFICATION_FEATURES),
    )


def _predict_by_depth(tree: Tree, max_depth: int, df: DataFrame) -> DataFrame:
    """Return one prediction row per input row for each pruning depth from 1 to ``max_depth``."""
    predictions_sql = ", ".join(
        f"struct({depth} AS max_depth, {tree.pruned(depth).prediction()} AS prediction)"
        for depth in range(1, max_depth + 1)
    )
    scored_df = df.selectExpr("*", f"inline(array({predictions_sql}))")
    return scored_df.selectExpr("max_depth", *df.columns, "prediction")


def gini_tree_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
) -> DataFrame:
    """Compute the decision regions of exact Gini trees at each depth up to ``max_depth``."""
    out = resolve_output_folder(spark, output_dir, "gini_tree_regions")
    train_df = (
        _load_points(data_dir, "cls", CLASSIFICATION_FEATURES, out)
        .with_label(is_positive("y"))
        .train
    )
    tree = TreeGrower(gini(2), max_depth).grow(
        train_df, CLASSIFICATION_FEATURES, "label"
    )
    out.write_json("tree.json", tree.describe())
    regions_df = _predict_by_depth(tree, max_depth, _build_mesh_grid(train_df))
    regions_df = regions_df.withColumn("prediction", regions_df.prediction.cast("int"))
    return out.write_table("regions", regions_df)


def tree_depth_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
) -> DataFrame:
    """Compare the training and test accuracy of Gini and entropy trees at each depth."""
    out = resolve_output_folder(spark, output_dir, "tree_depth_sweep")
    datasets = _load_points(data_dir, "cls", CLASSIFICATION_FEATURES, out).with_label(
        is_positive("y")
    )
    criteria = {"gini": gini(2), "entropy": entropy(2)}

    def evaluate_criterion(name: str) -> DataFrame:
        tree = TreeGrower(criteria[name], max_depth).grow(
            datasets.train, CLASSIFICATION_FEATURES, "label"
        )
        scored_df = _predict_by_depth(tree, max_depth, datasets.everything)
        accuracy_df = accuracy(scored_df, "label", by=["max_depth", "source_file"])
        return accuracy_df.selectExpr(f"{text(name)} AS criterion", "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, evaluate_criterion, list(criteria))
    )


def median_tree_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
) -> DataFrame:
    """Fit regression curves with absolute-error trees at each depth up to ``max_depth``."""
    out = resolve_output_folder(spark, output_dir, "median_tree_curves")
    datasets = _load_points(data_dir, "reg", REGRESSION_FEATURES, out)
    tree = MedianTreeGrower(max_depth).grow(datasets.train, REGRESSION_FEATURES, "y")
    out.write_json("tree.json", tree.describe())
    out.write_table(
        "curves", _predict_by_depth(tree, max_depth, line_mesh(spark, UNIT_INTERVAL))
    )
    return _predict_by_depth(tree, max_depth, datasets.everything)


def _predict_boosted_classes(
    datasets: _PointDatasets,
    label_col: str,
    booster: HistogramBooster,
    sizes: Sequence[int],
    out: Folder,
) -> DataFrame:
    ensemble = booster.fit(datasets.train, CLASSIFICATION_FEATURES, label_col)
    out.write_json("ensemble.json", ensemble.describe())
    prediction_expr = f"{sign('score')} AS prediction"
    regions_df = ensemble.staged_scores(_build_mesh_grid(datasets.train), sizes)
    out.write_table("regions", regions_df.selectExpr("*", prediction_expr))
    return ensemble.staged_scores(datasets.everything, sizes).selectExpr(
        "rounds", "line_id", "source_file", label_col, "score", prediction_expr
    )


def boosting_squared_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = ENSEMBLE_SIZES,
) -> DataFrame:
    """Boost depth-2 trees with squared loss and classify by score sign at each ensemble size."""
    out = resolve_output_folder(spark, output_dir, "boosting_squared_classifier")
    booster = HistogramBooster("squared", max(sizes), max_depth=2)
    return _predict_boosted_classes(
        _load_points(data_dir, "cls", CLASSIFICATION_FEATURES, out),
        "y",
        booster,
        sizes,
        out,
    )


def boosting_logistic_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = ENSEMBLE_SIZES,
) -> DataFrame:
    """Boost depth-3 trees with logistic loss and classify by score sign at each ensemble size."""
    out = resolve_output_folder(spark, output_dir, "boosting_logistic_classifier")
    datasets = _load_points(data_dir, "cls", CLASSIFICATION_FEATURES, out).with_label(
        "IF(y > 0, 1, -1)"
    )
    booster = HistogramBooster("logistic", max(sizes), max_depth=3)
    return _predict_boosted_classes(datasets, "label", booster, sizes, out)


def boosting_regression_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = ENSEMBLE_SIZES,
) -> DataFrame:
    """Boost depth-2 regression trees with squared loss and predict at each ensemble size."""
    out = resolve_output_folder(spark, output_dir, "boosting_regression_curves")
    datasets = _load_points(data_dir, "reg", REGRESSION_FEATURES, out)
    ensemble = HistogramBooster("squared", max(sizes), max_depth=2).fit(
        datasets.train, REGRESSION_FEATURES, "y"
    )
    out.write_json("ensemble.json", ensemble.describe())
    out.write_table(
        "curves", ensemble.staged_scores(line_mesh(spark, UNIT_INTERVAL), sizes)
    )
    return ensemble.staged_scores(datasets.everything, sizes)
