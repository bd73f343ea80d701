"""Income prediction from raw census records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import text
from sparkfit.operators.features import RankEncoder
from sparkfit.operators.metrics import accuracy
from sparkfit.operators.splits import holdout_split
from sparkfit.operators.trees.binned_ensembles import BoostedTrees, RandomForest
from sparkfit.operators.trees.ensembles import (
    Candidate,
    fit_candidates,
    save_tree,
    score_candidates,
)
from sparkfit.plans.inputs import (
    CENSUS_COLUMNS,
    CENSUS_FIELDS,
    HIGH_INCOME,
    load_census_records,
)
from sparkfit.runtime.folders import Folder, resolve_output_folder
from sparkfit.runtime.frames import collect_bounded, staged
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.tables import read_table

PREDICTORS = CENSUS_COLUMNS[:-1]
SEED = 42
# Exclusive upper bound on candidate thresholds per feature. This covers all distinct values except
# for fnlwgt and the capital columns, which use quantile bins (from a seeded sample in MLlib).
MAX_BINS = 128


def _load_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize complete, typed census records so later passes do not reparse them."""
    records_df = load_census_records(spark, data_dir).filter("status = 'complete'")
    return staged(records_df.selectExpr("line_id", *CENSUS_COLUMNS))


def census_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each column by its sorted distinct values, scaling numeric columns to [0, 1]."""
    records_df = _load_complete_records(spark, data_dir)
    encoder_model = RankEncoder(CENSUS_COLUMNS).fit(records_df)
    encoded_exprs = (
        (
            f"{field.name} / {max(encoder_model.distinct[field.name] - 1, 1)} AS {field.name}"
            if field.data_type == "int"
            else f"int({field.name}) AS {field.name}"
        )
        for field in CENSUS_FIELDS
    )
    return encoder_model.transform(records_df).selectExpr("line_id", *encoded_exprs)


def _compare_candidates(
    data_dir: str, candidates: Sequence[Candidate], max_bins: int, out: Folder
) -> tuple[DataFrame, list[Candidate]]:
    """Fit candidates on 70% of the complete records, score all rows, and report test accuracy."""
    records_df = _load_complete_records(out.spark, data_dir)
    split = holdout_split(records_df, "line_id", 0.3, SEED)
    label_expr = f"int(income = {text(HIGH_INCOME)}) AS label"
    encoded_df = RankEncoder(PREDICTORS).fit(records_df).transform(split.rows)
    encoded_df = staged(
        encoded_df.selectExpr("line_id", "split", label_expr, *PREDICTORS)
    )
    train_df = encoded_df.filter("split = 'train'")
    train_count = split.sizes["train"]
    fitted = fit_candidates(
        train_df, PREDICTORS, "line_id", candidates, train_count, max_bins
    )
    scored_df = out.write_table(
        "predictions", score_candidates(encoded_df, PREDICTORS, fitted)
    )

    accuracy_df = accuracy(
        scored_df.filter("split = 'test'"), "label", by=list(fitted[0].settings)
    )
    line_count = read_table(out.spark, data_dir, "census_lines").count()
    out.report(
        dropped_lines=line_count - sum(split.sizes.values()),
        test=collect_bounded(accuracy_df, len(fitted), "models").to_pylist(),
    )
    return scored_df, fitted


def census_decision_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (5, 10, 15),
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Predict income with Gini decision trees of several depths, and write each tree's nodes."""
    out = resolve_output_folder(spark, output_dir, "census_decision_trees")
    candidates = [
        Candidate(
            {"max_depth": depth},
            DecisionTreeClassifier(maxDepth=depth, maxBins=max_bins, seed=SEED),
        )
        for depth in depths
    ]
    scored_df, fitted = _compare_candidates(data_dir, candidates, max_bins, out)

    def write_nodes(candidate: Candidate) -> None:
        name = f"max_depth={candidate.settings['max_depth']}"
        nodes_df = save_tree(candidate.classifier, PREDICTORS, out / "models" / name)
        out.write_table(f"nodes/{name}", nodes_df)

    run_concurrently(spark, write_nodes, fitted)
    return scored_df


def census_random_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Sequence[tuple[int, int, int]] = (
        (100, 5, 10),
        (50, 5, 10),
        (100, 10, 10),
        (50, 10, 10),
        (100, 10, 5),
    ),
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Predict income with a random forest for each (trees, depth, features per split) setting."""
    candidates = [
        Candidate(
            {"trees": num_trees, "max_depth": depth, "max_features": max_features},
            RandomForest(
                num_trees, max_depth=depth, max_features=max_features, seed=SEED
            ),
        )
        for num_trees, depth, max_features in settings
    ]
    out = resolve_output_folder(spark, output_dir, "census_random_forests")
    return _compare_candidates(data_dir, candidates, max_bins, out)[0]


def census_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Sequence[tuple[float, int]] = (
        (0.1, 5),
        (0.1, 10),
        (0.01, 10),
        (0.5, 10),
    ),
    trees: int = 100,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Predict income with logistic-loss boosted trees for each (learning rate, depth) setting.

    The first tree provides the initial score with weight 1. Later trees use the learning rate.
    """
    candidates = [
        Candidate(
            {"learning_rate": float(learning_rate), "max_depth": depth},
            BoostedTrees(rounds=trees, rate=learning_rate, max_depth=depth),
        )
        for learning_rate, depth in settings
    ]
    out = resolve_output_folder(spark, output_dir, "census_boosted_trees")
    return _compare_candidates(data_dir, candidates, max_bins, out)[0]
