"""Fit and compare binned tree classifiers: decision trees, random forests and boosted trees."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkfit.functions.expressions import constant, number, quoted, array_from_columns
from sparkfit.operators.trees.binned import compute_bin_edges, to_blocks
from sparkfit.operators.trees.binned_ensembles import (
    BinnedModel,
    BoostedTrees,
    RandomForest,
)
from sparkfit.runtime.folders import Folder, get_shared_root
from sparkfit.runtime.frames import MAX_TASK_ROWS, MIN_TASK_ROWS, cached, task_count
from sparkfit.runtime.patterns import replace_column, run_concurrently

SMALL_TABLE_TASKS = 8


class Candidate(NamedTuple):
    """A binary classifier and the numeric hyperparameters that identify it in the results."""

    settings: Mapping[str, int | float]
    classifier: Estimator | RandomForest | BoostedTrees | Model | BinnedModel


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(expr(array_from_columns(features)))
    )


def fit_candidates(
    train: DataFrame,
    features: Sequence[str],
    id_column: str,
    candidates: Sequence[Candidate],
    row_count: int,
    max_bins: int = 32,
) -> list[Candidate]:
    """Fit all candidates together on one cached copy of the training data.

    The target column is ``label``. Candidates must be either all MLlib estimators, or all ensembles
    of the same type, which use ``max_bins`` bins per feature.
    """
    classifiers = [candidate.classifier for candidate in candidates]
    if all(isinstance(classifier, Estimator) for classifier in classifiers):
        return _fit_estimators(train, features, id_column, candidates, row_count)
    ensemble_type, *other_types = set(map(type, classifiers))
    if other_types:
        raise ValueError("the candidates must be of one kind")
    if row_count == 0:
        raise ValueError("there are no rows to fit on")
    get_shared_root(train.sparkSession)
    edges = compute_bin_edges(train, features, max_bins)
    num_partitions = task_count(
        train.sparkSession, row_count, ensemble_type.min_task_rows
    )
    ensembles = ensemble_type.fit_all(
        classifiers, to_blocks(train, features, id_column, edges, num_partitions), edges
    )
    return [
        Candidate(settings, BinnedModel(classifier, edges, trees))
        for (settings, classifier), trees in zip(candidates, ensembles)
    ]


def _fit_estimators(
    train: DataFrame,
    features: Sequence[str],
    id_column: str,
    candidates: Sequence[Candidate],
    row_count: int,
) -> list[Candidate]:
    """Fit MLlib estimators concurrently.

    MLlib's bagging and binning depend on partitioning and row order. For reproducibility, the data
    is repartitioned and sorted by id, with a partition count based on row count, not cluster size.
    """
    spark = train.sparkSession
    get_shared_root(spark)
    num_partitions = max(
        min(SMALL_TABLE_TASKS, math.ceil(row_count / MIN_TASK_ROWS)),
        math.ceil(row_count / MAX_TASK_ROWS),
    )
    sorted_df = train.repartition(
        num_partitions, quoted(id_column)
    ).sortWithinPartitions(quoted(id_column))
    with cached(
        _assemble_features(sorted_df, features).select("features", "label")
    ) as assembled_df:
        assembled_df.count()
        return run_concurrently(
            spark,
            lambda c: Candidate(c.settings, c.classifier.fit(assembled_df)),
            candidates,
        )


def _with_probabilities(
    df: DataFrame, features: Sequence[str], models: Mapping[str, Model | BinnedModel]
) -> DataFrame:
    """Add a class 1 probability column for each model, named by its key in ``models``."""
    if all(isinstance(model, BinnedModel) for model in models.values()):
        return replace_column(
            df.selectExpr("*", f"{array_from_columns(features)} AS _x").drop(*features),
            "_x",
            ", ".join(f"{name} double" for name in models),
            lambda vectors: [
                pa.array(model.chances(vectors)) for model in models.values()
            ],
        )
    scored_df = _assemble_features(df, features)
    for name, model in models.items():
        param_map = {
            model.probabilityCol: name,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        scored_df = model.transform(scored_df, param_map).withColumn(
            name, vector_to_array(name)[1]
        )
    return scored_df


def score_candidates(
    df: DataFrame, features: Sequence[str], candidates: Sequence[Candidate]
) -> DataFrame:
    """Score all fitted candidates in a single scan, returning one row per input row and model.

    The output contains the model's settings, the non-feature input columns, ``probability`` (of
    class 1) and ``prediction``.
    """
    passthrough_cols = [
        quoted(column) for column in df.columns if column not in features
    ]
    models = {
        f"_chance_{i}": candidate.classifier for i, candidate in enumerate(candidates)
    }
    scored_df = _with_probabilities(df, features, models)
    result_structs = []
    for name, (settings, _) in zip(models, candidates):
        setting_exprs = (
            f"{v if isinstance(v, int) else number(v)} AS {k}"
            for k, v in settings.items()
        )
        result_structs.append(
            f"struct({', '.join(setting_exprs)}, {name} AS probability)"
        )
    return scored_df.selectExpr(
        *passthrough_cols, f"inline(array({', '.join(result_structs)}))"
    ).selectExpr(
        *candidates[0].settings,
        *passthrough_cols,
        "probability",
        "int(probability > 0.5) AS prediction",
    )


def save_tree(
    model: DecisionTreeClassificationModel, features: Sequence[str], folder: Folder
) -> DataFrame:
    """Save a tree in MLlib's format and return its nodes as a human-readable DataFrame."""
    model.save(folder.path)
    feature_sql = (
        f"get({constant(list(features), 'array<string>')}, split.featureIndex)"
    )
    return folder.spark.read.parquet((folder / "data").path).selectExpr(
        "id AS node",
        "nullif(leftChild, -1) AS left_child",
        "nullif(rightChild, -1) AS right_child",
        f"{feature_sql} AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "rawCount AS row_count",
        "CAST(impurityStats AS array<bigint>) AS class_counts",
        "impurity",
        "IF(leftChild < 0, NULL, gain * rawCount) AS gain",
        "int(prediction) AS prediction",
    )
