"""A small dense neural network classifier for the feature table."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import all_finite, text, array_from_columns
from sparkfit.operators.neural.checkpoints import Checkpoint
from sparkfit.operators.neural.networks import DenseNet
from sparkfit.operators.neural.optimiser import Recipe
from sparkfit.operators.neural.scoring import classify
from sparkfit.operators.neural.training import (
    Trainer,
    as_examples,
    history_table,
    shared_layout,
)
from sparkfit.operators.splits import SplitResult, ordered_split
from sparkfit.plans.inputs import load_labelled_features
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.patterns import run_concurrently
from sparkfit.sources.tables import FEATURES

INPUT_FEATURES = FEATURES[:10]
NETWORK = DenseNet((len(INPUT_FEATURES), 128, 128, 2), dropout=0.2)
TRAINING_CONFIG = Recipe(epochs=10, batch_size=32, learning_rate=1e-3)


def _load_train_test_split(spark: SparkSession, data_dir: str) -> SplitResult:
    valid_df = load_labelled_features(spark, data_dir).filter(
        all_finite(INPUT_FEATURES)
    )
    return ordered_split(
        valid_df.selectExpr(
            "row_id", "target", f"{array_from_columns(INPUT_FEATURES)} AS x"
        ),
        "row_id",
    )


def _build_examples(split: SplitResult) -> list[DataFrame]:
    return [
        as_examples(split.part(name), "row_id", "x", "target")
        for name in ("train", "test")
    ]


def dense_net_train_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides
) -> DataFrame:
    """Train on the first 80% of rows ordered by ID, then score all rows.

    Extra keyword arguments override ``TRAINING_CONFIG``.
    """
    out = resolve_output_folder(spark, output_dir, "dense_net_train_evaluate")
    split = _load_train_test_split(spark, data_dir)
    trainer = Trainer(
        NETWORK, replace(TRAINING_CONFIG, **overrides), out / "checkpoints"
    )
    history, final_checkpoint = trainer.fit(*_build_examples(split))
    out.write_table("history", history_table(spark, history, held_out="test"))
    out.report(test_accuracy=history[-1]["val_accuracy"])
    scored_df = classify(split.rows, "x", final_checkpoint.model(np.float64))
    return scored_df.selectExpr("row_id", "split", "target", "prediction", "confidence")


def training_resume_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 4,
    **overrides,
) -> DataFrame:
    """Return the training histories of an uninterrupted run and one resumed from a checkpoint.

    The histories match, showing that a checkpoint captures the full training state.
    """
    out = resolve_output_folder(spark, output_dir, "training_resume_checkpoint")
    train_df, validation_df = _build_examples(_load_train_test_split(spark, data_dir))
    config = replace(TRAINING_CONFIG, **overrides)

    def run_training(run_name: str) -> DataFrame:
        trainer = Trainer(NETWORK, config, out / run_name)
        checkpoint = None
        if run_name == "resumed":
            trainer.fit(train_df, validation_df, pause_after=pause_after, layout=layout)
            checkpoint = Checkpoint.latest(out / run_name)
        history = trainer.fit(
            train_df, validation_df, resume_from=checkpoint, layout=layout
        ).history
        return history_table(spark, history).selectExpr(f"{text(run_name)} AS run", "*")

    with shared_layout(train_df, validation_df, config) as layout:
        return reduce(
            DataFrame.union,
            run_concurrently(spark, run_training, ["straight", "resumed"]),
        )
