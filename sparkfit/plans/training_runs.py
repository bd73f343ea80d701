"""Training curves, early stopping and hyperparameter rankings from batch-level training logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import constant, is_finite, number
from sparkfit.operators.ordering import with_rank
from sparkfit.operators.training_logs import (
    replay_early_stopping,
    compute_epoch_metrics,
    get_latest_records,
)
from sparkfit.runtime.frames import checkpoint_reliably, aliased_columns
from sparkfit.sources.tables import read_table

# Default hyperparameters for runs that do not log them.
DEFAULT_HIDDEN_DIM = 512
DEFAULT_LEARNING_RATE = 0.0003


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch records into loss and accuracy per run and epoch."""
    return compute_epoch_metrics(
        get_latest_records(read_table(spark, data_dir, "training_log"))
    )


def early_stop_epochs(
    spark: SparkSession,
    data_dir: str,
    patience: int = 10,
    margins: Sequence[float] = (0.0, 0.01),
) -> DataFrame:
    """Find the epoch at which early stopping on validation loss or accuracy would end each run."""
    log_df = read_table(spark, data_dir, "training_log").filter("phase = 'val'")
    unpivot_expr = "stack(2, 'loss', FALSE, val_loss, 'accuracy', TRUE, val_accuracy)"
    scores = (
        compute_epoch_metrics(get_latest_records(log_df), ["val"])
        .selectExpr(
            "run_id", "epoch", f"{unpivot_expr} AS (metric, higher_is_better, score)"
        )
        .filter("score IS NOT NULL")
        .selectExpr(
            "*", f"explode({constant(list(margins), 'array<double>')}) AS min_delta"
        )
    )
    group_keys = ["run_id", "metric", "higher_is_better", "min_delta"]
    return replay_early_stopping(scores, group_keys, patience).drop("higher_is_better")


def sweep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (hidden dimension, learning rate) pairs by their runs' mean best validation loss.

    Each run uses its maximum logged value of each hyperparameter, so it is counted only once.
    """
    hyperparam_exprs = {
        "hidden_dim": f"coalesce(max(hidden_dim), {DEFAULT_HIDDEN_DIM})",
        "learning_rate": f"coalesce(max(learning_rate), {number(DEFAULT_LEARNING_RATE)})",
    }
    log_df = read_table(spark, data_dir, "training_log")
    curves = compute_epoch_metrics(
        get_latest_records(log_df.filter("phase = 'val'")), ["val"]
    )
    best_losses = (
        curves.filter(is_finite("val_loss"))
        .groupBy("run_id")
        .agg(*aliased_columns(loss="min(val_loss)"))
    )
    runs = (
        log_df.groupBy("run_id")
        .agg(*aliased_columns(**hyperparam_exprs))
        .join(best_losses, "run_id", "left")
    )
    leaderboard = runs.groupBy(*hyperparam_exprs).agg(
        *aliased_columns(
            runs="count(*)",
            scored_runs="count(loss)",
            mean_best_loss="avg(loss)",
            best_loss="min(loss)",
            best_run_id="min(IF(loss IS NULL, NULL, struct(loss, run_id))).run_id",
            unscored="count(loss) = 0",
        )
    )
    ranked_df = with_rank(
        checkpoint_reliably(leaderboard),
        [],
        ["unscored", "mean_best_loss", *hyperparam_exprs],
        "place",
    )
    return ranked_df.selectExpr("*", "int(place + 1) AS rank").drop("unscored", "place")
