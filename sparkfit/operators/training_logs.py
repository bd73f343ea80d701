"""Analysis of batch-level logs from multiple training runs.

A log has one record per run_id, epoch, phase and batch_no, with batch_rows, loss and correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkfit.functions.expressions import is_finite, number, text
from sparkfit.runtime.frames import checkpoint_reliably, aliased_columns
from sparkfit.runtime.patterns import iter_waves

RECORD_KEY = ("run_id", "epoch", "phase", "batch_no")
# Scores within this tolerance are treated as equal, so batch summation order does not matter.
SCORE_TOLERANCE = 1e-12
EPOCHS_PER_BLOCK = 100_000


def get_latest_records(log_df: DataFrame, *config_columns: str) -> DataFrame:
    """Deduplicate to the latest record per batch, so a resumed run supersedes its earlier records.

    This is an aggregation, so it combines map-side and also runs on a stream in update mode.
    """
    latest_record = "max(struct(logged_at, log_id, batch_rows, loss, correct))"
    keys = [*RECORD_KEY, *config_columns]
    latest_df = log_df.groupBy(*keys).agg(*aliased_columns(record=latest_record))
    return latest_df.selectExpr(
        *keys, "record.batch_rows", "record.loss", "record.correct"
    )


def _scores(condition: str, prefix: str) -> dict[str, str]:
    n_rows = f"IF({condition}, bigint(batch_rows), NULL)"
    return {
        f"{prefix}rows": f"coalesce(sum({n_rows}), 0)",
        f"{prefix}loss": f"try_divide(sum({n_rows} * loss), sum(IF(loss IS NULL, NULL, {n_rows})))",
        f"{prefix}accuracy": f"try_divide(sum(IF({condition}, correct, NULL)), sum({n_rows}))",
    }


def compute_epoch_metrics(
    records_df: DataFrame, phases: Sequence[str] = ("train", "val")
) -> DataFrame:
    """Compute ``<phase>_rows`` and row-weighted ``_loss`` and ``_accuracy`` per run and epoch."""
    agg_exprs = {}
    for phase in phases:
        agg_exprs |= _scores(f"phase = {text(phase)}", f"{phase}_")
    return records_df.groupBy("run_id", "epoch").agg(*aliased_columns(**agg_exprs))


def best_epochs(
    metrics_df: DataFrame, block_epochs: int = EPOCHS_PER_BLOCK
) -> DataFrame:
    """Return each run's epoch count, lowest finite ``best_val_loss`` and earliest ``best_epoch``.

    Epochs are pre-aggregated in blocks, keeping only the losses tied for each block's minimum.
    """
    tolerance = number(SCORE_TOLERANCE)
    block_window = f"OVER (PARTITION BY run_id, epoch DIV {block_epochs})"
    return (
        metrics_df.selectExpr(
            "*", f"IF({is_finite('val_loss')}, val_loss, NULL) AS loss"
        )
        .selectExpr(
            "*",
            f"IF(loss <= min(loss) {block_window} + {tolerance}, loss, NULL) AS contender",
        )
        .groupBy("run_id", "contender")
        .agg(*aliased_columns(epochs="count(*)", first_epoch="min(epoch)"))
        .selectExpr("*", "min(contender) OVER (PARTITION BY run_id) AS least")
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                epochs="sum(epochs)",
                best_epoch=f"min(IF(contender <= least + {tolerance}, first_epoch, NULL))",
                best_val_loss="min(contender)",
            )
        )
    )


def replay_early_stopping(
    scores_df: DataFrame,
    keys: Sequence[str],
    patience: int = 10,
    block_epochs: int = EPOCHS_PER_BLOCK,
) -> DataFrame:
    """Simulate early stopping and return best_epoch, best_score and stop_epoch per key.

    ``scores_df`` has the non-null ``keys``, which include ``min_delta`` and ``higher_is_better``,
    and a 0-based ``epoch`` with its ``score``. An epoch becomes the best if it improves on the best
    score by more than ``min_delta``; comparisons with NaN never count as an improvement. A curve
    stops after ``patience`` consecutive epochs without improvement.

    Because of ``min_delta``, the best score is not a running minimum, so each curve is reduced in
    epoch order. Each iteration handles at most ``block_epochs`` epochs and carries state forward.
    """
    improvement = "IF(higher_is_better, next.score - walk.best_score, walk.best_score - next.score)"
    merge_expr = f"""CASE
        WHEN walk.stop_epoch IS NOT NULL THEN walk
        WHEN walk IS NULL OR nanvl({improvement}, 0) > min_delta + {number(SCORE_TOLERANCE)}
        THEN struct(next.epoch AS best_epoch, next.score AS best_score, 0 AS stale,
                    int(NULL) AS stop_epoch)
        ELSE struct(walk.best_epoch AS best_epoch, walk.best_score AS best_score,
                    walk.stale + 1 AS stale,
                    IF(walk.stale + 1 >= {patience}, next.epoch, NULL) AS stop_epoch) END"""
    next_state = f"coalesce(aggregate(stretch, state, (walk, next) -> {merge_expr}), state) AS state"
    initial_state = "CAST(NULL AS struct<best_epoch int, best_score double, stale int, stop_epoch int>)"

    blocks_df = checkpoint_reliably(
        scores_df.groupBy(
            *keys, *aliased_columns(block=f"epoch DIV {block_epochs}")
        ).agg(
            *aliased_columns(stretch="sort_array(collect_list(struct(epoch, score)))")
        )
    )
    last_block = blocks_df.selectExpr("max(block)").first()[0] or 0
    state_df = None
    for block_df in iter_waves(blocks_df, "block", last_block + 1):
        if state_df is None:
            state_df = block_df.selectExpr("*", f"{initial_state} AS state")
        else:
            state_df = block_df.join(state_df, list(keys), "full")
        state_df = state_df.selectExpr(*keys, next_state)
        if last_block:
            state_df = checkpoint_reliably(state_df)
    return state_df.selectExpr(
        *keys, "state.best_epoch", "state.best_score", "state.stop_epoch"
    )
