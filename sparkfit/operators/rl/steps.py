"""Build transitions and episode summaries from raw step logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkfit.operators.bins import Binning
from sparkfit.operators.ordering import (
    split_by_range_boundaries,
    with_prefix_sums,
    with_rank,
)
from sparkfit.runtime.frames import checkpoint_reliably, aliased_columns

STEP_KEY = ("episode_id", "t")
# The chronological order of a run's steps, even when its episodes overlap in time.
REPLAY_ORDER = ("logged_at", "episode_id", "t")
TRANSITION_COLUMNS = ("state", "action", "reward", "next_state")


def deduplicate_steps(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct steps with the given columns or SQL expressions. Duplicates must be exact."""
    return log_df.selectExpr(*STEP_KEY, *columns).distinct()


def with_next_action(
    log_df: DataFrame, step_columns: Sequence[str], episode_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate steps and add ``next_action``: the action at t + 1, or null if it is missing.

    Each row is emitted under both its own step key and the previous one. A single aggregation on
    that key then removes duplicates and pairs consecutive steps, regardless of episode length.
    """
    current_step_aggs = {
        column: f"max(IF(back = 0, {column}, NULL))" for column in step_columns
    }
    return (
        log_df.selectExpr("*", "explode(array(0, 1)) AS back")
        .groupBy("episode_id", *aliased_columns(t="t - back"), *episode_columns)
        .agg(
            *aliased_columns(
                **current_step_aggs,
                next_action="max(IF(back = 1, action, NULL))",
                nearest="min(back)",
            )
        )
        .filter("nearest = 0")
        .drop("nearest")
    )


def transitions(log_df: DataFrame) -> DataFrame:
    """Return distinct steps with their index in the run and the count of episodes finished earlier.

    A short run is shuffled once, and a single task pairs and numbers its steps. For a long run,
    both operations are distributed across many tasks.
    """
    flagged_df = log_df.selectExpr("*", "done OR truncated AS ends_episode")
    short_runs, long_runs = split_by_range_boundaries(
        flagged_df, "run_id", REPLAY_ORDER
    )
    return _pair_and_number_steps(*short_runs).unionByName(
        _pair_and_number_steps(*long_runs)
    )


def _pair_and_number_steps(flagged_df: DataFrame, boundaries: Binning) -> DataFrame:
    steps_df = with_next_action(
        flagged_df, [*TRANSITION_COLUMNS, "ends_episode", "logged_at"], ["run_id"]
    )
    counters = {"step_no": "1", "episodes_finished": "int(ends_episode)"}
    return with_prefix_sums(
        steps_df, ["run_id"], REPLAY_ORDER, counters, cuts=boundaries
    ).selectExpr(
        *STEP_KEY,
        "run_id",
        *counters,
        *TRANSITION_COLUMNS,
        "IF(ends_episode, NULL, next_action) AS next_action",
        "ends_episode",
    )


def aggregate_episodes(log_df: DataFrame, *episode_columns: str) -> DataFrame:
    """Compute steps, lost_steps, total_reward, started_at and outcome for each episode.

    The outcome is ``done``, ``truncated`` or ``open``.
    """
    steps_df = deduplicate_steps(
        log_df, *episode_columns, "reward", "done", "truncated", "logged_at"
    )
    return steps_df.groupBy("episode_id", *episode_columns).agg(
        *aliased_columns(
            steps="count(*)",
            lost_steps="max(t) + 1L - count(*)",
            total_reward="sum(reward)",
            started_at="min(logged_at)",
            outcome="CASE WHEN max(done) THEN 'done' WHEN max(truncated) THEN 'truncated' "
            "ELSE 'open' END",
        )
    )


def compute_learning_curves(log_df: DataFrame) -> DataFrame:
    """Return ``aggregate_episodes`` plus ``episode_no``, the start-time rank per run and phase."""
    episodes_df = checkpoint_reliably(aggregate_episodes(log_df, "run_id", "phase"))
    return with_rank(
        episodes_df, ["run_id", "phase"], ["started_at", "episode_id"], "episode_no"
    )
