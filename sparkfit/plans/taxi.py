"""Tabular reinforcement learning jobs over logs from taxi agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import number, text
from sparkfit.operators.rl.policies import (
    EpsilonGreedy,
    TabularTask,
    select_greedy_actions,
    policy_values,
)
from sparkfit.operators.rl.replay import Replay
from sparkfit.operators.rl.steps import (
    aggregate_episodes,
    compute_learning_curves,
    transitions,
)
from sparkfit.operators.rl.values import ValueSolver
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.runtime.frames import aliased_columns
from sparkfit.sources.tables import read_table

TAXI_TASK = TabularTask(states=500, actions=6, horizon=200)
# Converged Q-values within this tolerance of their state's maximum are treated as ties.
CONVERGENCE_TOLERANCE = 1e-6


def training_steps_filter(learner: str) -> str:
    """Return a SQL predicate that selects the training steps of the given learner type."""
    return f"learner = {text(learner)} AND phase = 'train'"


def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the step log to ordered transitions with the next action and an end-of-episode flag."""
    return transitions(read_table(spark, data_dir, "taxi_steps"))


def episode_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's learning curve: total reward per episode, in episode order."""
    return compute_learning_curves(
        read_table(spark, data_dir, "taxi_steps")
    ).selectExpr(
        "episode_id",
        "run_id",
        "phase",
        "episode_no",
        "steps",
        "lost_steps",
        "total_reward",
        "outcome",
    )


def learning_rate_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rewards of completed evaluation episodes by learner and learning rate.

    Each run uses its maximum logged learning rate, so null values cannot split it across groups.
    """
    log_df = read_table(spark, data_dir, "taxi_steps")
    rate_expr = f"coalesce(max(learning_rate), {number(Replay.default_rate)})"
    rates = log_df.groupBy("run_id").agg(*aliased_columns(learning_rate=rate_expr))
    episodes = aggregate_episodes(log_df.filter("phase = 'eval'"), "run_id", "learner")
    runs = episodes.filter("outcome != 'open'").groupBy("run_id", "learner")
    runs = runs.agg(
        *aliased_columns(finished="count(*)", reward="sum(total_reward)")
    ).join(rates, "run_id")
    return runs.groupBy("learner", "learning_rate").agg(
        *aliased_columns(
            runs="count(*)",
            episodes="sum(finished)",
            total_reward="sum(reward)",
            avg_reward="sum(reward) / sum(finished)",
        )
    )


def _replay_q_tables(log_df: DataFrame, learner: str) -> DataFrame:
    return Replay(learner, TAXI_TASK.actions).q_tables(
        log_df.filter(training_steps_filter(learner))
    )


def _run_replay_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: str
) -> DataFrame:
    output = resolve_output_folder(spark, output_dir, f"{learner}_replay")
    log_df = read_table(spark, data_dir, "taxi_steps")
    episodes = aggregate_episodes(
        log_df.filter(training_steps_filter(learner)), "run_id"
    )
    output.write_table("episode_rewards", episodes)
    return output.write_table("q_tables", _replay_q_tables(log_df, learner))


def q_learning_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each Q-learning run's Q-table by replaying its training steps in order."""
    return _run_replay_job(spark, data_dir, output_dir, "q_learning")


def sarsa_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each SARSA run's Q-table by replaying its training steps in order."""
    return _run_replay_job(spark, data_dir, output_dir, "sarsa")


def greedy_policy(
    spark: SparkSession, data_dir: str, learner: str = "q_learning"
) -> DataFrame:
    """Return the final greedy action per run and visited state for the given learner."""
    q_tables = _replay_q_tables(read_table(spark, data_dir, "taxi_steps"), learner)
    return select_greedy_actions(
        q_tables, TAXI_TASK.actions, by=["run_id"], untried=0.0
    )


def greedy_policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the return of each Q-learning run's greedy policy from all logged transitions."""
    log_df = read_table(spark, data_dir, "taxi_steps")
    return policy_values(greedy_policy(spark, data_dir), log_df, TAXI_TASK)


def sarsa_policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the return of each SARSA run's greedy policy from all logged transitions."""
    log_df = read_table(spark, data_dir, "taxi_steps")
    return policy_values(greedy_policy(spark, data_dir, "sarsa"), log_df, TAXI_TASK)


def offline_q_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a single optimal Q-table from the pooled steps of all runs."""
    q_values = ValueSolver().optimal_values(read_table(spark, data_dir, "taxi_steps"))
    state_window = "OVER (PARTITION BY state)"
    is_near_max = f"q >= max(q) {state_window} - {number(CONVERGENCE_TOLERANCE)}"
    return q_values.selectExpr(
        "*", f"IF({is_near_max}, action, NULL) AS contender"
    ).selectExpr(
        *q_values.columns, f"action = min(contender) {state_window} AS is_best"
    )


def offline_sarsa_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Q-values of each learner type's behaviour policy from its training steps."""
    log_df = read_table(spark, data_dir, "taxi_steps").filter("phase = 'train'")
    return ValueSolver().behaviour_values(log_df, by=["learner"])


def epsilon_greedy_assign(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign an action to each training step using an epsilon-greedy policy with epsilon decay."""
    log_df = read_table(spark, data_dir, "taxi_steps")
    q_values = ValueSolver().optimal_values(log_df)
    policy = select_greedy_actions(
        q_values, TAXI_TASK.actions, tolerance=CONVERGENCE_TOLERANCE
    )
    return EpsilonGreedy(TAXI_TASK, seed=seed).assign(
        log_df.filter("phase = 'train'"), policy
    )
