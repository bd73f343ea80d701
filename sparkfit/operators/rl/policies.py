"""Greedy and epsilon-greedy policies from action values, and greedy policy evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.draws import uniform
from sparkfit.functions.expressions import number
from sparkfit.operators.ordering import with_rank
from sparkfit.operators.rl.steps import TRANSITION_COLUMNS, STEP_KEY, deduplicate_steps
from sparkfit.runtime.frames import (
    broadcast_if_small,
    collect_bounded,
    checkpoint_reliably,
    aliased_columns,
)
from sparkfit.runtime.patterns import replace_column

# Episodes are joined to their steps in blocks of this size, so long episodes do not skew the join.
JOIN_BLOCK_STEPS = 65_536
MAX_MODEL_OUTCOMES = 10_000_000


@dataclass(frozen=True)
class TabularTask:
    """A tabular task with 0-indexed states and actions and a maximum episode length."""

    states: int
    actions: int
    horizon: int


def select_greedy_actions(
    q_values_df: DataFrame,
    num_actions: int,
    by: Sequence[str] = (),
    untried: float | None = None,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the greedy ``action``, its ``value`` and a ``tried`` flag per ``by`` group and state.

    Ties within ``tolerance`` of the best value are broken by the lowest action index. An action
    with no row defaults to the value ``untried``, or is excluded if that is None.
    """
    pivot_exprs = {
        f"q{action}": f"max(IF(action = {action}, q, NULL))"
        for action in range(num_actions)
    }
    filled_exprs = [f"coalesce({name}, {number(untried)})" for name in pivot_exprs]
    when_clauses = " ".join(
        f"WHEN {q} >= value - {number(tolerance)} THEN {action}"
        for action, q in enumerate(filled_exprs)
    )
    was_tried = f"array({', '.join(pivot_exprs)})[action] IS NOT NULL"
    return (
        q_values_df.groupBy(*by, "state")
        .agg(*aliased_columns(**pivot_exprs))
        .selectExpr("*", f"array_max(array({', '.join(filled_exprs)})) AS value")
        .selectExpr("*", f"CASE {when_clauses} END AS action")
        .selectExpr(*by, "state", "action", "value", f"{was_tried} AS tried")
    )


@dataclass(frozen=True)
class EpsilonGreedy:
    """Epsilon-greedy exploration with step decay.

    Epsilon is multiplied by ``decay`` after episodes 0, ``every``, 2 * ``every``, and so on.
    """

    task: TabularTask
    start: float = 1.0
    decay: float = 0.99
    every: int = 10
    seed: int = 42

    def assign(self, log_df: DataFrame, policy_df: DataFrame) -> DataFrame:
        """Assign a new action to every logged step, given a policy with one action per state.

        Returns a row per step with episode_no, epsilon, greedy_action, explored and assigned_action.
        """
        block_expr = f"t DIV {JOIN_BLOCK_STEPS}"
        episodes_df = log_df.groupBy("episode_id", "run_id").agg(
            *aliased_columns(
                started_at="min(logged_at)", last_block=f"max({block_expr})"
            )
        )
        ranked_df = with_rank(
            checkpoint_reliably(episodes_df), ["run_id"], ["started_at", "episode_id"]
        )
        blocks_df = ranked_df.selectExpr(
            "episode_id",
            "explode(sequence(0L, last_block)) AS block",
            "rank AS episode_no",
        )
        greedy_df = policy_df.selectExpr("state", "action AS greedy_action")
        num_decays = f"ceil(episode_no / {self.every})"
        epsilon = f"{number(self.start)} * pow({number(self.decay)}, {num_decays})"
        should_explore = f"{uniform(f'explore:{self.seed}', *STEP_KEY)} < epsilon"
        random_action = (
            f"int({uniform(f'action:{self.seed}', *STEP_KEY)} * {self.task.actions})"
        )
        return (
            deduplicate_steps(log_df, "state", f"{block_expr} AS block")
            .join(blocks_df, ["episode_id", "block"])
            .join(broadcast_if_small(greedy_df, self.task.states), "state", "left")
            .selectExpr(
                *STEP_KEY, "episode_no", f"{epsilon} AS epsilon", "greedy_action"
            )
            .selectExpr("*", f"{should_explore} AS explored")
            .selectExpr(
                "*", f"IF(explored, {random_action}, greedy_action) AS assigned_action"
            )
        )


def policy_values(
    policies_df: DataFrame, log_df: DataFrame, task: TabularTask, by: str = "run_id"
) -> DataFrame:
    """Compute each policy's exact ``expected_reward`` and ``success_chance`` in the empirical MDP.

    ``policies_df`` has one action per ``by`` and state; missing states default to action 0.
    Initial states follow the logged distribution, and each transition is drawn uniformly from the
    logged steps with the same state and action. Episodes end when done, at the horizon, or at a
    state-action pair that was never logged. The transition model has at most
    2 * states * actions * states outcomes and is broadcast.
    """
    outcomes_df = (
        deduplicate_steps(log_df, *TRANSITION_COLUMNS, "done")
        .groupBy("state", "action", "next_state", "done")
        .agg(
            *aliased_columns(
                steps="count(*)", reward="avg(reward)", starts="count_if(t = 0)"
            )
        )
    )
    max_outcomes = min(2 * task.states * task.actions * task.states, MAX_MODEL_OUTCOMES)
    model = collect_bounded(outcomes_df, max_outcomes, "distinct outcomes").to_pandas()
    model["chance"] = model.steps / model.groupby(["state", "action"]).steps.transform(
        "sum"
    )
    initial_probs = np.bincount(model.state, model.starts, task.states) / max(
        model.starts.sum(), 1
    )
    broadcast_model = log_df.sparkSession.sparkContext.broadcast(model)

    def evaluate_policy(state_actions: pa.StructArray) -> tuple[float, float]:
        policy = np.zeros(task.states, np.int32)
        policy[state_actions.field("state").to_numpy()] = state_actions.field(
            "action"
        ).to_numpy()
        policy_outcomes = broadcast_model.value[
            broadcast_model.value.action == policy[broadcast_model.value.state]
        ]
        state, next_state, transition_probs, reward, done = (
            policy_outcomes[name].to_numpy()
            for name in ("state", "next_state", "chance", "reward", "done")
        )
        # Propagate the state distribution forward, accumulating each outcome's expected count.
        state_probs = initial_probs
        expected_counts = np.zeros(len(policy_outcomes))
        non_terminal = ~done
        for _ in range(task.horizon):
            outcome_probs = state_probs[state] * transition_probs
            expected_counts += outcome_probs
            state_probs = np.bincount(
                next_state, outcome_probs * non_terminal, task.states
            )
        return expected_counts @ reward, expected_counts[done].sum()

    def evaluate_batch(batch: pa.ListArray) -> list[pa.Array]:
        return [
            pa.array(metric)
            for metric in zip(*(evaluate_policy(policy.values) for policy in batch))
        ]

    grouped_df = policies_df.groupBy(by).agg(
        *aliased_columns(choices="collect_list(struct(state, action))")
    )
    output_schema = "expected_reward double, success_chance double"
    return replace_column(grouped_df, "choices", output_schema, evaluate_batch)
