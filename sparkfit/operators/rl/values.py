"""Action values that solve the Bellman equations for an entire log, independent of step order.

The log is aggregated once into distinct outcomes with counts. This model scales with the RL task
rather than the log. It is solved in memory up to a size limit, and with iterative joins above it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import number
from sparkfit.operators.rl.steps import (
    TRANSITION_COLUMNS,
    deduplicate_steps,
    with_next_action,
)
from sparkfit.runtime.frames import checkpoint_reliably, aliased_columns

MAX_IN_MEMORY_OUTCOMES = 2_000_000
SWEEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class ValueSolver:
    """Solves q = mean(reward + discount * V) over each state-action pair's steps by value iteration.

    V is 0 after a terminal step or one whose successor has no logged steps. Iteration stops once
    the values are provably within ``tolerance`` of the solution.
    """

    discount: float = 0.95
    tolerance: float = 1e-11
    in_memory_outcomes: int = MAX_IN_MEMORY_OUTCOMES

    def __post_init__(self) -> None:
        if not 0 <= self.discount < 1:
            raise ValueError("values are unique only for a discount from 0 to below 1")

    def optimal_values(self, log_df: DataFrame) -> DataFrame:
        """Compute steps and q per logged state and action; V is the best logged action's value."""
        steps_df = deduplicate_steps(log_df, *TRANSITION_COLUMNS, "done")
        return self._solve(steps_df, ["state", "action"], {"state": "next_state"})

    def behaviour_values(self, log_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute steps and q per ``by`` group, state and action under the behaviour policy.

        V is the next logged action's value. A step is included only if it is terminal or its
        successor was logged.
        """
        steps_df = with_next_action(log_df, [*TRANSITION_COLUMNS, "done"], by).where(
            "done OR next_action IS NOT NULL"
        )
        successor_cols = {name: name for name in by} | {
            "state": "next_state",
            "action": "next_action",
        }
        return self._solve(steps_df, [*by, "state", "action"], successor_cols)

    def _solve(
        self, steps_df: DataFrame, pair_keys: list[str], successor_cols: dict[str, str]
    ) -> DataFrame:
        """Solve for q, where V is the maximum q over pairs matching a step's ``successor_cols``."""
        successor_exprs = {
            f"to_{name}": f"IF(done, NULL, {source})"
            for name, source in successor_cols.items()
        }
        grouped = steps_df.groupBy(*pair_keys, *aliased_columns(**successor_exprs))
        outcomes_df = checkpoint_reliably(
            grouped.agg(*aliased_columns(steps="count(*)", gain="sum(reward)"))
        )
        num_outcomes = outcomes_df.count()
        template_df = outcomes_df.selectExpr(*pair_keys, "steps", "gain AS q")
        if num_outcomes == 0:
            return template_df
        if num_outcomes > self.in_memory_outcomes:
            return self._sweep_with_joins(outcomes_df, pair_keys, list(successor_cols))
        model = outcomes_df.toArrow().to_pandas(types_mapper=pd.ArrowDtype)
        values = self._sweep_in_memory(model, pair_keys, list(successor_cols))
        return steps_df.sparkSession.createDataFrame(
            pa.Table.from_pandas(values), template_df.schema
        )

    def _sweeps_left(self, max_delta: float) -> int:
        """Return the sweeps still needed to converge, given the last sweep's largest change."""
        error_bound = max_delta * self.discount / (1 - self.discount)
        if error_bound <= self.tolerance:
            return 0
        return math.ceil(math.log(self.tolerance / error_bound, self.discount))

    def _sweep_in_memory(
        self, model: pd.DataFrame, pair_keys: list[str], successor_keys: list[str]
    ) -> pd.DataFrame:
        by_pair = model.groupby(pair_keys, as_index=False)
        values = by_pair[["steps", "gain"]].sum()
        pair_idx = by_pair.ngroup().to_numpy()
        # State-action pairs are sorted, so those that share a successor key are adjacent.
        group_starts = np.flatnonzero(~values.duplicated(successor_keys))
        successors = pd.MultiIndex.from_frame(
            model[[f"to_{name}" for name in successor_keys]]
        )
        successor_idx = pd.MultiIndex.from_frame(
            values.loc[group_starts, successor_keys]
        ).get_indexer(successors)
        step_counts = values["steps"].to_numpy(float)
        weight = (
            self.discount
            * (successor_idx >= 0)
            * model["steps"].to_numpy(float)
            / step_counts[pair_idx]
        )
        q = mean_reward = values.pop("gain").to_numpy(float) / step_counts
        for _ in range(self._sweeps_left(np.abs(mean_reward).max())):
            q = mean_reward + np.bincount(
                pair_idx, weight * np.maximum.reduceat(q, group_starts)[successor_idx]
            )
        return values.assign(q=q)

    def _sweep_with_joins(
        self, outcomes_df: DataFrame, pair_keys: list[str], successor_keys: list[str]
    ) -> DataFrame:
        join_keys = {f"to_{name}": name for name in successor_keys}
        rewards_df = outcomes_df.select(*pair_keys, "steps", "gain")
        q_aggs = aliased_columns(steps="sum(steps)", q="sum(gain) / sum(steps)")

        def apply_bellman_backup(values_df: DataFrame) -> DataFrame:
            next_values_df = values_df.groupBy(*aliased_columns(**join_keys)).agg(
                *aliased_columns(best="max(q)")
            )
            future_returns_df = outcomes_df.join(
                next_values_df, list(join_keys)
            ).selectExpr(
                *pair_keys,
                "0L AS steps",
                f"{number(self.discount)} * steps * best AS gain",
            )
            return (
                rewards_df.unionByName(future_returns_df)
                .groupBy(*pair_keys)
                .agg(*q_aggs)
            )

        values_df = rewards_df.groupBy(*pair_keys).agg(*q_aggs)
        while True:
            previous_df = values_df.selectExpr(*pair_keys, "q AS before")
            for _ in range(SWEEPS_PER_CHECKPOINT):
                values_df = apply_bellman_backup(values_df)
            values_df = checkpoint_reliably(values_df)
            convergence_df = values_df.join(previous_df, pair_keys).selectExpr(
                "max(abs(q - before))", "max(abs(q))"
            )
            max_delta, max_abs_q = convergence_df.first()
            if self._sweeps_left(max_delta) == 0 or max_delta <= 64 * math.ulp(
                max_abs_q
            ):
                return values_df
