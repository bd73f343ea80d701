"""Exact replay of Q-learning and SARSA, with one Q-table per run.

Each update depends on the previous one, so runs are replayed in parallel but the steps within a run
are sequential. A long run is streamed in order through a task that keeps only its Q-table in
memory. A very long run is split into sequential waves, each resuming from the previous wave's
checkpointed Q-table, so losing an executor means recomputing at most one wave.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparkfit.functions.expressions import number
from sparkfit.operators.ordering import with_prefix_sums
from sparkfit.operators.rl.steps import (
    TRANSITION_COLUMNS,
    REPLAY_ORDER,
    deduplicate_steps,
    with_next_action,
)
from sparkfit.runtime.frames import (
    broadcast_if_small,
    checkpoint_reliably,
    create_small_dataframe,
)
from sparkfit.runtime.patterns import iter_waves

UPDATE_RULES = ("q_learning", "sarsa")
Q_SCHEMA = "run_id bigint, state int, action int, q double, updates bigint"
STEPS_IN_MEMORY = 1_000_000
STEPS_PER_BATCH = 50_000_000
_Q_COLUMNS = ["run_id", "state", "action", "q", "updates"]
_GREEDY_ACTION = -1


@dataclass(frozen=True)
class Replay:
    """Applies logged steps in chronological order to zero-initialised Q-tables.

    Each step moves Q(state, action) by its ``learning_rate`` towards the TD target: the reward plus
    the discounted next value, which is 0 if the step is ``done``. For ``q_learning`` the next value
    is the next state's maximum Q-value. For ``sarsa`` it is the Q-value of the next logged action,
    and non-terminal steps without one are skipped.
    """

    rule: str
    actions: int
    discount: float = 0.95
    default_rate: float = 0.1
    steps_in_memory: int = STEPS_IN_MEMORY
    wave_steps: int = STEPS_PER_BATCH

    def __post_init__(self) -> None:
        if self.rule not in UPDATE_RULES:
            raise ValueError(f"unknown rule {self.rule!r}; use {UPDATE_RULES}")

    def q_tables(self, log_df: DataFrame, start: DataFrame | None = None) -> DataFrame:
        """Return the updated Q-table entries of every run in the log, resuming from ``start``."""
        q_tables_df = (
            create_small_dataframe(log_df.sparkSession, [], Q_SCHEMA)
            if start is None
            else start
        )
        long_run_threshold = min(self.steps_in_memory, self.wave_steps)
        long_runs_df = checkpoint_reliably(
            log_df.groupBy("run_id").count().filter(f"count > {long_run_threshold}")
        )
        num_long_runs, max_run_steps = long_runs_df.selectExpr(
            "count(*)", "max(count)"
        ).first()
        if num_long_runs == 0:
            return self._at_once(log_df, q_tables_df)
        long_runs_df = broadcast_if_small(long_runs_df, num_long_runs)
        short_log_df, long_log_df = (
            log_df.join(long_runs_df, "run_id", join_type)
            for join_type in ("anti", "semi")
        )
        streamed_df = self._in_waves(
            long_log_df, q_tables_df.join(long_runs_df, "run_id", "semi"), max_run_steps
        )
        return self._at_once(short_log_df, q_tables_df).union(streamed_df)

    def _at_once(self, log_df: DataFrame, q_tables_df: DataFrame) -> DataFrame:
        """Replay runs that each fit in one task, including duplicates, with a single shuffle."""
        steps_df = self._updates(log_df.repartition("run_id"))
        cogrouped = steps_df.groupBy("run_id").cogroup(q_tables_df.groupBy("run_id"))
        return cogrouped.applyInArrow(
            lambda key, steps, q_table: self._apply(key[0], steps, q_table), Q_SCHEMA
        )

    def _in_waves(
        self, log_df: DataFrame, q_tables_df: DataFrame, max_run_steps: int
    ) -> DataFrame:
        steps_df = self._updates(log_df)
        num_waves = math.ceil(max_run_steps / self.wave_steps)
        if num_waves > 1:
            steps_df = with_prefix_sums(
                steps_df, ["run_id"], REPLAY_ORDER, {"step_no": "1"}, keys_like=log_df
            )
        for wave_df in iter_waves(
            steps_df, f"step_no DIV {self.wave_steps}", num_waves
        ):
            # Q-table entries have a null timestamp, so they sort before their run's steps.
            combined_df = wave_df.unionByName(
                q_tables_df, allowMissingColumns=True
            ).repartition("run_id")
            sorted_df = combined_df.sortWithinPartitions("run_id", *REPLAY_ORDER)
            q_tables_df = checkpoint_reliably(
                sorted_df.mapInArrow(lambda batches: self._stream(batches), Q_SCHEMA)
            )
        return q_tables_df

    def _stream(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each run's Q-table after loading its entries and applying its steps in batches."""
        chunks = (
            pa.table(batch.filter(pc.equal(batch["run_id"], run_id)))
            for batch in batches
            for run_id in batch["run_id"].unique()
        )
        for run_id, run_chunks in groupby(chunks, key=lambda chunk: chunk["run_id"][0]):
            q_table = None
            for chunk in run_chunks:
                num_entries = chunk.num_rows - chunk["updates"].null_count
                entries = chunk.slice(0, num_entries).select(_Q_COLUMNS)
                steps = chunk.slice(num_entries)
                previous = [] if q_table is None else [q_table.cast(entries.schema)]
                q_table = pa.concat_tables([*previous, entries])
                if steps.num_rows:
                    q_table = self._apply(run_id, steps, q_table)
            yield from q_table.to_batches()

    def _updates(self, log_df: DataFrame) -> DataFrame:
        with_rate_df = log_df.selectExpr(
            "*", f"coalesce(learning_rate, {number(self.default_rate)}) AS rate"
        )
        columns = [*TRANSITION_COLUMNS, "done", "rate", "logged_at"]
        if self.rule == "q_learning":
            return deduplicate_steps(
                with_rate_df, "run_id", *columns, f"{_GREEDY_ACTION} AS next_action"
            )
        steps_df = with_next_action(with_rate_df, columns, ["run_id"])
        return steps_df.filter("done OR next_action IS NOT NULL").fillna(
            {"next_action": _GREEDY_ACTION}
        )

    def _apply(self, run_id: pa.Scalar, steps: pa.Table, q_table: pa.Table) -> pa.Table:
        """Return one run's Q-table after applying ``steps``, or an empty table if there are none."""
        if steps.num_rows == 0:
            return q_table.slice(0, 0)
        steps = steps.sort_by([(column, "ascending") for column in REPLAY_ORDER])
        state_arrays = [
            column.to_numpy()
            for column in (steps["state"], steps["next_state"], q_table["state"])
        ]
        states = np.unique(np.concatenate(state_arrays))
        state_idx, next_state_idx, stored_state_idx = (
            np.searchsorted(states, array) for array in state_arrays
        )
        actions = steps["action"].to_numpy()
        if not 0 <= actions.min() <= actions.max() < self.actions:
            raise ValueError(
                f"run {run_id} has actions outside 0 to {self.actions - 1}"
            )

        initial_q = np.zeros((len(states), self.actions))
        update_counts = np.zeros(initial_q.shape, np.int64)
        stored_idx = stored_state_idx, q_table["action"].to_numpy()
        initial_q[stored_idx], update_counts[stored_idx] = (
            q_table["q"].to_numpy(),
            q_table["updates"].to_numpy(),
        )
        np.add.at(update_counts, (state_idx, actions), 1)

        q, discount = initial_q.tolist(), self.discount
        step_arrays = (
            steps[name].to_numpy() for name in ("next_action", "reward", "done", "rate")
        )
        columns = (
            memoryview(array)
            for array in (state_idx, actions, next_state_idx, *step_arrays)
        )
        for state, action, next_state, next_action, target, done, rate in zip(*columns):
            if not done:
                next_q = q[next_state]
                target += discount * (
                    max(next_q)
                    if next_action == _GREEDY_ACTION
                    else next_q[next_action]
                )
            state_q = q[state]
            state_q[action] += rate * (target - state_q[action])

        updated_rows, updated_actions = np.nonzero(update_counts)
        return pa.table(
            {
                "run_id": pa.repeat(run_id, len(updated_rows)),
                "state": states[updated_rows],
                "action": updated_actions.astype(np.int32),
                "q": np.array(q)[updated_rows, updated_actions],
                "updates": update_counts[updated_rows, updated_actions],
            }
        )
