"""Incremental Q-table updates from a stream of steps, applied in event-time order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sparkfit.operators.rl.replay import Q_SCHEMA, Replay
from sparkfit.operators.rl.steps import STEP_KEY
from sparkfit.runtime.frames import cached
from sparkfit.streaming.runner import StreamJob
from sparkfit.streaming.tables import SinkTable

STEP_SCHEMA = (
    "episode_id bigint, t int, run_id bigint, learning_rate double, state int, action int, "
    "reward double, next_state int, done boolean, logged_at timestamp_ntz, "
    "received_at timestamp_ntz"
)
CELL_KEY = ["run_id", "state", "action"]


@dataclass
class OnlineQLearning(StreamJob):
    """Updates Q-tables from steps that match ``condition`` and arrive at most ``lateness`` late.

    Files must arrive in ``received_at`` order. Each step is buffered until the watermark passes it,
    when no earlier step can still arrive on time. The buffer is a table rather than per-run state,
    since an hour of one busy run may not fit in a task. Each batch reads the tables as they were
    before that batch, so retries after a failure are idempotent.
    """

    replay: Replay
    lateness: timedelta = timedelta(hours=1)
    condition: str = "TRUE"

    relies_on_arrival_order = True

    def __post_init__(self) -> None:
        if self.replay.rule != "q_learning":
            raise ValueError(
                "only Q-learning can update without waiting for the next step"
            )
        self.values = SinkTable(self.folder / "q_tables", Q_SCHEMA, CELL_KEY)
        self.waiting = SinkTable(self.folder / "waiting_steps", STEP_SCHEMA)
        self.dropped = SinkTable(self.folder / "late_steps", STEP_SCHEMA)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        steps_df = stream.filter(self.condition).selectExpr(
            *StructType.fromDDL(STEP_SCHEMA).names
        )
        return steps_df.writeStream.foreachBatch(self._take)

    def finish(self) -> None:
        batch_id = self.waiting.next_batch()
        self._apply(self.waiting.read(before=batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.values.read()

    def late_steps(self) -> int:
        """Return the number of distinct steps dropped for arriving too late."""
        return self.dropped.read().select(*STEP_KEY).distinct().count()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        max_delay = f"make_dt_interval(0, 0, 0, {self.lateness.total_seconds()})"
        is_on_time = f"received_at <= logged_at + {max_delay}"
        with cached(batch_df):
            self.dropped.write(batch_df.filter(f"NOT {is_on_time}"), batch_id)
            steps_df = self.waiting.read(before=batch_id).unionByName(
                batch_df.filter(is_on_time)
            )
            max_received_at = batch_df.selectExpr("string(max(received_at))").first()[0]
            is_ready = (
                f"logged_at < TIMESTAMP_NTZ '{max_received_at}' - {max_delay}"
                if max_received_at
                else "FALSE"
            )
            self._apply(steps_df.filter(is_ready), batch_id)
            self.waiting.replace(steps_df.filter(f"NOT {is_ready}"), batch_id)

    def _apply(self, steps_df: DataFrame, batch_id: int) -> None:
        previous_df = self.values.read(
            before=batch_id, only=steps_df.select("run_id").distinct()
        )
        updated_df = self.replay.q_tables(steps_df, start=previous_df)
        self.values.write(
            updated_df.join(previous_df, [*CELL_KEY, "updates"], "anti"), batch_id
        )
