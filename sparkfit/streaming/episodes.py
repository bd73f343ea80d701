"""Streaming aggregation of running totals per episode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sparkfit.operators.rl.steps import STEP_KEY
from sparkfit.runtime.frames import aliased_columns
from sparkfit.streaming.ledger import BitmapDeduplicator
from sparkfit.streaming.runner import StreamJob
from sparkfit.streaming.tables import SinkTable

EPISODE_SCHEMA = (
    "episode_id bigint, run_id bigint, steps bigint, total_reward double, "
    "started_at timestamp_ntz, last_step_at timestamp_ntz, finished boolean"
)


@dataclass
class EpisodeRewards(StreamJob):
    """Maintains one row per open or finished episode, counting each step once, however late."""

    def __post_init__(self) -> None:
        self.episodes = SinkTable(
            self.folder / "episodes", EPISODE_SCHEMA, ["episode_id"]
        )
        self.ledger = BitmapDeduplicator(
            self.folder / "seen_steps", "t", within=["episode_id"]
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        steps_df = stream.selectExpr(
            *STEP_KEY, "run_id", "reward", "logged_at", "done OR truncated AS ends"
        )
        return steps_df.writeStream.foreachBatch(self._count)

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.ledger.first_arrivals(batch_df, batch_id) as new_steps_df:
            # Get the updated episodes from the state just written, where a row covers 64 steps.
            updated_ids_df = self.ledger.blocks.changes(batch_id).select("episode_id")
            previous_df = self.episodes.read(before=batch_id, only=updated_ids_df)
            increments_df = new_steps_df.selectExpr(
                "episode_id",
                "run_id",
                "1L",
                "reward",
                "logged_at",
                "logged_at AS last",
                "ends",
            )
            aggs = aliased_columns(
                steps="sum(steps)",
                total_reward="sum(total_reward)",
                started_at="min(started_at)",
                last_step_at="max(last_step_at)",
                finished="max(finished)",
            )
            merged_df = (
                previous_df.union(increments_df)
                .groupBy("episode_id", "run_id")
                .agg(*aggs)
            )
            self.episodes.write(merged_df, batch_id)
