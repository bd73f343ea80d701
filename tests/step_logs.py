"""Synthetic step log with run_id skew, overlapping episodes, and missing, late and duplicate steps."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sparkfit.runtime.frames import create_small_dataframe
from sparkfit.sources.tables import SCHEMAS

STATES, ACTIONS = 6, 3


def generate_step_log(num_rows: int = 600) -> pd.DataFrame:
    rng = np.random.default_rng(8)
    episode_id, t = np.divmod(np.arange(num_rows), 20)
    time_offset = pd.to_timedelta(episode_id * 10 + t, "min")
    logged_at = pd.Timestamp("2024-03-10") + time_offset
    delay = pd.to_timedelta(rng.choice([0, 5, 60, 61, 400], num_rows), "min")
    step_log = pd.DataFrame(
        {
            "episode_id": episode_id,
            "t": t,
            "run_id": np.where(episode_id % 3, 0, episode_id % 4),
            "learner": "any",
            "learning_rate": np.where(
                (episode_id % 3 == 0) & (episode_id % 4 == 1), None, 0.5
            ),
            "phase": "train",
            "state": rng.integers(0, STATES - 1, num_rows),
            "action": rng.integers(0, ACTIONS, num_rows),
            "reward": rng.normal(size=num_rows).round(2),
            "next_state": rng.integers(0, STATES, num_rows),
            "done": (t == 19) & (episode_id % 2 == 0),
            "truncated": (t == 19) & (episode_id % 4 == 1),
            "logged_at": logged_at,
            "received_at": logged_at + delay,
        }
    )
    return step_log.sample(num_rows, replace=True, random_state=9)


def create_taxi_steps_df(spark: SparkSession, step_log: pd.DataFrame) -> DataFrame:
    return create_small_dataframe(
        spark, step_log.itertuples(index=False), SCHEMAS["taxi_steps"]
    )
