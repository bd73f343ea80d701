"""Backfills for the streaming jobs.

Each replays a stored table through its streaming job in ``deliveries`` batches, restarting the query
between batches, and returns the job's final table. For a live stream, call ``start`` on the same job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from sparkfit.operators.features import Imputer, TargetEncoder
from sparkfit.operators.rl.replay import Replay
from sparkfit.plans.inputs import label_answered_contacts
from sparkfit.plans.serving import load_service
from sparkfit.plans.taxi import TAXI_TASK, training_steps_filter
from sparkfit.runtime.folders import resolve_output_folder
from sparkfit.sources.tables import FEATURES, read_table
from sparkfit.streaming.episodes import EpisodeRewards
from sparkfit.streaming.q_learning import OnlineQLearning
from sparkfit.streaming.serving import FeatureServing, RequestScoring, ServingCounters
from sparkfit.streaming.training_runs import BestEpochs


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Score a stream of prediction requests with exactly-once semantics."""
    service = load_service(read_table(spark, data_dir, "model_weights"), checkpoint_dir)
    job = RequestScoring(
        resolve_output_folder(spark, output_dir, "stream_score_requests"), service
    )
    requests = read_table(spark, data_dir, "predict_requests")
    return job.backfill(requests, "received_at", deliveries).drop("route")


def stream_serving_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain hourly counts of requests, predictions and errors."""
    output = resolve_output_folder(spark, output_dir, "stream_serving_counters")
    requests = read_table(spark, data_dir, "predict_requests")
    return ServingCounters(output, len(FEATURES)).backfill(
        requests, "received_at", deliveries
    )


def stream_episode_rewards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the cumulative reward of each in-progress or completed taxi episode."""
    job = EpisodeRewards(
        resolve_output_folder(spark, output_dir, "stream_episode_rewards")
    )
    return job.backfill(
        read_table(spark, data_dir, "taxi_steps"), "received_at", deliveries
    )


def stream_q_learning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update each Q-learning run's Q-table, dropping steps over an hour late."""
    output = resolve_output_folder(spark, output_dir, "stream_q_learning")
    replay = Replay("q_learning", TAXI_TASK.actions)
    job = OnlineQLearning(output, replay, condition=training_steps_filter("q_learning"))
    q_tables = job.backfill(
        read_table(spark, data_dir, "taxi_steps"), "received_at", deliveries
    )
    output.report(late_steps=job.late_steps())
    return q_tables


def stream_best_epoch_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert each training run's best epoch, applying corrections from resumed runs."""
    job = BestEpochs(
        resolve_output_folder(spark, output_dir, "stream_best_epoch_upsert")
    )
    return job.backfill(
        read_table(spark, data_dir, "training_log"), "received_at", deliveries
    )


def stream_feature_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Fit an imputer and a target encoder on labelled contacts, then transform incoming contacts."""
    output = resolve_output_folder(spark, output_dir, "stream_feature_transform")
    contacts = read_table(spark, data_dir, "campaign_contacts")
    model_path = (output / "stages").path
    stages = [
        Imputer(["balance"], add_indicator=True),
        TargetEncoder(["branch"], "label"),
    ]
    Pipeline(stages=stages).fit(label_answered_contacts(contacts)).save(model_path)
    columns = ["contact_id", "balance", "balance_was_missing", "branch_encoded"]
    return FeatureServing(output, model_path, columns).backfill(
        contacts, "contact_id", deliveries
    )
