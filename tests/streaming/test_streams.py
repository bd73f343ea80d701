"""Tests for the sink and streaming jobs with duplicates, retries, crashes and varying batch boundaries."""

import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from sparkfit.operators.rl.replay import Replay
from sparkfit.sources.tables import SCHEMAS
from sparkfit.streaming import runner
from sparkfit.streaming.episodes import EpisodeRewards
from sparkfit.streaming.ledger import BitmapDeduplicator
from sparkfit.streaming.q_learning import OnlineQLearning
from sparkfit.streaming.serving import ServingCounters
from sparkfit.streaming.tables import SinkTable
from sparkfit.streaming.training_runs import BestEpochs
from tests.brute_force import rl
from tests.helpers import assert_rows_equal, plan_of
from tests.step_logs import ACTIONS, create_taxi_steps_df, generate_step_log

STEP_LOG = generate_step_log().sort_values("received_at", ignore_index=True)
ON_TIME_STEPS = STEP_LOG[
    STEP_LOG.received_at - STEP_LOG.logged_at <= np.timedelta64(1, "h")
]


def ingest_batch(job, batch_df):
    input_path = (job.folder / "inbox").path
    batch_df.coalesce(2).write.mode("append").parquet(input_path)
    job.catch_up(input_path, batch_df.schema)


def ingest_batch_with_crash_recovery(job, batch_df, monkeypatch, table_name):
    """Simulate a crash after writing `table_name` but before Spark commits the batch, then restart."""
    original_write = SinkTable.write

    def write_and_crash(self, changes_df, batch_id):
        original_write(self, changes_df, batch_id)
        if self.folder.path.endswith(table_name):
            raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SinkTable, "write", write_and_crash)
        ingest_batch(job, batch_df)
    job.catch_up((job.folder / "inbox").path, batch_df.schema)


def test_sink_handles_upserts_retries_and_snapshots(table, folder):
    schema = "k int, v string"
    sink = SinkTable(folder, schema, ["k"], changes_per_snapshot=2)
    assert sink.read().count() == sink.next_batch() == 0
    sink.write(table(schema, [(1, "a"), (2, "b")]), 0)
    sink.write(table(schema, [(9, "from a failed attempt")]), 1)
    sink.write(table(schema, [(2, None)]), 1)
    sink.write(table(schema, [(3, "c")]), 2)
    assert_rows_equal(sink.read(), [(1, "a"), (2, None), (3, "c")])
    assert all("snapshot" in path for path in sink.read().inputFiles())
    assert_rows_equal(sink.changes(2), [(3, "c")])
    assert_rows_equal(sink.read(before=1, only=table("k int", [(2,)])), [(2, "b")])


def test_sink_removes_only_its_own_superseded_directories(table, folder):
    SinkTable(folder, "k int").replace(table("k int", [(0,)]), 0)
    restarted_sink = SinkTable(folder, "k int")
    for batch_id in (1, 2, 3):
        restarted_sink.replace(table("k int", [(batch_id,)]), batch_id)
    assert [int(name.split("-")[1]) for name in folder.finished_tables("batch")] == [
        0,
        2,
        3,
    ]
    assert_rows_equal(restarted_sink.read(before=3), [(2,)])


def test_episode_totals_recover_from_crash_and_ignore_late_duplicates(
    spark, folder, monkeypatch
):
    job = EpisodeRewards(folder)
    ingest_batch(job, create_taxi_steps_df(spark, STEP_LOG[300:]))
    ingest_batch_with_crash_recovery(
        job, create_taxi_steps_df(spark, STEP_LOG[:400]), monkeypatch, "episodes"
    )
    expected = rl.distinct(STEP_LOG).groupby("episode_id").reward.agg(["size", "sum"])
    assert_rows_equal(
        job.result().select("episode_id", "steps", "total_reward"),
        expected.itertuples(),
    )
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_episode_totals_scan_steps_once_per_batch(spark, folder, monkeypatch):
    original_write, scan_counts = SinkTable.write, []

    def count_scans_and_write(self, changes_df, batch_id):
        if self.folder.path.endswith("episodes"):
            scans = changes_df._jdf.queryExecution().optimizedPlan().collectLeaves()
            scan_schemas = [
                scans.apply(i).schema().toDDL() for i in range(scans.size())
            ]
            scan_counts.append(sum("logged_at" in schema for schema in scan_schemas))
        original_write(self, changes_df, batch_id)

    monkeypatch.setattr(SinkTable, "write", count_scans_and_write)
    EpisodeRewards(folder).backfill(
        create_taxi_steps_df(spark, STEP_LOG), "received_at", deliveries=2
    )
    assert scan_counts == [1, 1]


def test_episode_totals_handle_nulls_and_batch_of_duplicates(table, folder):
    def create_steps_df(*rows):
        return table("episode_id bigint, t int, reward double", rows).selectExpr(
            *("*", "1L AS run_id", "FALSE AS done", "FALSE AS truncated"),
            "TIMESTAMP_NTZ '2024-03-10' AS logged_at",
        )

    job = EpisodeRewards(folder)
    ingest_batch(
        job,
        create_steps_df(
            (1, 0, 1.0), (1, 0, 1.0), (2, 63, None), (3, None, 5.0), (None, 0, 7.0)
        ),
    )
    ingest_batch(
        job,
        create_steps_df(
            (1, 0, 1.0), (1, 63, 2.0), (1, 64, None), (2, 63, None), (None, 0, 7.0)
        ),
    )
    ingest_batch(job, create_steps_df((1, 0, 1.0), (1, 63, 2.0), (2, None, 5.0)))
    totals_df = job.result().select("episode_id", "steps", "total_reward")
    assert_rows_equal(totals_df, [(1, 3, 3.0), (2, 1, None), (None, 1, 7.0)])
    assert [job.episodes.changes(batch_id).count() for batch_id in (1, 2)] == [2, 0]


def test_bitmap_deduplicator_stores_one_bit_per_id_without_python_udfs(table, folder):
    deduplicator = BitmapDeduplicator(folder, "n")

    def deduplicate(ids, batch_id):
        with deduplicator.first_arrivals(
            table("n bigint", [(n,) for n in ids]), batch_id
        ) as deduped_df:
            assert "Python" not in plan_of(deduped_df) and "InArrow" not in plan_of(
                deduped_df
            )
            return sorted(row.n for row in deduped_df.collect())

    assert deduplicate([*range(-1, 100), 7, 7], 0) == list(range(-1, 100))
    for _ in ("attempt", "repeat"):
        assert deduplicate([-2, -1, 63, 127], 1) == [-2, 127]
    assert deduplicate([-2, 99, 126, 127], 2) == [126]
    assert deduplicator.blocks.read().count() == 3


def test_serving_counters_recover_from_crash_and_match_batch_validation(
    table, folder, monkeypatch
):
    # Synthetic request bodies.
    bodies = [
        '{"features": [1, 2], "tag": 1, "tag": 2}',
        '{"features": [1, 2]},1] junk',
    ]
    hours = [datetime.datetime(2024, 3, 10, hour) for hour in (2, 3)]

    def create_requests_df(*request_ids):
        timestamps = {
            n: hours[n // 3] + datetime.timedelta(minutes=59) for n in request_ids
        }
        rows = [
            (n, "/predict", bodies[n % 2], timestamps[n], timestamps[n])
            for n in request_ids
        ]
        return table(SCHEMAS["predict_requests"], rows)

    job = ServingCounters(folder, vector_width=2)
    ingest_batch(job, create_requests_df(0, 0, 1, 4))
    ingest_batch_with_crash_recovery(
        job, create_requests_df(1, 2, 4), monkeypatch, "counters"
    )
    assert_rows_equal(job.result(), [(hours[0], 3, 2, 1), (hours[1], 1, 1, 0)])
    assert job.counters.changes(1).count() == 1


def test_q_tables_recover_from_crash_and_early_finish(spark, folder, monkeypatch):
    job = OnlineQLearning(folder, Replay("q_learning", ACTIONS, wave_steps=100))
    ingest_batch(job, create_taxi_steps_df(spark, STEP_LOG[:150]))
    job.finish()
    ingest_batch_with_crash_recovery(
        job, create_taxi_steps_df(spark, STEP_LOG[150:400]), monkeypatch, "q_tables"
    )
    ingest_batch(job, create_taxi_steps_df(spark, STEP_LOG[400:]))
    job.finish()
    assert_rows_equal(job.result(), rl.replay(ON_TIME_STEPS, "q_learning", ACTIONS))
    assert job.late_steps() == len(rl.distinct(STEP_LOG)) - len(
        rl.distinct(ON_TIME_STEPS)
    )


@pytest.mark.parametrize(("deliveries", "files"), [(1, 3), (5, 1)])
def test_q_tables_are_independent_of_batch_boundaries(
    spark, folder, monkeypatch, deliveries, files
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    job = OnlineQLearning(folder, Replay("q_learning", ACTIONS))
    q_tables_df = job.backfill(
        create_taxi_steps_df(spark, STEP_LOG).repartition(files),
        "received_at",
        deliveries,
    )
    assert job.dropped.next_batch() == deliveries * files
    assert_rows_equal(q_tables_df, rl.replay(ON_TIME_STEPS, "q_learning", ACTIONS))


def test_large_input_is_split_into_multiple_micro_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    job = EpisodeRewards(folder, state_partitions=2)
    totals_df = job.backfill(
        create_taxi_steps_df(spark, STEP_LOG).repartition(3),
        "received_at",
        deliveries=1,
    )
    assert job.episodes.next_batch() == 3
    expected = rl.distinct(STEP_LOG).groupby("episode_id").size().items()
    assert_rows_equal(totals_df.select("episode_id", "steps"), expected)


def test_backfill_handles_empty_input(spark, folder):
    assert (
        EpisodeRewards(folder)
        .backfill(create_taxi_steps_df(spark, STEP_LOG[:0]), "received_at")
        .count()
        == 0
    )


def test_best_epoch_is_recomputed_when_upsert_increases_its_loss(table, folder):
    def create_training_log_df(*entries):
        rows = []
        for log_id, day, epoch, loss in entries:
            timestamp = datetime.datetime(2024, 3, day)
            rows.append(
                (
                    log_id,
                    7,
                    None,
                    None,
                    epoch,
                    "val",
                    0,
                    10,
                    loss,
                    5,
                    timestamp,
                    timestamp,
                )
            )
        return table(SCHEMAS["training_log"], rows)

    job = BestEpochs(folder)
    ingest_batch(job, create_training_log_df((1, 1, 0, 0.5), (2, 2, 1, 0.1)))
    assert_rows_equal(job.result(), [(7, 2, 1, 0.1)])
    ingest_batch(job, create_training_log_df((4, 4, 1, 0.9)))
    ingest_batch(job, create_training_log_df((3, 3, 1, 0.0), (2, 2, 1, 0.1)))
    assert_rows_equal(job.result(), [(7, 2, 0, 0.5)])
