"""Incrementally track each training run's best epoch from its batch logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sparkfit.operators.training_logs import (
    RECORD_KEY,
    best_epochs,
    compute_epoch_metrics,
    get_latest_records,
)
from sparkfit.streaming.runner import StreamJob
from sparkfit.streaming.tables import SinkTable

RECORD_SCHEMA = "run_id bigint, epoch int, phase string, batch_no int, batch_rows int, loss double, correct int"
RUN_SCHEMA = "run_id bigint, epochs bigint, best_epoch int, best_val_loss double"


@dataclass
class BestEpochs(StreamJob):
    """Maintains one best-epoch row for each run that has validation records.

    A resumed run overwrites records, which can make its best epoch worse. The job therefore stores
    the latest record per validation batch and recomputes the runs affected by each micro-batch.
    """

    def __post_init__(self) -> None:
        self.records = SinkTable(self.folder / "val_records", RECORD_SCHEMA, RECORD_KEY)
        self.runs = SinkTable(self.folder / "best_epochs", RUN_SCHEMA, ["run_id"])

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        updates_df = get_latest_records(stream_df.filter("phase = 'val'"))
        return updates_df.writeStream.outputMode("update").foreachBatch(self._refresh)

    def result(self) -> DataFrame:
        return self.runs.read()

    def _refresh(self, updates_df: DataFrame, batch_id: int) -> None:
        self.records.write(updates_df, batch_id)
        affected_runs_df = self.records.changes(batch_id).select("run_id").distinct()
        records_df = self.records.read(before=batch_id + 1, only=affected_runs_df)
        self.runs.write(
            best_epochs(compute_epoch_metrics(records_df, ["val"])), batch_id
        )
