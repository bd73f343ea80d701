"""Streaming jobs for request scoring, hourly serving metrics and feature transformation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from sparkfit.functions.expressions import quoted
from sparkfit.operators.serving import PREDICTION_SCHEMA, ModelService
from sparkfit.runtime.frames import aliased_columns
from sparkfit.sources.requests import check_requests, get_rejected_requests
from sparkfit.streaming.ledger import BitmapDeduplicator
from sparkfit.streaming.runner import StreamJob
from sparkfit.streaming.tables import SinkTable

REJECTION_SCHEMA = "request_id bigint, route string, body string, status string"
COUNTER_SCHEMA = "hour_start timestamp_ntz, requests_total bigint, predictions_total bigint, errors_total bigint"


@dataclass
class RequestScoring(StreamJob):
    """Scores or rejects each request exactly once."""

    service: ModelService

    def __post_init__(self) -> None:
        self.predictions = SinkTable(self.folder / "predictions", PREDICTION_SCHEMA)
        self.rejections = SinkTable(self.folder / "rejected", REJECTION_SCHEMA)
        self.ledger = BitmapDeduplicator(self.folder / "seen_requests", "request_id")

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        checked_df = self.service.check(stream_df.select("request_id", "route", "body"))
        # The body is only needed downstream for rejected requests.
        body = when(col("status") != "ok", col("body"))
        return checked_df.withColumn("body", body).writeStream.foreachBatch(
            self._answer
        )

    def result(self) -> DataFrame:
        return self.predictions.read()

    def _answer(self, requests_df: DataFrame, batch_id: int) -> None:
        with self.ledger.first_arrivals(requests_df, batch_id) as deduplicated_df:
            self.predictions.write(self.service.predict(deduplicated_df), batch_id)
            self.rejections.write(get_rejected_requests(deduplicated_df), batch_id)


@dataclass
class ServingCounters(StreamJob):
    """Counts requests, predictions and errors per hour of event time (``sent_at``)."""

    vector_width: int

    def __post_init__(self) -> None:
        self.counters = SinkTable(
            self.folder / "counters", COUNTER_SCHEMA, ["hour_start"]
        )
        self.ledger = BitmapDeduplicator(self.folder / "seen_requests", "request_id")

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        # Build the hour from date parts, because date_trunc depends on the session time zone.
        date_parts = ", ".join(
            f"{part}(sent_at)" for part in ("year", "month", "day", "hour")
        )
        outcomes_df = check_requests(stream_df, self.vector_width).selectExpr(
            "request_id",
            f"make_timestamp_ntz({date_parts}, 0, 0) AS hour_start",
            "IF(status = 'ok', size(vectors), 0) AS vectors",
        )
        return outcomes_df.writeStream.foreachBatch(self._count)

    def result(self) -> DataFrame:
        return self.counters.read()

    def _count(self, outcomes_df: DataFrame, batch_id: int) -> None:
        with self.ledger.first_arrivals(outcomes_df, batch_id) as deduplicated_df:
            previous_df = self.counters.read(before=batch_id)
            increments_df = deduplicated_df.selectExpr(
                "hour_start", "1L", "vectors", "int(vectors = 0)", "TRUE"
            )
            sum_exprs = {name: f"sum({name})" for name in previous_df.columns[1:]}
            by_hour = (
                previous_df.selectExpr("*", "FALSE AS changed")
                .union(increments_df)
                .groupBy("hour_start")
            )
            totals_df = by_hour.agg(
                *aliased_columns(**sum_exprs, changed="max(changed)")
            )
            self.counters.write(totals_df.filter("changed"), batch_id)


@dataclass
class FeatureServing(StreamJob):
    """Applies the pipeline saved at ``model_path`` and appends the given output columns."""

    model_path: str
    columns: Sequence[str]

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        features_df = PipelineModel.load(self.model_path).transform(stream_df)
        writer = features_df.selectExpr(*map(quoted, self.columns)).writeStream.format(
            "parquet"
        )
        return writer.option("path", (self.folder / "features").path)

    def result(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "features").path)
