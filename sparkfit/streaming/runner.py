"""Run incremental streaming jobs over a directory of incoming Parquet files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sparkfit.functions.expressions import quoted, text
from sparkfit.runtime.folders import Folder, OwnedFolder
from sparkfit.runtime.frames import parallelism

BATCH_BYTES_PER_CORE = 128 << 20

# Without a watermark, state grows with the number of keys, so keep it in RocksDB, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _query_startup_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the configs a query copies at startup, keeping any state store overrides."""
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    settings = defaults | {"spark.sql.shuffle.partitions": str(partitions)}
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class StreamJob(ABC):
    """Base class for incremental jobs that store their checkpoint and tables under ``folder``.

    ``state_partitions`` defaults to one per core and cannot be changed after the first start.
    """

    folder: Folder
    state_partitions: int | None = field(default=None, kw_only=True)

    # Whether input files must be ordered by arrival. If so, a backfill range-partitions its files.
    relies_on_arrival_order: ClassVar[bool] = False

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the configured stream writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def finish(self) -> None:
        """Flush anything buffered while waiting for late rows, once the input has ended."""

    def start(
        self, input_path: str, schema: StructType | str, **trigger
    ) -> StreamingQuery:
        """Start streaming from a directory of Parquet files, resuming from the checkpoint.

        Without a ``trigger``, such as ``processingTime="1 minute"``, the query processes all
        available data and stops.
        """
        spark = self.folder.spark
        cores = parallelism(self.folder.spark)
        reader = spark.readStream.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores
        )
        stream_df = reader.schema(schema).parquet(input_path)
        writer = self.sink(stream_df).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with _query_startup_settings(spark, self.state_partitions or cores):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, input_path: str, schema: StructType | str) -> None:
        """Process the files that have arrived since the last run, and stop."""
        query = self.start(input_path, schema)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def backfill(
        self, history_df: DataFrame, arrival_col: str, deliveries: int = 3
    ) -> DataFrame:
        """Replay historical data through the job in arrival order and return the result.

        ``arrival_col`` names a non-null timestamp or integer column. Its range is split into
        ``deliveries`` equal intervals. Each interval's rows are written to the input directory,
        and the job is restarted to process them.
        """
        input_path = (self.folder / "inbox").path
        column = quoted(arrival_col)
        first, last = (
            history_df.selectExpr(f"min({column})", f"max({column})").toArrow().columns
        )
        first, last, dtype = (
            first[0].as_py(),
            last[0].as_py(),
            dict(history_df.dtypes)[arrival_col],
        )
        boundary_indices = range(1, deliveries) if first is not None else ()
        boundaries = (
            first + (last - first) * i // deliveries for i in boundary_indices
        )
        predicates = [
            f"{column} >= CAST({text(str(bound))} AS {dtype})" for bound in boundaries
        ]
        for start_predicate, end_predicate in pairwise(["TRUE", *predicates, "FALSE"]):
            interval_df = history_df.filter(
                f"{start_predicate} AND NOT {end_predicate}"
            )
            if self.relies_on_arrival_order:
                interval_df = interval_df.repartitionByRange(
                    max(history_df.rdd.getNumPartitions(), 1), column
                )
            staging_folder = OwnedFolder(self.folder, "delivery")
            interval_df.write.parquet(staging_folder.path)
            staging_folder.hand_over(self.folder / "inbox")
            self.catch_up(input_path, history_df.schema)
        self.finish()
        return self.result()
