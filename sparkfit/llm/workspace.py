"""Storage for the intermediate tables of multi-step operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparkfit.runtime.folders import (
    OwnedFolder,
    create_scratch_folder,
    create_session_folder,
)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow buffers grow by doubling, so leave headroom for the last row to fit within 2 MB.
SMALL_BATCH_BYTES = 1900 << 10


class Workspace:
    """Truncates lineage by writing tables to shared storage, where they survive executor loss."""

    def __init__(self, folder: OwnedFolder):
        self._folder = folder

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate table that is deleted when the workspace closes.

        Spark can apply skew join optimization to a materialized table, but not to an aggregation.
        """
        return OwnedFolder(self._folder, name).write_table("rows", df)

    def result(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a result table that stays readable until the process exits."""
        return create_session_folder(df.sparkSession, name).write_table("rows", df)


@contextmanager
def workspace(
    spark: SparkSession, name: str, small_batches: bool = False
) -> Iterator[Workspace]:
    """Yield a workspace in a new scratch folder that is removed on exit.

    Shuffle files are no longer needed once a table is written, so eager shuffle cleanup is enabled.
    An operator's peak disk usage is then that of its largest step, not the sum of all steps.

    Use ``small_batches`` for operators that pass wide rows to Python. Each task holds several
    off-heap copies of a batch, and by default a batch can reach 64 MB.
    """
    folder = create_scratch_folder(spark, name)
    settings = {SHUFFLE_CLEANUP: "true"}
    if small_batches:
        settings[ARROW_BATCH_BYTES] = str(SMALL_BATCH_BYTES)
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield Workspace(folder)
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
        folder.remove()
