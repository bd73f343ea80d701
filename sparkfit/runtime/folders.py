"""Folder utilities for storage shared across the cluster."""

from __future__ import annotations

import atexit
import json
import logging
import tempfile
import time
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.expressions import quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger("sparkfit")


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder for checkpoints and intermediate tables.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sparkfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system. Tables are never overwritten."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self, name: str | None = None):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(
            (self / name).path if name else self.path
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def is_unused(self) -> bool:
        """Return whether the folder is missing or empty."""
        file_system, path = self._locate()
        return not (
            file_system.exists(path) and file_system.listStatusIterator(path).hasNext()
        )

    def finished_tables(self, prefix: str) -> list[str]:
        """Return the sorted names of subfolders with this prefix and a ``_SUCCESS`` marker."""
        file_system, pattern = self._locate(f"{prefix}*/_SUCCESS")
        markers = file_system.globStatus(pattern) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def write_table(
        self, name: str, df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, partitioned on the ``by`` columns, and read it back."""
        path = (self / name).path
        df.write.partitionBy(*by).parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.selectExpr(*map(quoted, df.columns)) if by else stored_df

    def write_json(self, name: str, content: Any, indent: int | None = 2) -> None:
        """Write a small JSON file."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content, indent=indent).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            raise FileNotFoundError((self / name).path)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def report(self, **metrics: Any) -> None:
        """Log a job's summary metrics and write them to ``report.json``."""
        logger.info("%s: %s", self.path, metrics)
        self.write_json("report.json", metrics)


class OwnedFolder(Folder):
    """A new, uniquely named subfolder. It is the only kind of folder that can be removed."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex[:16]}").path
        )

    def hand_over(self, destination: Folder) -> None:
        """Move the part files to ``destination`` one at a time, so a stream reads them in order."""
        file_system, pattern = self._locate("part-*")
        file_system.mkdirs(destination._locate()[1])
        paths = {
            part.getPath().getName(): part.getPath()
            for part in file_system.globStatus(pattern)
        }
        for name in sorted(paths, key=lambda name: int(name.split("-")[1])):
            # The file source orders files by modification time, which has millisecond resolution.
            time.sleep(0.002)
            file_system.setTimes(paths[name], time.time_ns() // 1_000_000, -1)
            if not file_system.rename(paths[name], destination._locate(name)[1]):
                raise OSError(f"could not move {name} to {destination.path}")
        self.remove()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, path = self._locate()
        file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new folder under the shared root."""
    return OwnedFolder(Folder(spark, get_shared_root(spark)), prefix)


def create_session_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a scratch folder for tables that back lazy DataFrames, deleted when Python exits."""
    folder = create_scratch_folder(spark, prefix)
    file_system, path = folder._locate()

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            file_system.delete(path, True)

    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job: str
) -> Folder:
    """Return ``output_dir``, which must be new or empty, or a new scratch folder if it is unset."""
    folder = Folder(
        spark, str(output_dir) if output_dir else create_scratch_folder(spark, job).path
    )
    if not folder.is_unused():
        raise FileExistsError(
            f"{job} needs a new or empty output folder, not {folder.path}"
        )
    logger.info("%s writes to %s", job, folder.path)
    return folder
