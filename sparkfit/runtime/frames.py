"""DataFrame helpers for caching, checkpointing and bounded transfers to and from the driver."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkfit.functions.expressions import quoted
from sparkfit.runtime.folders import create_session_folder, get_shared_root

# Broadcast threshold for tables with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000
# Rows per task in an iterative fit: enough to justify the overhead, few enough to finish quickly.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000


class TooManyRowsError(ValueError):
    """Raised when a result exceeds its row limit."""


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL, as in ``df.agg(*aliased_columns(total="sum(x)"))``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, rows: int, min_rows: int = MIN_TASK_ROWS) -> int:
    """Return the number of tasks for one training pass.

    Uses one task per core that can be given ``min_rows``, or more to stay within ``MAX_TASK_ROWS``.
    """
    return max(
        1, min(parallelism(spark), rows // min_rows), math.ceil(rows / MAX_TASK_ROWS)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    A large scan already has enough partitions and is not shuffled.
    """
    cores = parallelism(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def rebalance_for_reuse(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition a medium-sized table across the cores before it is read repeatedly.

    A small table is not worth the shuffle, and a large one already has enough partitions.
    """
    cores = parallelism(rows.sparkSession)
    if not 2 * MIN_TASK_ROWS <= row_count <= cores * MAX_TASK_ROWS:
        return rows
    return rows.repartition(min(cores, row_count // MIN_TASK_ROWS))


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_reliably``, but write Parquet to allow column pruning on wide tables."""
    return create_session_folder(rows.sparkSession, "staged").write_table("rows", rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, unless it is already cached."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its maximum row count is within the threshold."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising an error if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooManyRowsError(f"more than {limit} {description}")
    return table


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as weights or a training history."""
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(-1).to_numpy()
    if len(lengths) and not 0 <= lengths.min() == lengths.max():
        raise ValueError("feature vectors must be present and equally long")
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(lists), lengths.max(initial=0))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
