"""Execution patterns: vectorized column transforms, tree reductions, waves and concurrent jobs."""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkfit.runtime.folders import create_scratch_folder
from sparkfit.runtime.frames import parallelism

TASKS_PER_CORE = 4
FAN_IN = 32

T = TypeVar("T")
R = TypeVar("R")


def replace_column(
    rows: DataFrame,
    column: str,
    output_ddl: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Replace a column with the ``output_ddl`` columns that ``func`` derives per Arrow batch."""
    other_fields = [field for field in rows.schema.fields if field.name != column]
    schema = StructType(other_fields + StructType.fromDDL(output_ddl).fields)
    names = schema.names
    column_index = rows.columns.index(column)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other_columns = batch.remove_column(column_index).columns
            yield pa.record_batch([*other_columns, *func(batch[column_index])], names)

    # Rename the input columns, since Spark would parse a dot in a name as struct field access.
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))).mapInArrow(
        transform_batches, schema
    )


def tree_reduce(
    rows: DataFrame,
    aggregate: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    fan_in: int = FAN_IN,
    max_collected: int | None = None,
) -> T | None:
    """Reduce a DataFrame to one fixed-size aggregate of plain Python and NumPy values.

    Each task merges the partial aggregates of its Arrow batches. Later stages merge ``fan_in``
    partials per task, so no process receives one from every task. Callers that reduce repeatedly
    can set ``max_collected`` to keep merging until at most that many partials are left for the
    driver to collect. Returns None for empty input.
    """

    def merge_partials(partials: Iterable[T]) -> Iterator[pa.RecordBatch]:
        partials = iter(partials)
        for first in partials:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, partials, first))]}
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[T]:
        return (
            pickle.loads(value.as_buffer())
            for batch in batches
            for value in batch["summary"]
        )

    # Cap the task count so the number of partials scales with cluster size, not table size.
    num_tasks = min(
        rows.rdd.getNumPartitions(), TASKS_PER_CORE * parallelism(rows.sparkSession)
    )
    partials_df = rows.coalesce(max(num_tasks, 1)).mapInArrow(
        lambda batches: merge_partials(
            aggregate(batch) for batch in batches if batch.num_rows
        ),
        "summary binary",
    )
    while num_tasks > (max_collected or fan_in):
        num_tasks = math.ceil(num_tasks / fan_in)
        partials_df = partials_df.repartition(num_tasks).mapInArrow(
            lambda batches: merge_partials(deserialize(batches)), "summary binary"
        )
    collected = list(deserialize(partials_df.toArrow().to_batches()))
    return reduce(merge, collected) if collected else None


def collect_partition_results(rows: DataFrame, func: Callable[[pa.Table], Any]) -> list:
    """Apply ``func`` to each non-empty partition and collect the results.

    Each partition must fit in memory, and each result must be small and JSON-serializable.
    """

    def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {"report": [json.dumps(func(pa.Table.from_batches(batches)))]}
            )

    return [
        json.loads(result)
        for (result,) in rows.mapInArrow(process, "report string").collect()
    ]


@contextmanager
def laid_out(
    rows: DataFrame, wave: str, waves: int, dealt: bool = False
) -> Iterator[list[DataFrame]]:
    """Split the rows into one reusable DataFrame per non-empty wave.

    ``wave`` is a SQL expression that assigns each row a wave number from 0 to ``waves - 1``.
    Multiple waves are written once to shared storage, partitioned so that reading one does not scan
    the others. Set ``dealt`` to skip the shuffle if each partition already holds a single wave.
    """
    if waves <= 1:
        yield [rows]
        return
    folder = create_scratch_folder(rows.sparkSession, "waves")
    reader = rows.sparkSession.read
    try:
        waves_df = rows.selectExpr("*", f"{wave} AS wave")
        waves_df = waves_df if dealt else waves_df.hint("rebalance", "wave")
        waves_df.write.partitionBy("wave").parquet(folder.path)
        partition_dirs = filter(folder.has, (f"wave={i}" for i in range(waves)))
        yield [
            reader.schema(rows.schema).parquet((folder / name).path)
            for name in partition_dirs
        ]
    finally:
        folder.remove()


def iter_waves(rows: DataFrame, wave: str, waves: int) -> Iterator[DataFrame]:
    """Yield each wave from ``laid_out``. With multiple waves, none is readable after the loop."""
    with laid_out(rows, wave, waves) as wave_dfs:
        yield from wave_dfs


def run_concurrently(
    spark: SparkSession,
    func: Callable[[T], R],
    configs: Sequence[T],
    max_workers: int = 16,
) -> list[R]:
    """Run ``func`` on each config in a thread pool, so short Spark jobs keep all cores busy."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), config)
            for config in configs
        ]
        return [future.result() for future in futures]
