"""Apply row-wise Python functions over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 512


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and return its tuples as rows with a DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                columns = (
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_BATCH).columns
                )
                if results := [
                    result
                    for row in zip(*columns, strict=True)
                    for result in func(*row)
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*results, strict=True))), schema=arrow_schema
                    )

    return df.mapInArrow(process_batches, schema)
