"""Streaming deduplication with no lateness limit, using one bit of state per row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sparkfit.runtime.folders import Folder
from sparkfit.runtime.frames import cached, aliased_columns
from sparkfit.streaming.tables import SinkTable


class BitmapDeduplicator:
    """Tracks which values of an integer ``id_column`` have been seen ``within`` each group.

    IDs such as step numbers and request IDs are dense, so each state row holds a bitmap of 64 IDs.
    Duplicates within a batch are removed by an aggregation, whose map-side combine collapses large
    numbers of them before the shuffle.
    """

    def __init__(self, folder: Folder, id_column: str, within: Sequence[str] = ()):
        self._number = id_column
        self._key = [*within, "block"]
        schema = ", ".join(f"{name} bigint" for name in (*self._key, "seen"))
        self.blocks = SinkTable(folder, schema, self._key)

    @contextmanager
    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the distinct rows of a micro-batch that were not seen in any earlier batch.

        Duplicates must match in every column. Each batch is checked against the state from before
        that batch, so a retry yields the same rows.
        """
        indexed_df = batch_df.distinct().selectExpr(
            "*",
            f"shiftright(bigint({self._number}), 6) AS block",
            f"shiftleft(1L, int({self._number} & 63)) AS bit",
        )
        with cached(indexed_df):
            state_df = self.blocks.read(
                before=batch_id, only=indexed_df.select(self._key[0]).distinct()
            )
            new_df = indexed_df.join(state_df, self._key, "left").filter(
                "coalesce(seen, 0) & bit = 0"
            )
            with cached(new_df):
                bitmap_aggs = aliased_columns(seen="bit_or(bit | coalesce(seen, 0))")
                self.blocks.write(
                    new_df.groupBy(*self._key).agg(*bitmap_aggs), batch_id
                )
                yield new_df.select(*batch_df.columns)
