"""An exactly-once Parquet sink that supports append, upsert and overwrite from micro-batches.

Each micro-batch writes to its own directory and nothing is modified in place. Readers use the last
committed attempt of each batch, so retrying a batch after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sparkfit.runtime.folders import Folder, OwnedFolder
from sparkfit.runtime.frames import (
    broadcast_if_small,
    aliased_columns,
    create_small_dataframe,
)

CHANGES_PER_SNAPSHOT = 32


class _Commit(NamedTuple):
    batch: int
    is_snapshot: bool
    name: str


def _get_active_commits(
    commits: Sequence[_Commit], before: int | None
) -> list[_Commit]:
    """Return the last attempt of each batch prior to ``before``, from the latest snapshot on."""
    by_batch = {
        commit.batch: commit
        for commit in commits
        if before is None or commit.batch < before
    }
    snapshot_batch_id = max(
        (batch_id for batch_id, commit in by_batch.items() if commit.is_snapshot),
        default=0,
    )
    return [
        commit for batch_id, commit in by_batch.items() if batch_id >= snapshot_batch_id
    ]


def _filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join on integer IDs, with a range predicate that lets Parquet skip old files."""
    (id_col,) = ids_df.columns
    num_ids, min_id, max_id = ids_df.selectExpr(
        "count(*)", f"min({id_col})", f"max({id_col})"
    ).first()
    in_range_df = df.filter(
        f"{id_col} BETWEEN {min_id} AND {max_id}" if num_ids else "FALSE"
    )
    return in_range_df.join(broadcast_if_small(ids_df, num_ids), id_col, "semi")


@dataclass(frozen=True)
class SinkTable:
    """A table with a DDL ``schema`` and an optional unique ``key``.

    An upsert writes only the changed rows, and readers keep the latest row per key (merge-on-read).
    After ``changes_per_snapshot`` batches the table is compacted into a snapshot to keep reads
    cheap. Directories older than the last two snapshots are no longer read. Those written by this
    process are deleted; those from earlier runs can be left to the storage lifecycle policy.
    """

    folder: Folder
    schema: str
    key: Sequence[str] = ()
    changes_per_snapshot: int = CHANGES_PER_SNAPSHOT
    _made: list[tuple[int, OwnedFolder]] = field(
        default_factory=list, init=False, repr=False
    )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows, or append them if the table has no key."""
        changes_df = self._stamped(df, batch_id)
        if (
            self.key
            and len(_get_active_commits(self._commits(), batch_id))
            >= self.changes_per_snapshot
        ):
            combined_df = changes_df.unionByName(self._scan(before=batch_id))
            self._commit(self._newest(combined_df), batch_id, "snapshot")
        else:
            self._commit(changes_df, batch_id, "changes")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of the given batch."""
        self._commit(self._stamped(df, batch_id), batch_id, "snapshot")

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``only`` is an optional single-column DataFrame of IDs to filter by.
        """
        df = self._scan(before)
        if only is not None and not df.isLocal():
            df = _filter_by_ids(df, only)
        return (self._newest(df) if self.key else df).selectExpr(*self._columns)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return (
            self._scan(before=batch_id + 1)
            .filter(f"_batch = {batch_id}")
            .drop("_batch")
        )

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there are no commits."""
        return max((commit.batch for commit in self._commits()), default=-1) + 1

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr(*self._columns, f"{batch_id}L AS _batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"max_by({name}, _batch)"
            for name in self._columns
            if name not in self.key
        }
        return df.groupBy(*self.key).agg(
            *aliased_columns(**agg_exprs, _batch="max(_batch)")
        )

    def _commit(self, versioned_df: DataFrame, batch_id: int, commit_type: str) -> None:
        commits = self._commits()
        attempt = sum(commit.batch == batch_id for commit in commits)
        target = OwnedFolder(
            self.folder, f"batch-{batch_id:012d}-{attempt:04d}-{commit_type}"
        )
        versioned_df.write.parquet(target.path)
        self._made.append((batch_id, target))
        # A retry of this batch needs only the preceding table state, so delete anything older.
        min_retained_batch_id = min(
            (commit.batch for commit in _get_active_commits(commits, batch_id)),
            default=0,
        )
        while self._made[0][0] < min_retained_batch_id:
            self._made.pop(0)[1].remove()

    def _commits(self) -> list[_Commit]:
        """List completed commits, ordered by batch ID and then by attempt."""
        commits = []
        for name in self.folder.finished_tables("batch-"):
            _, batch_id, _, commit_type, _ = name.split("-")
            commits.append(_Commit(int(batch_id), commit_type == "snapshot", name))
        return commits

    def _scan(self, before: int | None) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, _batch bigint"
        if paths := [
            (self.folder / commit.name).path
            for commit in _get_active_commits(self._commits(), before)
        ]:
            return spark.read.schema(schema).parquet(*paths)
        return create_small_dataframe(spark, [], schema)
