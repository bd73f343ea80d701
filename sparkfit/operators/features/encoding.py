"""Categorical encoders whose vocabularies may be too large for a single machine.

All columns are counted in one pass into a single vocabulary table, which stays a DataFrame. Each
column's vocabulary size is measured at fit time and determines its join strategy at transform time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import IntegralType, NumericType

from sparkfit.functions.expressions import category_key, is_finite, number, quoted
from sparkfit.operators.features.stage import (
    FeatureEstimator,
    FeatureTransformer,
    project,
)
from sparkfit.operators.ordering import with_rank
from sparkfit.runtime.frames import (
    collect_bounded,
    checkpoint_reliably,
    aliased_columns,
)

BROADCAST_THRESHOLD_BYTES = 32 << 20
ENTRY_OVERHEAD_BYTES = 48
# A hot key covers at least this fraction of the training rows, so a column has at most 1,000.
HOT_KEY_FRACTION = 0.001
MAX_HOT_KEY_BYTES = 16 << 10


@dataclass
class VocabularyModel(FeatureTransformer):
    """Look up the encoded value of each category in ``columns`` and write it to ``outputs``.

    ``entries`` has the columns column_no, key, value and hot. Columns share one broadcast as long
    as their combined ``sizes`` fit in ``broadcast_bytes``. For the remaining columns, only hot keys
    are broadcast and the rest use a sort-merge join, so hot keys cannot skew the shuffle.
    """

    columns: Sequence[str]
    outputs: Sequence[str]
    entries: DataFrame
    sizes: Sequence[int]
    default: float | None = None
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    def _transform(self, df: DataFrame) -> DataFrame:
        present_indices = [
            col_idx
            for col_idx, column in enumerate(self.columns)
            if column in df.columns
        ]
        broadcast_indices = self._fitting_one_broadcast(present_indices)
        broadcast_df = self.entries.filter(col("column_no").isin(broadcast_indices))
        joined_df, output_exprs = df, {}
        for col_idx in present_indices:
            join_key = category_key(str(col_idx), quoted(self.columns[col_idx]))
            value_col = f"_value_{col_idx}"
            if col_idx in broadcast_indices:
                joined_df = _join_lookup(
                    joined_df, join_key, broadcast(broadcast_df), value_col
                )
            else:
                lookup_df = self.entries.filter(f"column_no = {col_idx}")
                joined_df = _join_large_lookup(
                    joined_df, join_key, lookup_df, value_col, df.columns
                )
            fallback = "NULL" if self.default is None else number(self.default)
            output_exprs[self.outputs[col_idx]] = f"coalesce({value_col}, {fallback})"
        temp_columns = set(joined_df.columns) - set(df.columns)
        return project(joined_df, {}, output_exprs).drop(*temp_columns)

    def _fitting_one_broadcast(self, col_indices: list[int]) -> list[int]:
        selected, total_bytes = [], 0
        for col_idx in sorted(col_indices, key=self.sizes.__getitem__):
            total_bytes += self.sizes[col_idx]
            if total_bytes <= self.broadcast_bytes:
                selected.append(col_idx)
        return selected


def _join_lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, value_col: str
) -> DataFrame:
    renamed_df = lookup_df.selectExpr(
        f"key AS {value_col}_key", f"value AS {value_col}"
    )
    return df.join(renamed_df, expr(f"{join_key} = {value_col}_key"), "left")


def _join_large_lookup(
    df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    value_col: str,
    input_columns: Sequence[str],
) -> DataFrame:
    is_hot = f"hot AND octet_length(key) <= {MAX_HOT_KEY_BYTES}"
    hot_joined_df = _join_lookup(
        df, join_key, broadcast(lookup_df.filter(is_hot)), f"{value_col}_hot"
    )
    # To avoid shuffle skew, rows already matched by the broadcast get salted keys that never match.
    salt_columns = [
        quoted(c) for c, dtype in df.dtypes if c in input_columns and "<" not in dtype
    ]
    salted_key = f"concat('~', hash({', '.join([join_key, *salt_columns])}))"
    cold_key = f"IF({value_col}_hot IS NULL, {join_key}, {salted_key})"
    cold_lookup_df = lookup_df.filter(f"NOT ({is_hot})").hint("merge")
    joined_df = _join_lookup(
        hot_joined_df, cold_key, cold_lookup_df, f"{value_col}_cold"
    )
    return joined_df.selectExpr(
        "*", f"coalesce({value_col}_hot, {value_col}_cold) AS {value_col}"
    )


def _collect_vocabulary_stats(
    counts_df: DataFrame, num_columns: int, **extra_aggs: str
) -> list[dict]:
    """Collect each vocabulary's entry count, size in bytes and source row count, in column order."""
    aggs = {
        "entries": "count(*)",
        "size": f"sum(octet_length(key) + {ENTRY_OVERHEAD_BYTES})",
        "total": "sum(times)",
        **extra_aggs,
    }
    summary_df = counts_df.groupBy("column_no").agg(*aliased_columns(**aggs))
    records = collect_bounded(summary_df, num_columns, "columns").to_pylist()
    column_stats = {record["column_no"]: record for record in records}
    return [
        column_stats.get(col_idx, dict.fromkeys(aggs, 0))
        for col_idx in range(num_columns)
    ]


@dataclass
class TargetEncoder(FeatureEstimator):
    """Add ``<column>_encoded``: the category's mean label, smoothed towards the global mean.

    For n rows with label sum k and global mean g, this is (k + smoothing * g) / (n + smoothing).
    Null is its own category. Unseen categories and those with fewer than ``min_rows`` rows get g.
    """

    columns: Sequence[str]
    label: str
    smoothing: float = 1.0
    min_rows: int = 1

    def _fit(self, df: DataFrame) -> VocabularyModel:
        label = f"double({quoted(self.label)})"
        keys = ", ".join(
            category_key(str(i), quoted(c)) for i, c in enumerate(self.columns)
        )
        counts_df = checkpoint_reliably(
            df.filter(is_finite(label))
            .selectExpr(
                f"{label} AS y", f"posexplode(array({keys})) AS (column_no, key)"
            )
            .groupBy("column_no", "key")
            .agg(*aliased_columns(times="count(*)", label_sum="sum(y)"))
        )
        vocab_stats = _collect_vocabulary_stats(
            counts_df, len(self.columns), label_total="sum(label_sum)"
        )
        total_rows = vocab_stats[0]["total"]
        if total_rows == 0:
            raise ValueError("target encoding needs labelled rows to fit on")
        global_mean = vocab_stats[0]["label_total"] / total_rows
        prior = number(self.smoothing * global_mean)
        weight = number(self.smoothing)
        entries_df = counts_df.filter(f"times >= {self.min_rows}").selectExpr(
            "column_no",
            "key",
            f"(label_sum + {prior}) / (times + {weight}) AS value",
            f"times >= {number(total_rows * HOT_KEY_FRACTION)} AS hot",
        )
        outputs = [f"{column}_encoded" for column in self.columns]
        sizes = [stats["size"] for stats in vocab_stats]
        return VocabularyModel(
            list(self.columns), outputs, entries_df, sizes, global_mean
        )


@dataclass
class RankEncoder(FeatureEstimator):
    """Replace each value with its 0-based rank among the column's distinct training values.

    Numbers sort by value and strings by code point. Null and unseen values become null.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> RankEncoderModel:
        structs = ", ".join(
            self._cell(df, col_idx) for col_idx in range(len(self.columns))
        )
        counts_df = checkpoint_reliably(
            df.selectExpr(f"inline(array({structs}))")
            .filter("present")
            .groupBy("column_no", "whole", "real", "key")
            .agg(*aliased_columns(times="count(*)"))
        )
        vocab_stats = _collect_vocabulary_stats(counts_df, len(self.columns))
        hot_threshold = max(stats["total"] for stats in vocab_stats) * HOT_KEY_FRACTION
        ranked_df = with_rank(
            counts_df, ["column_no"], ["whole", "real", "key"], "value"
        )
        entries_df = ranked_df.selectExpr(
            "column_no", "key", "value", f"times >= {hot_threshold}D AS hot"
        )
        return RankEncoderModel(
            list(self.columns),
            list(self.columns),
            checkpoint_reliably(entries_df),
            [stats["size"] for stats in vocab_stats],
            distinct={
                name: stats["entries"] for name, stats in zip(self.columns, vocab_stats)
            },
        )

    def _cell(self, df: DataFrame, col_idx: int) -> str:
        """Build a SQL struct with a column's category key and type-specific sort keys."""
        name = self.columns[col_idx]
        dtype = df.schema[name].dataType
        value = quoted(name)
        int_key = value if isinstance(dtype, IntegralType) else "0"
        float_key = value if isinstance(dtype, NumericType) and int_key == "0" else "0"
        return (
            f"named_struct('column_no', {col_idx}, 'present', {value} IS NOT NULL, "
            f"'whole', bigint({int_key}), 'real', double({float_key}), "
            f"'key', {category_key(str(col_idx), value)})"
        )


@dataclass
class RankEncoderModel(VocabularyModel):
    """A fitted ``RankEncoder`` that also stores each column's cardinality."""

    distinct: dict[str, int] | None = None
