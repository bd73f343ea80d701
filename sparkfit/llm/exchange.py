"""Shuffle utilities for data with one or more numeric values per word of a corpus.

One Spark row per value would take several times the size of the value itself, so all values that a
task sends to the same destination are packed into arrays in a single row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from sparkfit.llm.words import find_run_offsets

SHARD_BYTES = 4 << 20
SHARDS_PER_PARTITION = 2
_HALF_BITS = np.uint64(32)


def estimate_num_shards(texts: DataFrame) -> int:
    """Estimate a shard count that keeps shards small and gives every task some work."""
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + lit(16).cast("long"))).first()[0] or 0
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        SHARDS_PER_PARTITION * num_partitions, math.ceil(total_bytes / SHARD_BYTES)
    )


def assign_shard(num_shards: int, content_col: str = "text") -> Column:
    """Assign a shard by hashing ``doc_id``, falling back to ``content_col`` for null ids."""
    key = coalesce(col("doc_id"), xxhash64(content_col))
    return pmod(xxhash64(key), lit(num_shards)).alias("shard")


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` delimited by ``offsets`` into one binary element."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and offsets. Null elements are treated as empty."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = packed.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    byte_offsets = np.frombuffer(offset_buffer, offset_type)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]).astype(np.int64) // values.itemsize


def route(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by destination, returning stable sort indices, group offsets and group destinations."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    offsets = find_run_offsets(downcast[order])
    return order, offsets, destinations[order[offsets[:-1]]].astype(np.int64)


class KeyCounts(NamedTuple):
    """Distinct 64-bit keys in ascending order, and a count for each."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


def truncate_keys(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Halve the shuffle size of keys in ``with_corpus_counts``, allowing occasional collisions."""
    return (keys >> _HALF_BITS) % np.uint64(num_shards) << _HALF_BITS | keys.astype(
        np.uint32
    )


def with_corpus_counts(
    sharded: DataFrame,
    num_shards: int,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    finalize_fn: Callable[[pa.Table, KeyCounts], pa.Table],
    schema: str,
    at_least: int = 1,
) -> DataFrame:
    """Process each ``shard`` of a corpus with the corpus-wide counts of its keys.

    ``count_fn`` returns a shard's distinct keys and their local counts. These are summed in hash
    buckets, and totals of ``at_least`` or more are sent back to the originating shards.
    ``finalize_fn`` receives a shard's rows and those totals. A shard sends each key once regardless
    of its frequency, and no task ever holds the whole vocabulary.
    """
    message_schema = (
        "sender long, receiver long, high binary, low binary, counts binary"
    )

    def pack_messages(
        sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ):
        order, offsets, unique_receivers = route(receivers)
        keys = keys[order]
        return pa.table(
            {
                "sender": np.full(len(unique_receivers), sender, np.int64),
                "receiver": unique_receivers,
                "high": pack((keys >> _HALF_BITS).astype(np.uint32), offsets),
                "low": pack(keys.astype(np.uint32), offsets),
                "counts": pack(counts[order].astype(np.int64, copy=False), offsets),
            }
        )

    def unpack_messages(
        messages: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, offsets = unpack_arrays(messages["counts"], np.int64)
        high, low = (
            unpack_arrays(messages[half], np.uint32)[0] for half in ("high", "low")
        )
        keys = high.astype(np.uint64) << _HALF_BITS | low
        order = np.argsort(keys)
        senders = np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
        return keys[order], counts[order], senders[order]

    def emit_partial_counts(rows: pa.Table) -> pa.Table:
        keys, counts = count_fn(rows)
        return pack_messages(
            rows["shard"][0].as_py(),
            (keys >> _HALF_BITS) % np.uint64(num_shards),
            keys,
            counts,
        )

    def sum_counts(messages: pa.Table) -> pa.Table:
        keys, counts, senders = unpack_messages(messages)
        offsets = find_run_offsets(keys)
        totals = np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
        mask = totals >= at_least
        return pack_messages(
            messages["receiver"][0].as_py(), senders[mask], keys[mask], totals[mask]
        )

    def finalize_shard(rows: pa.Table, messages: pa.Table) -> pa.Table:
        return finalize_fn(rows, KeyCounts(*unpack_messages(messages)[:2]))

    partial_counts = sharded.groupBy("shard").applyInArrow(
        emit_partial_counts, message_schema
    )
    corpus_counts = partial_counts.groupBy("receiver").applyInArrow(
        sum_counts, message_schema
    )
    aliased = sharded.toDF(*sharded.columns)
    cogrouped = aliased.groupBy("shard").cogroup(corpus_counts.groupBy("receiver"))
    return cogrouped.applyInArrow(finalize_shard, schema)
