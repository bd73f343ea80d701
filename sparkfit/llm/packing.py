"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only a histogram of chunk lengths is collected to the driver. The packing plan built from it gives
the repeat count of each length pattern, and the n-th chunk of a given length is assigned to the
plan's n-th slot for that length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sparkfit.functions.expressions import constant
from sparkfit.llm.columns import select_corpus_columns
from sparkfit.llm.length_patterns import PackingPlan, plan_patterns
from sparkfit.llm.subwords import SubwordEncoder
from sparkfit.llm.words import counts_to_offsets, chunks, enumerate_runs, split_words
from sparkfit.llm.workspace import workspace
from sparkfit.runtime.frames import collect_bounded
from sparkfit.runtime.patterns import replace_column

# Sequences longer than this are planned in multi-token units to bound the number of patterns.
MAX_SIZES = 2048
MIN_SALTS, PIECES_PER_SALT = 64, 1_000_000
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_CHUNK_KEY = ["doc_id", "piece", "ids_crc32"]


def chunk_documents(
    documents: DataFrame, encoder: SubwordEncoder, capacity: int, keep_ids: bool = True
) -> DataFrame:
    """Tokenize documents, including the EOS token, into chunks of at most ``capacity`` tokens.

    ``ids_crc32`` is the checksum of a chunk's token ids encoded as little-endian 32-bit integers.
    """
    broadcast_encoder = encoder.broadcast(documents.sparkSession)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            token_ids, doc_offsets = broadcast_encoder.value.encode(
                split_words(batch["text"])
            )
            token_ids = token_ids.astype("<i4")
            doc_indices, chunk_indices = enumerate_runs(
                -(-np.diff(doc_offsets) // capacity)
            )
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end])
                    for start, end in pairwise(chunk_offsets)
                ],
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(chunk_offsets, token_ids)
            yield pa.record_batch(columns)

    return select_corpus_columns(documents).mapInArrow(
        tokenize_and_chunk, _CHUNK_SCHEMA + ", ids array<int>" * keep_ids
    )


def pack_documents(
    documents: DataFrame,
    encoder: SubwordEncoder,
    capacity: int = 2048,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign each row of ``chunk_documents`` a ``sequence_id`` and an ``offset`` in that sequence.

    Chunks are contiguous within a sequence. Every row is packed, including duplicates and rows with
    a null id. Null or empty text produces only the EOS token. Chunks of equal length are assigned
    to slots in order of hash, then id. Text is never truncated, extra columns are ignored, and
    empty input produces empty output.
    """
    tokens_per_unit = math.ceil(capacity / MAX_SIZES)
    max_size = capacity // tokens_per_unit
    with workspace(documents.sparkSession, "packing", small_batches=True) as ws:
        doc_chunks = ws.table(
            "pieces", chunk_documents(documents, encoder, capacity, keep_ids)
        )
        sized_chunks = doc_chunks.withColumn(
            "size", least(ceil(col("length") / tokens_per_unit), lit(max_size))
        )
        size_counts = collect_bounded(
            sized_chunks.groupBy("size").count(), max_size, "lengths"
        )
        histogram = np.zeros(max_size + 1, np.int64)
        histogram[size_counts["size"].to_numpy()] = size_counts["count"].to_numpy()

        # Safe to broadcast: the number of patterns is bounded regardless of the chunk count.
        sequence_lookup = documents.sparkSession.sparkContext.broadcast(
            _build_sequence_lookup(plan_patterns(histogram))
        )

        def lookup_sequence_ids(slots: pa.Array) -> list[pa.Array]:
            run_starts, shifts = sequence_lookup.value
            slot_ids = slots.to_numpy()
            return [
                pa.array(
                    slot_ids
                    + shifts[np.searchsorted(run_starts, slot_ids, "right") - 1]
                )
            ]

        assigned_chunks = replace_column(
            _with_chunk_index(sized_chunks, histogram),
            "seat",
            "sequence_id long",
            lookup_sequence_ids,
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            desc("length"), *_CHUNK_KEY
        )
        cumulative_length = F.sum("length").over(
            sequence_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = (cumulative_length - col("length")).alias("offset")
        return ws.result(
            "packed", assigned_chunks.select(*doc_chunks.columns, "sequence_id", offset)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks in offset order into one row per sequence.

    Returns ``sequence_id``, the token ``ids``, and the ``offsets`` and ``doc_ids`` of the chunks.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def _with_chunk_index(sized_chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``seat``, a zero-based global chunk index ordered by size, salting to avoid skew."""
    num_salts = max(MIN_SALTS, int(histogram.max()) // PIECES_PER_SALT)
    salted = sized_chunks.withColumn(
        "salt", pmod(xxhash64(*_CHUNK_KEY), lit(num_salts))
    )
    size_offset = expr(
        f"{constant(counts_to_offsets(histogram).tolist(), 'array<long>')}[size]"
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("size").orderBy("salt"))
    group_offset = (size_offset + cumulative_count - col("count")).alias("before")
    group_offsets = (
        salted.groupBy("size", "salt").count().select("size", "salt", group_offset)
    )
    rank = row_number().over(Window.partitionBy("size", "salt").orderBy(*_CHUNK_KEY))
    indexed = salted.join(group_offsets, ["size", "salt"]).withColumn(
        "seat", col("before") + rank - 1
    )
    return indexed.drop("size", "salt", "before")


def _build_sequence_lookup(plan: PackingPlan) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each run of slots and the shift that maps its slots to sequence ids."""
    pattern_counts = np.fromiter(plan.values(), np.int64)
    pattern_indices, _ = enumerate_runs(np.fromiter(map(len, plan), np.int64))
    pattern_indices = pattern_indices[
        np.argsort(np.fromiter(chain.from_iterable(plan), np.int64), kind="stable")
    ]
    run_starts = counts_to_offsets(pattern_counts[pattern_indices])[:-1]
    return run_starts, counts_to_offsets(pattern_counts)[pattern_indices] - run_starts
