"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks, and every block is a reference for all later documents.
An inverted index of word n-grams identifies the references that may share a long factor (match)
with a block. The block is factorized greedily against each of them at word level, and its long
factors are the duplicate spans. Hashes only select candidates: removal requires an exact match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set

from sparkfit.llm.columns import select_corpus_columns
from sparkfit.llm.exchange import pack, route, estimate_num_shards, unpack_arrays
from sparkfit.llm.rows import flat_map_rows
from sparkfit.llm.words import chunks, find_run_offsets, split_words
from sparkfit.llm.workspace import workspace

_LINK_COLUMNS = ["doc_id", "block", "source_id", "source_block"]
_POSTING_COLUMNS = ["hashes", "id_gaps", "blocks", "links"]
_FACTOR_SCHEMA = (
    "doc_id long, start long, length long, source_id long, source_start long"
)
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>, text string"
)


def find_long_factors(
    words: Sequence, reference: Sequence, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily match words to a reference, yielding ``(start, length, source_start)`` per factor.

    Factors have at least ``min_words`` words. A standard parse resumes at the end of a factor and
    misses matches that start inside it and end shortly after, so n-grams that cross a factor
    boundary are also checked.
    """

    def iter_ngrams(sequence: Sequence) -> Iterator[tuple]:
        return zip(*(sequence[offset:] for offset in range(min_words)), strict=False)

    index = defaultdict(list)
    for source_start, ngram in enumerate(iter_ngrams(reference)):
        index[ngram].append(source_start)

    cursor = 0
    for start, ngram in enumerate(iter_ngrams(words)):
        if start < cursor or ngram not in index:
            continue
        best_length, best_source_start = 0, 0
        for source_start in index[ngram]:
            max_length = min(len(words) - start, len(reference) - source_start)
            length = min_words
            if max_length <= best_length:
                break
            while (
                length < max_length
                and words[start + length] == reference[source_start + length]
            ):
                length += 1
            if length > best_length:
                best_length = length
                best_source_start = source_start
        yield start, best_length, best_source_start
        cursor = start + best_length - min_words + 1


@dataclass(frozen=True)
class SubstringDedup:
    """Finds spans of ``min_words`` or more words that also occur in a document with a smaller id.

    Words are compared without normalization. Matching uses the original input, so the first
    document containing a passage keeps all its occurrences. ``block_words`` affects performance,
    not which words are removed.

    Null text has no words. Rows with the same id are treated as one document, and each receives its
    result. Rows with a null id are neither deduplicated nor used as references. Texts are never
    truncated, extra columns are ignored, and empty input produces empty output.
    """

    min_words: int = 13
    block_words: int = 256

    def factors(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``length``, ``source_id`` and ``source_start`` per factor.

        Offsets and lengths are in words. Factors may overlap, and together cover exactly the
        duplicate words. If several earlier documents match, the reported source may depend on the
        table's layout.
        """
        corpus_df = select_corpus_columns(documents).filter("doc_id IS NOT NULL")
        block_size = self.block_words
        min_words = self.min_words

        def factorize_block(doc_id, block, source_id, source_block, passage, reference):
            matches = find_long_factors(passage.split(), reference.split(), min_words)
            for start, length, source_start in matches:
                yield doc_id, block * block_size + start, length, source_id, source_block * block_size + source_start

        with workspace(documents.sparkSession, "substring-dedup") as ws:
            links_df = ws.table("links", self._references(corpus_df))
            blocks_df = self._blocks(corpus_df)
            sources_df = blocks_df.toDF("source_id", "source_block", "reference")
            pairs_df = links_df.join(blocks_df, _LINK_COLUMNS[:2]).join(
                sources_df, _LINK_COLUMNS[2:]
            )
            pairs_df = pairs_df.select(*_LINK_COLUMNS, "passage", "reference")
            return ws.result(
                "factors", flat_map_rows(pairs_df, factorize_block, _FACTOR_SCHEMA)
            )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed``, merged ``spans`` and cleaned ``text``.

        Spans are end-exclusive word offsets. ``text`` is the remaining words joined by one space.
        """
        span = array("start", col("start") + col("length"))
        spans_df = (
            self.factors(documents)
            .groupBy("doc_id")
            .agg(collect_set(span).alias("spans"))
        )
        joined_df = select_corpus_columns(documents).join(spans_df, "doc_id", "left")
        joined_df = joined_df.select("doc_id", col("text").cast("binary"), "spans")
        return flat_map_rows(joined_df, _remove_duplicate_spans, _CLEANED_SCHEMA)

    def _blocks(self, corpus_df: DataFrame) -> DataFrame:
        """Split texts into overlapping blocks.

        Block b contains every n-gram that starts in the b-th group of ``block_words`` words.
        """
        block_size = self.block_words
        overlap = self.min_words - 1

        def split_into_blocks(doc_id: int, text: bytes) -> Iterator[tuple]:
            words = text.split()
            for block, start in enumerate(range(0, len(words) - overlap, block_size)):
                yield doc_id, block, b" ".join(
                    words[start : start + block_size + overlap]
                )

        binary_df = corpus_df.select("doc_id", col("text").cast("binary"))
        return flat_map_rows(
            binary_df, split_into_blocks, "doc_id long, block long, passage binary"
        )

    def _references(self, corpus_df: DataFrame) -> DataFrame:
        """For each n-gram seen in an earlier document, link its block to one matching source block.

        Each chunk of documents resolves its duplicates locally and emits postings only for first
        occurrences. This limits skew: even a very common n-gram adds just one entry per chunk to
        its bucket.
        """
        num_buckets = estimate_num_shards(corpus_df)
        block_size = self.block_words
        min_words = self.min_words

        def emit_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                hashes, row_indices, starts = split_words(chunk["text"]).windows(
                    min_words
                )
                ids = chunk["doc_id"].to_numpy()[row_indices]
                blocks = (starts // block_size).astype(np.int32)
                links, resolved = _link_to_first_occurrence(hashes, ids, blocks)
                unresolved = np.delete(np.arange(len(hashes)), resolved)
                order, offsets, bucket_ids = route(
                    (hashes[unresolved] >> np.uint64(32)) % np.uint64(num_buckets)
                )
                unresolved = unresolved[order]
                yield _build_postings_batch(
                    bucket_ids,
                    hashes=pack(hashes[unresolved], offsets),
                    id_gaps=pack(_delta_encode(ids[unresolved], offsets), offsets),
                    blocks=pack(blocks[unresolved], offsets),
                )
                links = links.group_by(_LINK_COLUMNS, use_threads=False).aggregate([])
                order, offsets, bucket_ids = route(
                    links["doc_id"].to_numpy() % num_buckets
                )
                records = np.column_stack(links.columns)[order]
                yield _build_postings_batch(
                    bucket_ids,
                    links=pack(records.ravel(), len(_LINK_COLUMNS) * offsets),
                )

        def resolve_links(postings: pa.Table) -> pa.Table:
            hashes, _ = unpack_arrays(postings["hashes"], np.uint64)
            blocks, _ = unpack_arrays(postings["blocks"], np.int32)
            ids = _delta_decode(*unpack_arrays(postings["id_gaps"], np.int64))
            links, _ = _link_to_first_occurrence(hashes, ids, blocks)
            local_links = unpack_arrays(postings["links"], np.int64)[0].reshape(
                -1, len(_LINK_COLUMNS)
            )
            return pa.concat_tables(
                [links, pa.table(list(local_links.T), _LINK_COLUMNS)]
            )

        posting_fields = ", ".join(f"{name} binary" for name in _POSTING_COLUMNS)
        # Sorting by id makes chunking deterministic across task retries and keeps id deltas small.
        postings_df = corpus_df.sortWithinPartitions("doc_id").mapInArrow(
            emit_postings, f"bucket long, {posting_fields}"
        )
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        return (
            postings_df.groupBy("bucket").applyInArrow(resolve_links, schema).distinct()
        )


def _build_postings_batch(
    bucket_ids: np.ndarray, **columns: pa.Array
) -> pa.RecordBatch:
    nulls = pa.nulls(len(bucket_ids), pa.binary())
    return pa.record_batch(
        {"bucket": bucket_ids}
        | {name: columns.get(name, nulls) for name in _POSTING_COLUMNS}
    )


def _delta_encode(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each segment as its first id followed by deltas, which compress well in a shuffle."""
    deltas = np.diff(ids, prepend=0)
    deltas[offsets[:-1]] = ids[offsets[:-1]]
    return deltas


def _delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(deltas)])
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _link_to_first_occurrence(
    hashes: np.ndarray, ids: np.ndarray, blocks: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Link n-grams in later documents to their first occurrence.

    Return the links and the indices of the resolved entries.
    """
    order = np.argsort(hashes)
    run_lengths = np.diff(find_run_offsets(hashes[order]))
    dup_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    dup_indices = dup_indices[
        np.lexsort((blocks[dup_indices], ids[dup_indices], hashes[dup_indices]))
    ]
    offsets = find_run_offsets(hashes[dup_indices])
    first_indices = np.repeat(dup_indices[offsets[:-1]], np.diff(offsets))
    is_later_doc = ids[dup_indices] > ids[first_indices]
    is_repeat_in_block = (dup_indices != first_indices) & (
        blocks[dup_indices] == blocks[np.roll(dup_indices, 1)]
    )

    columns = [
        values[indices[is_later_doc]]
        for indices in (dup_indices, first_indices)
        for values in (ids, blocks)
    ]
    links = pa.table([column.astype(np.int64) for column in columns], _LINK_COLUMNS)
    return links, dup_indices[is_later_doc | is_repeat_in_block]


def _remove_duplicate_spans(
    doc_id: int | None, text: bytes, found: list[list[int]] | None
) -> Iterator[tuple]:
    words, spans = text.split(), []
    for start, end in sorted(found or ()):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    retained_words, cursor = [], 0
    for span in spans:
        retained_words += words[cursor : span["start"]]
        cursor = span["end"]
    retained_words += words[cursor:]
    yield doc_id, len(words), len(words) - len(retained_words), spans, b" ".join(
        retained_words
    )
