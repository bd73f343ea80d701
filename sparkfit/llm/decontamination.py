"""Detect exact and edited copies of benchmark items in training documents: seed, join, align.

Rare word n-grams from the items serve as seeds. A single corpus scan extracts the passages around
seeds using a size-bounded Bloom filter, so the corpus itself is never shuffled and the benchmark
can be any size. Passages are joined to items on their seeds, and each candidate pair is scored
with Smith-Waterman alignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sparkfit.llm.alignment import MATCH, align
from sparkfit.llm.columns import (
    select_corpus_columns,
    text_or_empty_string,
    exclude_doc_ids,
)
from sparkfit.llm.exchange import pack
from sparkfit.llm.rows import flat_map_rows
from sparkfit.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    chunks,
    enumerate_runs,
    hash_strings,
    split_words,
)
from sparkfit.llm.workspace import workspace
from sparkfit.runtime.frames import broadcast_if_small, collect_bounded

BITS_PER_SEED, MAX_FILTER_BITS = 2048, 1 << 27
# Keep at least this many of each item's rarest seeds, regardless of their frequency.
MIN_SEEDS = 8
_PASSAGE_SCHEMA = (
    "doc_id long, start long, words binary, places binary, seeds array<long>"
)
_ALIGNMENT_SCHEMA = (
    "doc_id long, item long, score long, similarity double, start long, end long"
)


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark with ``item_id`` and ``text`` columns.

    Words are normalized to lowercase letters and digits. A seed is an n-gram of ``seed_words``
    words. It is rare unless it occurs in more than ``max_items`` distinct items or all its words
    are common in the benchmark. The two rarest seeds in every span of ``min_run`` words are also
    kept, regardless of how many items share the span. A passage extends ``margin`` words beyond
    its seeds and is aligned with items that share at least two seeds with it (or one, if a span of
    the item has only one). A matching word scores 2; a substitution, insertion or deletion, -1.

    A document matches an item if the score is at least ``min_similarity`` times the item's maximum
    score, or at least that of ``min_run`` matching words, which catches partial copies of long
    items. Null items and items shorter than a seed never match. Items with identical words get the
    same matches.

    Documents without text or an id never match, and an empty benchmark produces no matches.
    Duplicate rows in either input count once. Texts are never truncated, other columns never cause
    name collisions, and an empty corpus gives an empty result.
    """

    seed_words: int = 3
    max_items: int = 8
    margin: int = 24
    min_similarity: float = 0.5
    min_run: int = 13

    def matches(self, docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the best alignment for each matching document-item pair, the earliest on ties.

        The columns are ``doc_id``, ``item_id``, ``score``, ``similarity``, ``start`` and ``end``.
        Positions index the document's whitespace-separated words, and ``end`` is exclusive.
        """
        with workspace(docs.sparkSession, "decontamination", small_batches=True) as ws:
            all_items_df = ws.table("listed", self._items(benchmark_df))
            items_df = ws.table(
                "items", all_items_df.drop("item_id").dropDuplicates(["item"])
            )
            seeds_df = ws.table("seeds", self._rare_seeds(items_df))
            seed_count = seeds_df.count()
            texts_df = select_corpus_columns(docs).filter("doc_id IS NOT NULL")
            passages_df = ws.table(
                "passages",
                self._passages(texts_df, _build_bloom_filter(seeds_df, seed_count)),
            )

            seed_col = explode(array_distinct("seeds")).alias("seed")
            hits_df = passages_df.select("doc_id", "start", seed_col)
            pairs_df = hits_df.join(broadcast_if_small(seeds_df, seed_count), "seed")
            pairs_df = pairs_df.groupBy("doc_id", "start", "item", "needed").count()
            pairs_df = pairs_df.filter("count >= needed")
            pairs_df = pairs_df.join(passages_df, ["doc_id", "start"]).join(
                items_df, "item"
            )
            pairs_df = pairs_df.select(
                "doc_id", "item", "item_words", "words", "places"
            )
            aligned_df = flat_map_rows(pairs_df, _align_pair, _ALIGNMENT_SCHEMA).filter(
                (col("similarity") >= self.min_similarity)
                | (col("score") >= MATCH * self.min_run)
            )
            sort_key = struct(-col("score"), "start", "end", "score", "similarity")
            best_match = F.min(sort_key).alias("best")
            matches_df = aligned_df.groupBy("doc_id", "item").agg(best_match)
            matches_df = matches_df.join(
                all_items_df.select("item", "item_id").distinct(), "item"
            )
            columns = ["best.score", "best.similarity", "best.start", "best.end"]
            return ws.result(
                "matches", matches_df.select("doc_id", "item_id", *columns)
            )

    def report(self, docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and the most similar item per row."""
        columns = ["item_id", "similarity", "start", "end"]
        best_match = F.min(struct(-col("similarity"), *columns)).alias("best")
        matches_by_doc = self.matches(docs, benchmark_df).groupBy("doc_id")
        matches_by_doc = matches_by_doc.agg(count("*").alias("n_items"), best_match)
        return (
            select_corpus_columns(docs)
            .join(matches_by_doc, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "best IS NOT NULL AS contaminated",
                "coalesce(n_items, 0) AS n_items",
                *(f"best.{name}" for name in columns),
            )
        )

    def apply(self, docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Drop contaminated documents, leaving the remaining rows and all columns unchanged."""
        return exclude_doc_ids(docs, self.matches(docs, benchmark_df))

    def _items(self, benchmark_df: DataFrame) -> DataFrame:
        """Compute each item's word hashes, n-gram hashes and deduplication key."""
        ngram_size = self.seed_words

        def hash_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                words, _ = _normalize_words(chunk["text"])
                word_hashes = hash_strings(words.vocabulary)[words.codes].view(np.int64)
                ngram_hashes = words.windows(ngram_size).hashes.view(np.int64)
                ngram_offsets = counts_to_offsets(
                    np.maximum(words.counts - ngram_size + 1, 0)
                )
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"],
                        "item_words": pa.ListArray.from_arrays(
                            words.bounds, word_hashes
                        ),
                        "grams": pa.ListArray.from_arrays(ngram_offsets, ngram_hashes),
                    }
                )

        texts_df = benchmark_df.select(
            col("item_id").cast("long"), text_or_empty_string().alias("text")
        )
        items_df = texts_df.mapInArrow(
            hash_items, "item_id long, item_words array<long>, grams array<long>"
        )
        return items_df.withColumn("item", xxhash64("item_words"))

    def _rare_seeds(self, items_df: DataFrame) -> DataFrame:
        """Return rare seeds as ``seed``, ``item`` and ``needed`` (minimum hits per passage)."""

        def count_item_frequency(column: str, name: str) -> DataFrame:
            exploded_df = items_df.select(explode(array_distinct(column)).alias(name))
            return exploded_df.groupBy(name).agg(count("*").alias(f"{name}_holders"))

        words_expr = f"slice(item_words, at + 1, {self.seed_words})"
        ngrams_expr = f"transform(grams, (seed, at) -> (seed, at, {words_expr}))"
        ngrams_df = (
            items_df.selectExpr("item", f"inline({ngrams_expr}) AS (seed, at, words)")
            .select("item", "seed", "at", explode("words").alias("word"))
            .join(count_item_frequency("item_words", "word"), "word")
            .groupBy("item", "seed")
            .agg(
                F.min("word_holders").alias("word_holders"),
                collect_set("at").alias("places"),
            )
            .join(count_item_frequency("grams", "seed"), "seed")
        )
        # A seed occurs in no more items than its rarest word. In a large benchmark most words occur
        # in many items, so a word only counts as common if it is also in over 1% of all items.
        max_word_freq = max(self.max_items, items_df.count() // 100)
        is_rare = (col("seed_holders") <= self.max_items) & (
            col("word_holders") <= max_word_freq
        )
        item_window = Window.partitionBy("item")
        rank = row_number().over(
            item_window.orderBy("seed_holders", "word_holders", "seed")
        )
        ranked_df = ngrams_df.withColumns(
            {"rank": rank, "rare": is_rare | (rank <= MIN_SEEDS)}
        )
        ngram = struct("rank", "seed", "rare").alias("gram")
        occurrences_df = ranked_df.withColumn("at", explode("places")).select(
            "item", "at", ngram
        )
        sorted_ngrams = sort_array(collect_list(struct("at", "gram")))["gram"].alias(
            "grams"
        )
        span = max(self.min_run - self.seed_words + 1, 1)
        rarest_per_span = transform(
            sequence(lit(1), greatest(size("grams") - span + 1, lit(1))),
            lambda start: F.slice(
                sort_array(array_distinct(F.slice("grams", start, span))), 1, 2
            ),
        )
        selected_seeds = array_union(
            F.filter("grams", lambda x: x["rare"])["seed"], flatten("rarest")["seed"]
        )
        min_hits = array_min(transform("rarest", lambda span_seeds: size(span_seeds)))
        return (
            occurrences_df.groupBy("item")
            .agg(sorted_ngrams)
            .withColumn("rarest", rarest_per_span)
            .select("item", selected_seeds.alias("seeds"), min_hits.alias("needed"))
            .select(explode("seeds").alias("seed"), "item", "needed")
        )

    def _passages(self, texts_df: DataFrame, bloom_filter: np.ndarray) -> DataFrame:
        """Extract passages around candidate seeds as word hashes and their document positions."""
        ngram_size, margin = self.seed_words, self.margin
        broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(bloom_filter)

        def extract_passages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                words, positions = _normalize_words(chunk["text"])
                ngrams = words.windows(ngram_size)
                hit_idx = np.flatnonzero(
                    _probe_bloom_filter(broadcast_filter.value, ngrams.hashes)
                )
                seeds, doc_idx, seed_starts = (field[hit_idx] for field in ngrams)
                if not len(seeds):
                    continue
                is_boundary = (np.diff(doc_idx) > 0) | (
                    np.diff(seed_starts) > 2 * margin + ngram_size
                )
                seed_offsets = np.flatnonzero(
                    np.concatenate([[True], is_boundary, [True]])
                )
                doc_idx = doc_idx[seed_offsets[:-1]]
                starts = np.maximum(seed_starts[seed_offsets[:-1]] - margin, 0)
                ends = np.minimum(
                    seed_starts[seed_offsets[1:] - 1] + ngram_size + margin,
                    words.counts[doc_idx],
                )
                passage_idx, relative_positions = enumerate_runs(ends - starts)
                word_idx = (words.bounds[doc_idx] + starts)[
                    passage_idx
                ] + relative_positions
                word_hashes = hash_strings(words.vocabulary.take(words.codes[word_idx]))
                word_offsets = counts_to_offsets(ends - starts)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(doc_idx),
                        "start": starts,
                        "words": pack(word_hashes, word_offsets),
                        "places": pack(
                            positions[word_idx].astype(np.int32), word_offsets
                        ),
                        "seeds": pa.ListArray.from_arrays(
                            seed_offsets, seeds.view(np.int64)
                        ),
                    }
                )

        return texts_df.mapInArrow(extract_passages, _PASSAGE_SCHEMA)


def _normalize_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Reduce words to lowercase alphanumerics; return non-empty words and original positions."""
    words = split_words(texts)
    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    words = words._replace(vocabulary=normalized_vocab)
    non_empty = words.spelled()
    return words.only(non_empty), enumerate_runs(words.counts)[1][non_empty]


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter that sets one bit per seed.

    A saturated filter yields more false positives, which the seed join removes.
    """
    num_bits = min(
        MAX_FILTER_BITS, 1 << (BITS_PER_SEED * max(seed_count, 1)).bit_length()
    )
    blocks = seeds.groupBy(expr(f"shiftright(seed & {num_bits - 1}, 6) AS cell"))
    blocks = blocks.agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
    nonzero_blocks = collect_bounded(blocks, num_bits // 64, "filter cells")
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_idx = hashes.view(np.int64) & (64 * len(bloom_filter) - 1)
    return bloom_filter.take(bit_idx >> 6) >> (bit_idx & 63) & 1


def _align_pair(
    doc_id: int, item: int, item_words: list[int], words: bytes, places: bytes
) -> Iterator[tuple]:
    score, start, end = align(np.array(item_words), np.frombuffer(words, np.int64))
    first_pos, last_pos = np.frombuffer(places, np.int32)[[start, end - 1]].tolist()
    yield doc_id, item, score, score / (
        MATCH * len(item_words)
    ), first_pos, last_pos + 1
