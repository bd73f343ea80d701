"""Score documents with a causal self-attention model trained on the corpus itself.

Training runs for one epoch over all training tokens. Documents are hash-partitioned into shards,
which are processed in rounds (``waves``). Each shard runs gradient descent from the current
weights, and Spark averages the results to get the next round's weights. Sharding depends only on
the rows, so the model is independent of the cluster and table layout, and task retries are
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode

from sparkfit.llm.attention import CausalAttention, ContextWindows
from sparkfit.llm.columns import text_or_empty_string
from sparkfit.llm.exchange import (
    KeyCounts,
    pack,
    estimate_num_shards,
    assign_shard,
    unpack_arrays,
    with_corpus_counts,
)
from sparkfit.llm.subwords import BytePairEncoder
from sparkfit.llm.words import TokenizedTexts, chunks, hash_strings, split_words
from sparkfit.llm.workspace import workspace
from sparkfit.runtime.frames import collect_bounded
from sparkfit.runtime.patterns import tree_reduce

SCORED_WINDOWS = 240
MAX_TRAINING_TASKS = 20_000
_TOKEN_ID_DTYPE = np.uint16
# Weights are averaged in fixed point because integer sums are order-independent.
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the mapping from subword ids to its vocabulary slots.

    Frequent ids get a dedicated slot. Rare ids share a slot and split its probability in proportion
    to their smoothed counts, so the probabilities of all ids sum to one in any context.
    """

    network: CausalAttention
    weights: np.ndarray
    slot_of: np.ndarray
    log_share: np.ndarray
    overlap: int

    def log_likelihoods(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability, given concatenated ids and text offsets."""
        network = self.network
        log_probs = self.log_share.take(ids)
        weights = network.views(self.weights)
        windows = ContextWindows(
            self.slot_of.take(ids), offsets, network.context, self.overlap
        )
        for start in range(0, len(windows), SCORED_WINDOWS):
            batch = windows.batch(slice(start, start + SCORED_WINDOWS))
            log_probs[
                batch.places[0] : batch.places[-1] + 1
            ] += network.log_likelihoods(weights, batch)
        return log_probs

    def score(self, tokens: DataFrame) -> DataFrame:
        """Replace the packed ``ids`` of tokenized documents with ``score`` and ``n_subwords``."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "ids"):
                ids, offsets = unpack_arrays(chunk["ids"], _TOKEN_ID_DTYPE)
                log_probs = self.log_likelihoods(ids, offsets)
                scores = np.add.reduceat(
                    log_probs, offsets[:-1], dtype=np.float64
                ) / math.log(10)
                chunk = chunk.drop_columns("ids").append_column(
                    "score", pa.array(scores)
                )
                yield chunk.append_column("n_subwords", pa.array(np.diff(offsets)))

        passthrough_ddl = tokens.drop("ids").schema.toDDL()
        return tokens.mapInArrow(
            score_batches, f"{passthrough_ddl}, score double, n_subwords long"
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. A shard has up to about ``shard_tokens`` tokens and ``steps`` updates."""

    network: CausalAttention = field(default_factory=CausalAttention)
    overlap: int = 4
    waves: int = 3
    min_shards: int = 4
    shard_tokens: int = 900_000
    steps: int = 256
    learning_rate: float = 0.05
    seed: int = 0

    def fit(self, tokens: DataFrame, vocabulary_size: int) -> LanguageModel:
        """Train on all rows of packed ``ids``. Empty input yields a near-uniform model."""

        def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
            id_chunks = (
                unpack_arrays(chunk["ids"], _TOKEN_ID_DTYPE)[0]
                for chunk in chunks([batch], "ids")
            )
            return sum(np.bincount(ids, minlength=vocabulary_size) for ids in id_chunks)

        counts = tree_reduce(tokens.select("ids"), count_tokens, np.add, fan_in=8)
        counts = np.zeros(vocabulary_size, np.int64) if counts is None else counts
        id_to_slot = _assign_slots(counts, self.network.slots)
        slot_counts = np.bincount(id_to_slot, counts + 0.5, self.network.slots)
        weights = self.network.initial(slot_counts, self.seed)

        shards_per_round = max(
            self.min_shards, math.ceil(counts.sum() / self.shard_tokens / self.waves)
        )
        sharded = tokens.select(
            "doc_id", "ids", assign_shard(shards_per_round * self.waves, "ids")
        )
        for round_index in range(self.waves):
            rows = sharded.filter(col("shard") % self.waves == round_index)
            rows = rows.withColumn("shard", (col("shard") / self.waves).cast("int"))
            rows = rows.repartitionById(
                min(shards_per_round, MAX_TRAINING_TASKS), "shard"
            )
            weights = self._wave(
                rows, weights, id_to_slot, self.learning_rate / (1 + round_index)
            )
        log_share = np.log((counts + 0.5) / slot_counts[id_to_slot]).astype(np.float32)
        return LanguageModel(self.network, weights, id_to_slot, log_share, self.overlap)

    def _wave(
        self,
        rows: DataFrame,
        weights: np.ndarray,
        id_to_slot: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
            ids, offsets = unpack_arrays(shard["ids"], _TOKEN_ID_DTYPE)
            windows = ContextWindows(
                id_to_slot.take(ids), offsets, self.network.context, overlap=0
            )
            # An unpickled array has its own dtype instance, which makes `np.add.at` very slow.
            local_weights = self._descend(
                windows, weights.astype(np.float32), learning_rate
            )
            quantized = np.rint(local_weights * _FIXED_POINT_SCALE).astype(np.int64)
            return pa.table(
                {"weights": pa.ListArray.from_arrays([0, len(quantized)], quantized)}
            )

        shard_weights = rows.groupBy("shard").applyInArrow(
            train_shard, "weights array<long>"
        )
        mean = (F.sum("col") / count("*") / _FIXED_POINT_SCALE).alias("mean")
        means = shard_weights.select(posexplode("weights")).groupBy("pos").agg(mean)
        averaged = collect_bounded(means, len(weights), "weights").sort_by("pos")
        return (
            averaged["mean"].to_numpy().astype(np.float32)
            if averaged.num_rows
            else weights
        )

    def _descend(
        self, windows: ContextWindows, weights: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one Adam epoch over shuffled windows, with linear learning rate decay to zero."""
        gradient, momentum, variance = (np.zeros_like(weights) for _ in range(3))
        weight_views = self.network.views(weights)
        gradient_views = self.network.views(gradient)
        order = np.random.default_rng(self.seed).permutation(len(windows))
        batches = np.array_split(order, min(self.steps, len(order)))
        for step, indices in enumerate(batches, start=1):
            self.network.log_likelihoods(
                weight_views, windows.batch(indices), gradient_views
            )
            # A small epsilon keeps the moments of unused weights out of the slow subnormal range.
            gradient += 1e-12
            momentum += 0.1 * (gradient - momentum)
            variance += 0.01 * (gradient * gradient - variance)
            decay = 1 - (step - 1) / len(batches)
            step_size = (
                learning_rate * decay * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            weights -= step_size * momentum / (np.sqrt(variance) + 1e-5)
        return weights


def _assign_slots(counts: np.ndarray, num_slots: int) -> np.ndarray:
    """Assign slots by descending frequency; overflow ids share the last quarter round-robin."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    num_shared = num_slots // 4
    return np.where(
        ranks < num_slots, ranks, num_slots - num_shared + ranks % num_shared
    ).astype(np.uint16)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    encoder: BytePairEncoder,
    config: TrainingConfig | None = None,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, and score all documents.

    Text is ASCII-lowercased first. ``score`` is the model's log10 probability of a text's
    ``n_subwords`` ids, including the end-of-text token. ``base_score`` is a word unigram baseline:
    the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over the text's ``n_tokens`` tokens (words plus
    end-of-text), where c is a token's training count, N is ``train_tokens`` and V is the training
    vocabulary size. ``n_known`` counts the tokens with c > 0. A null or empty text consists of only
    the end-of-text token. Rows where ``held_out`` is null are included in training.
    """
    if encoder.end_id > np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError("the tokenizer's ids must fit in 16 bits")
    texts = documents.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty_string().alias("text"),
    )
    with workspace(documents.sparkSession, "language-model") as ws:
        tokens = ws.table("tokens", _tokenise(texts, encoder))
        train_set = tokens.filter("NOT held_out")
        totals = train_set.agg(F.sum("n_tokens"), F.sum("rarity")).first()
        num_train_tokens, num_distinct = (value or 0 for value in totals)
        model = (config or TrainingConfig()).fit(train_set, encoder.end_id + 1)
        log_normalizer = math.log10(num_train_tokens + 0.5 * (round(num_distinct) + 1))
        with_baseline = tokens.select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(num_train_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
            "ids",
        )
        return ws.result("scores", model.score(with_baseline))


def _tokenise(texts: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Encode each document as packed subword ids and aggregate its words' training counts.

    ``rarity`` is the sum of 1 / count, so its total over the training set is the vocabulary size.
    """
    num_shards = estimate_num_shards(texts)
    broadcast_encoder = encoder.broadcast(texts.sparkSession)

    def extract_words(rows: pa.Table) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the words and a hash key per vocabulary entry, with the end-of-text key last."""
        words = split_words(pc.ascii_lower(rows["text"].combine_chunks()))
        return words, hash_strings(
            pa.concat_arrays([words.vocabulary, pa.array(["\n"])])
        )

    def count_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, keys = extract_words(rows)
        is_train = ~rows["held_out"].to_numpy()
        counts = np.bincount(
            words.codes[np.repeat(is_train, words.counts)], minlength=len(keys)
        )
        counts[-1] = is_train.sum()
        return keys, counts

    def encode_shard(rows: pa.Table, corpus_counts: KeyCounts) -> pa.Table:
        words, keys = extract_words(rows)
        counts = corpus_counts.of(keys)
        ids, offsets = broadcast_encoder.value.encode(words)

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return words.totals(values.take(words.codes)) + values[-1]

        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": words.counts + 1,
                "n_known": sum_per_document(counts > 0),
                "log_counts": sum_per_document(np.log10(counts + 0.5)),
                "rarity": sum_per_document(1 / np.maximum(counts, 1)),
                "ids": pack(ids.astype(_TOKEN_ID_DTYPE), offsets),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "log_counts double, rarity double, ids binary"
    )
    return with_corpus_counts(
        texts.select("*", assign_shard(num_shards)),
        num_shards,
        count_words,
        encode_shard,
        schema,
    )
