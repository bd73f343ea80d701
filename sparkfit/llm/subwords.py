"""Subword encoding with pretrained tokenizers, tokenizing each distinct word only once."""

from __future__ import annotations

import base64
import os
import pickle
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sparkfit.llm.words import TokenizedTexts, counts_to_offsets

CACHED_WORDS = 1 << 20
WORDS_PER_BATCH = 4096

WordTokenizer = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _PickleByValue:
    """Pickles an object with its class, which Spark does for closures but not for broadcasts."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


class SubwordEncoder:
    """Encodes words as token ids, caching the results for up to ``CACHED_WORDS`` words."""

    def __init__(self, end_id: int):
        self.end_id = end_id
        self._spell: WordTokenizer | None = None
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def speller(self) -> WordTokenizer:
        """Build a function that maps words to flattened token ids and per-word token counts."""
        raise NotImplementedError

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder and its fixed vocabulary, so executors need no tokenizer file.

        Each Python worker reuses one copy, including its word cache, across all of its tasks.
        """
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        self._spell = self._spell or self.speller()
        cache_indices = self._remembered(words.vocabulary)
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        encoded_batches = [
            self._spell(
                new_words[start : start + WORDS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for start in range(0, len(new_words), WORDS_PER_BATCH)
        ]
        ids = np.concatenate(
            [self._ids, *(batch_ids for batch_ids, _ in encoded_batches)]
        )
        new_offsets = np.cumsum(
            np.concatenate(
                [self._bounds[-1:], *(counts for _, counts in encoded_batches)]
            )
        )
        offsets = np.concatenate([self._bounds[:-1], new_offsets])
        if len(offsets) <= CACHED_WORDS and len(ids) <= 8 * CACHED_WORDS:
            self._known, self._ids, self._bounds = (
                pa.concat_arrays([self._known, new_words]),
                ids,
                offsets,
            )

        token_counts = (offsets[cache_indices + 1] - offsets[cache_indices])[
            words.codes
        ]
        word_offsets = counts_to_offsets(token_counts)
        gather_indices = np.repeat(
            offsets[cache_indices][words.codes] - word_offsets[:-1], token_counts
        )
        gather_indices += np.arange(len(gather_indices))
        flat_ids = ids.take(gather_indices)
        text_offsets = word_offsets[words.bounds]
        return np.insert(
            flat_ids, text_offsets[1:], self.end_id
        ), text_offsets + np.arange(len(text_offsets))

    def _remembered(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word in ``vocabulary``, or -1 on a cache miss.

        Arrow rehashes the second argument of ``index_in`` on every call, so the smaller array goes
        there.
        """
        matches = pc.index_in(self._known, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return cache_indices


class WordPieceEncoder(SubwordEncoder):
    """Encoder backed by a ``tokenizers`` file.

    The tokenizer must discard whitespace, so that words can be encoded independently.
    """

    def __init__(self, path: str, end_id: int = 0):
        super().__init__(end_id)
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenize = self.speller()
        sample_text = "Two words\n\tand one"
        if not np.array_equal(
            tokenize([sample_text])[0], tokenize(sample_text.split())[0]
        ):
            raise ValueError(
                f"the ids of {path} depend on the white space between words"
            )

    def speller(self) -> WordTokenizer:
        tokenizer = Tokenizer.from_str(self._definition)

        def tokenize(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()

        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenize


class BytePairEncoder(SubwordEncoder):
    """Encoder backed by a ``tiktoken`` rank file.

    Each word is encoded with a leading space. ``end_id`` is the first id after the highest rank.
    """

    # BPE merging takes quadratic time, so very long words are split into chunks first.
    _PARTS = r" ?[^ ]{1,64}| "

    def __init__(self, path: str):
        pairs = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        super().__init__(max(self._ranks.values()) + 1)

    def speller(self) -> WordTokenizer:
        encoding = tiktoken.Encoding(
            "words", pat_str=self._PARTS, mergeable_ranks=self._ranks, special_tokens={}
        )
        is_word_start = np.zeros(self.end_id, bool)
        is_word_start[
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")]
        ] = True

        def tokenize(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = encoding.encode_to_numpy(" " + " ".join(words), disallowed_special=())
            return ids, np.diff(np.flatnonzero(is_word_start[ids]), append=len(ids))

        return tokenize
