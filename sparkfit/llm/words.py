"""Tokenized text batches stored as flat arrays, for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 3 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return run_indices, np.arange(len(run_indices)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``size`` bytes of ``column`` to limit memory use.

    Python workers are reused across tasks, so unused Arrow memory is released to the OS at the end.
    """
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_offsets(cumulative_bytes // size)):
            yield batch.slice(start, end - start)
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


class WordWindows(NamedTuple):
    """Word n-grams: their 64-bit hashes, text indices and start positions within each text."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text i has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on the word itself are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        non_empty = self.counts > 0
        sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def only(self, indices: np.ndarray) -> TokenizedTexts:
        """Filter the texts to the words at the given flat indices, which must be ascending."""
        return TokenizedTexts(
            self.vocabulary, self.codes[indices], np.searchsorted(indices, self.bounds)
        )

    def spelled(self) -> np.ndarray:
        """Return the flat indices of non-empty words."""
        return np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        )

    def windows(self, width: int, whole_if_short: bool = False) -> WordWindows:
        """Hash every n-gram of ``width`` words in each text.

        With ``whole_if_short``, a non-empty text shorter than ``width`` yields a single n-gram.
        """
        counts = self.counts
        min_windows = whole_if_short & (counts > 0)
        text_indices, starts = enumerate_runs(
            np.maximum(counts - width + 1, min_windows)
        )
        # Zero-pad each text so that no window crosses into the next one.
        shifts = np.arange(len(counts)) * width
        padded = np.zeros(len(self.codes) + (len(counts) + 1) * width, np.uint64)
        positions = np.arange(len(self.codes)) + np.repeat(shifts, counts)
        padded[positions] = hash_strings(self.vocabulary)[self.codes]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[offset : offset + len(hashes)]
        return WordWindows(
            hashes[(self.bounds[:-1] + shifts)[text_indices] + starts],
            text_indices,
            starts,
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    counts = pc.list_value_length(tokens).to_numpy()
    words = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), counts_to_offsets(counts)
    )
    has_empty = pc.min(pc.binary_length(words.vocabulary)).as_py() == 0
    return words.only(words.spelled()) if has_empty else words


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
