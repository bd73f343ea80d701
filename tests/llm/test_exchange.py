"""Tests for word splitting, array packing and the exchange of corpus-wide word counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sparkfit.llm.exchange import pack, assign_shard, unpack_arrays, with_corpus_counts
from sparkfit.llm.words import counts_to_offsets, chunks, hash_strings, split_words
from tests.llm.texts import words


@given(st.lists(st.text("aé \t\n\x0b\x0c\r\x1c\xa0", max_size=8), max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    split = split_words(pa.array(texts, pa.string()))
    assert split.counts.tolist() == [len(words(text)) for text in texts]
    assert split.vocabulary.take(split.codes).to_pylist() == words(" ".join(texts))


@given(
    st.lists(st.integers(0, 9), max_size=40),
    st.sampled_from([pa.binary(), pa.large_binary()]),
)
def test_packed_arrays_round_trip_through_chunking(lengths, binary_type):
    values = np.arange(sum(lengths), dtype=np.uint16)
    batch = pa.record_batch(
        {"cells": pack(values, counts_to_offsets(np.array(lengths))).cast(binary_type)}
    )
    unpacked = [
        unpack_arrays(chunk["cells"], np.uint16)
        for chunk in chunks([batch], "cells", size=16)
    ]
    assert [
        value for chunk_values, _ in unpacked for value in chunk_values
    ] == values.tolist()
    assert [length for _, offsets in unpacked for length in np.diff(offsets)] == lengths


def test_each_shard_receives_corpus_wide_word_counts(documents, writer):
    texts = [writer.prose(2) for _ in range(40)]

    def count_words(shard):
        split = split_words(shard["text"].combine_chunks())
        return hash_strings(split.vocabulary), np.bincount(split.codes)

    def look_up_totals(shard, counts):
        vocabulary = split_words(shard["text"].combine_chunks()).vocabulary
        return pa.table(
            {"word": vocabulary, "total": counts.of(hash_strings(vocabulary))}
        )

    sharded_df = documents(texts).select("*", assign_shard(5))
    actual = with_corpus_counts(
        sharded_df, 5, count_words, look_up_totals, "word string, total long"
    ).collect()
    assert set(map(tuple, actual)) == set(Counter(words(" ".join(texts))).items())
