"""Packing preserves every token, fills sequences contiguously and leaves little unused capacity."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkfit.llm import subwords
from sparkfit.llm.jobs import PACKING_TOKENIZER, packed_pieces
from sparkfit.llm.length_patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from sparkfit.llm.packing import assemble_sequences, pack_documents
from sparkfit.llm.subwords import WordPieceEncoder, resolve_tokenizer_path
from sparkfit.llm.words import split_words


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("cached_words", [0, 1000])
def test_per_word_encoding_matches_tokenizer(token_ids, monkeypatch, cached_words):
    monkeypatch.setattr(subwords, "CACHED_WORDS", cached_words)
    texts = ["It's 42 ΟΔΟΣ é ́x", "", " \x0b", "a<|endoftext|>b 😀   it's", "x" * 5000]
    encoder = WordPieceEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    for batch in (texts[:2], texts, texts[::-1], ["a control\x01character \x01"]):
        ids, offsets = encoder.encode(split_words(pa.array(batch)))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(token_ids, batch)
        )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordPieceEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 40) | st.just(10**12), min_size=1, max_size=20))
def test_packing_plan_covers_histogram_exactly(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == Counter(dict(enumerate(counts, start=1)))


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 600, 300
    patterns = enumerate_full_patterns(histogram)
    assert patterns.T.tolist() == [[4, 3, 3]]
    assert fit_repeat_counts(patterns, histogram) == pytest.approx([300])
    assert (
        plan_patterns(histogram).total(),
        best_fit_decreasing(histogram).total(),
    ) == (300, 350)


@pytest.mark.parametrize("capacity", [64, 4100])
def test_documents_round_trip_through_packed_sequences(
    documents, writer, token_ids, capacity
):
    texts = [writer.sentence(writer.random.randint(1, 60)) for _ in range(150)]
    texts += [writer.prose(200), "a " * 63, "a " * 64, "", None, *[texts[0]] * 80]
    encoder = WordPieceEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    packed_df = pack_documents(documents(texts), encoder, capacity)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) <= capacity
    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(reconstructed[piece.doc_id]) == piece.piece * capacity
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert reconstructed == dict(enumerate(map(token_ids, texts)))


def test_sample_corpus_sequence_count_is_near_lower_bound(
    spark, data_dir, corpus_sql, token_ids
):
    pieces = packed_pieces(spark, data_dir).collect()
    expected = []
    for doc_id, text in corpus_sql("SELECT doc_id, text FROM documents"):
        ids = np.array(token_ids(text), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            tokens = ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(tokens), zlib.crc32(tokens.tobytes()))
            )
    assert sorted(tuple(piece)[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 2048) + 1
    )
