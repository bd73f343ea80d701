"""Tests for relative Lempel-Ziv deduplication against a brute-force sliding-window reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkfit.llm.substring_dedup import SubstringDedup, find_long_factors
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id, words

LETTERS = st.text("ab", max_size=30)


@given(LETTERS, LETTERS, st.integers(1, 5))
def test_factors_cover_exactly_the_shared_windows(text, reference, width):
    covered = set()
    for start, length, source_start in find_long_factors(text, reference, width):
        assert (
            length >= width
            and text[start:][:length] == reference[source_start:][:length]
        )
        covered.update(range(start, start + length))
    match_starts = [
        i for i in range(len(text) - width + 1) if text[i : i + width] in reference
    ]
    assert covered == {i + k for i in match_starts for k in range(width)}


def test_finds_match_across_factor_boundary():
    assert list(find_long_factors("abcdeX", "abcd_cde", 3)) == [(0, 4, 0), (2, 3, 5)]


def make_repeated_substring_corpus(writer):
    texts = [writer.prose(8) for _ in range(5)]
    for _ in range(60):
        source = words(writer.random.choice(texts))
        start = writer.random.randrange(len(source))
        excerpt = source[start : start + writer.random.randint(10, 70)]
        texts.append(
            "\t".join([*writer.words(9), *excerpt, *writer.words(3), *excerpt[:14]])
        )
    return [*texts, texts[0], "la " * 40, "la " * 13, "la " * 12, texts[1].upper()]


@pytest.mark.parametrize("block_words", [7, 256])
def test_cleaned_texts_match_brute_force(documents, writer, block_words):
    texts = make_repeated_substring_corpus(writer)
    cleaned = index_by_doc_id(SubstringDedup(13, block_words).clean(documents(texts)))
    for doc_id, expected in enumerate(brute_force.remove_repeated_spans(texts, 13)):
        row, num_words = cleaned[doc_id], len(words(texts[doc_id]))
        assert (row.text, row.n_words, row.n_removed) == (
            " ".join(expected),
            num_words,
            num_words - len(expected),
        )
        assert sum(span.end - span.start for span in row.spans) == row.n_removed


def test_factors_reference_matching_spans_in_earlier_documents(documents, writer):
    texts = make_repeated_substring_corpus(writer)
    factors = SubstringDedup(block_words=20).factors(documents(texts)).collect()
    assert factors
    for doc_id, start, length, source_id, source_start in factors:
        assert source_id < doc_id
        assert (
            words(texts[doc_id])[start:][:length]
            == words(texts[source_id])[source_start:][:length]
        )
