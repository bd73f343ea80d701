"""Tests for line deduplication and banded edit distance against full Levenshtein distance."""

import pytest
from pyspark.sql.functions import col

from sparkfit.llm.edit_distance import (
    bounded_levenshtein,
    parity_sketch,
    passes_sketch_filter,
)
from sparkfit.llm.line_dedup import LineDedup
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_distance_and_sketches_agree_with_levenshtein(table, writer, max_edits):
    originals = ["".join(writer.random.choices("abé😀", k=n % 90)) for n in range(900)]
    pairs = [(line, writer.mistyped(line, n % 8)) for n, line in enumerate(originals)]
    left, right = col("left"), col("right")
    result_df = table("left string, right string", pairs).select(
        "*",
        bounded_levenshtein(left, right, max_edits),
        passes_sketch_filter(parity_sketch(left), parity_sketch(right), max_edits),
    )
    for left_text, right_text, distance, passes_filter in result_df.collect():
        assert distance == min(
            brute_force.levenshtein(left_text, right_text), max_edits + 1
        )
        assert passes_filter or distance > max_edits


def make_corpus_with_typos(writer):
    lines = [writer.sentence(12)[: writer.random.randint(4, 50)] for _ in range(60)]
    lines = [
        writer.mistyped(line, writer.random.randint(0, 3))
        for line in lines
        for _ in range(5)
    ]
    writer.random.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize(
    "settings", [(2, 10, 32), (1, 1, 1), (3, 5, 12), (2, 1, 32), (0, 1, 32)]
)
def test_duplicate_lines_match_brute_force(documents, writer, settings):
    texts = make_corpus_with_typos(writer)
    actual = LineDedup(*settings).repeats(documents(texts)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force.repeated_lines(texts, *settings)
    )


def test_splitting_skewed_segments_preserves_matches(documents, writer):
    numbers = [writer.random.randrange(10**5) for _ in range(150)]
    texts = [
        f"Your order number {number} has left our warehouse today."
        for number in numbers
    ]
    texts += [writer.mistyped(text, 2) for text in texts[:30]]
    actual = LineDedup(crowd_size=8).repeats(documents(texts)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force.repeated_lines(texts, 2, 10, 32)
    )


def test_splitting_skewed_short_lines_preserves_matches(documents, writer):
    texts = [f"Your order no. {writer.random.randrange(10**3)}" for _ in range(80)]
    texts += [writer.mistyped(text, 1) for text in texts[:20]]
    actual = LineDedup(crowd_size=24).repeats(documents(texts)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force.repeated_lines(texts, 2, 1, 32)
    )


def test_drops_duplicate_document_including_short_lines(documents, writer):
    text = f"{writer.prose()}\nYes.\n\nx"
    deduped = index_by_doc_id(LineDedup().apply(documents([text, text, "Yes.\nNo."])))
    assert {doc_id: row.text for doc_id, row in deduped.items()} == {0: text, 2: "No."}


def test_edit_threshold_scales_with_line_length(documents):
    # The lines and their typos are synthetic.
    lines = [letter * length for letter, length in zip("abcde", [15, 16, 31, 31, 32])]
    edited = ["x" * edits + line[edits:] for line, edits in zip(lines, [1, 1, 1, 2, 2])]
    actual = (
        LineDedup().repeats(documents(["\n".join(lines), "\n".join(edited)])).collect()
    )
    assert sorted(map(tuple, actual)) == [(1, 1, False), (1, 2, False), (1, 4, False)]


def test_keeps_only_first_occurrences_and_blank_lines(documents):
    footer = "Subscribe to our newsletter for weekly updates."
    first = f"{footer}\n}}\n\n{footer}"
    second = f"}}\n\n{footer[:-1]}!\nSomething else entirely.\n"
    texts = [first, second, footer]
    report = index_by_doc_id(LineDedup().report(documents(texts)))
    assert [tuple(report[n])[1:] for n in range(3)] == [
        (4, 1, 0, f"{footer}\n}}\n"),
        (5, 1, 1, "\nSomething else entirely.\n"),
        (1, 1, 0, ""),
    ]
    assert sorted(index_by_doc_id(LineDedup().apply(documents(texts)))) == [0, 1]
