"""Decontamination detects exact and edited benchmark items without flagging clean documents."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sparkfit.llm import decontamination
from sparkfit.llm.alignment import align
from sparkfit.llm.decontamination import Decontaminator
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id, words

SYMBOLS = st.lists(st.integers(0, 3), max_size=25)


@given(SYMBOLS, SYMBOLS)
def test_alignment_matches_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == brute_force.smith_waterman(item, passage)
    assert score == brute_force.smith_waterman(item, passage[start:end])


def make_contaminated_corpus(writer):
    items = [writer.sentence(40) for _ in range(5)] + [
        writer.sentence(400),
        writer.sentence(6),
    ]
    with_deletions = [word for i, word in enumerate(words(items[3])) if i % 7]
    with_insertions = [
        f"{word} indeed" if i % 6 == 0 else word
        for i, word in enumerate(words(items[4]))
    ]
    leaks = [
        items[0],
        items[1].upper().replace(" ", ", - "),
        writer.reworded(items[2], 8),
        " ".join(with_deletions),
        " ".join(with_insertions),
        " ".join(words(items[5])[100:130]),
        items[6],
    ]
    texts = [f"{writer.prose(6)}\n{leak}\n{writer.prose(3)}" for leak in leaks]
    shuffled = writer.random.sample(words(items[0]), 40)
    texts += [" ".join(shuffled), f"{writer.prose()} {' '.join(words(items[0])[:7])}"]
    return items, texts + [writer.prose(10) for _ in range(30)]


def test_detects_exact_edited_and_partial_matches(documents, table, writer):
    items, texts = make_contaminated_corpus(writer)
    benchmark = table("item_id long, text string", enumerate(items))
    matches = index_by_doc_id(Decontaminator().matches(documents(texts), benchmark))
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        n: n for n in range(7)
    }
    assert (matches[0].start, matches[0].end, matches[0].similarity) == (90, 130, 1)
    assert (matches[1].start, matches[1].end, matches[1].similarity) == (90, 169, 1)
    assert all(0.5 < matches[n].similarity < 1 for n in (2, 3, 4))


def test_saturated_filter_does_not_change_results(
    documents, table, writer, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    items, texts = make_contaminated_corpus(writer)
    benchmark = table("item_id long, text string", enumerate(items))
    clean_df = Decontaminator().apply(documents(texts), benchmark)
    assert sorted(index_by_doc_id(clean_df)) == list(range(7, len(texts)))


def test_detects_shared_passage_without_question_text(documents, table, writer):
    passage = writer.sentence(60)
    items = [f"{passage} {writer.sentence(12)}" for _ in range(9)]
    leaks = [passage, writer.reworded(passage, 6), " ".join(words(passage)[20:33])]
    texts = [f"{writer.prose()}\n{leak}\n{writer.prose()}" for leak in leaks]
    texts.append(" ".join(words(passage)[20:32]))
    benchmark = table("item_id long, text string", enumerate(items))
    report = index_by_doc_id(Decontaminator().report(documents(texts), benchmark))
    assert [report[n].n_items for n in range(4)] == [9, 9, 9, 0]


def test_handles_shared_instructions_and_edge_case_items(documents, table, writer):
    instruction = writer.sentence(20)
    items = [f"{instruction} {writer.sentence(25)}" for _ in range(20)]
    edge_cases = [
        (20, items[4]),
        (20, items[4]),
        (21, None),
        (22, ""),
        (23, "the"),
        (None, items[5]),
    ]
    benchmark = table("item_id long, text string", [*enumerate(items), *edge_cases])
    texts = [f"{instruction} {writer.prose()}", items[4], items[5]]
    report = index_by_doc_id(Decontaminator().report(documents(texts), benchmark))
    assert [(report[n].contaminated, report[n].n_items) for n in range(3)] == [
        (True, 22),
        (True, 22),
        (True, 22),
    ]
    assert (
        report[0].similarity < 0.5 and report[1].similarity == report[2].similarity == 1
    )
    assert report[1].item_id == 4
    assert Decontaminator().apply(documents(texts), benchmark.limit(0)).count() == 3
