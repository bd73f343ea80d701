"""Tests for the signature-tree Jaccard join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkfit.llm.components import find_connected_components
from sparkfit.llm.jaccard_join import JaccardJoin
from sparkfit.llm.signature_tree import find_similar_pairs, build_token_bitmaps
from sparkfit.llm.words import counts_to_offsets
from sparkfit.llm.workspace import workspace
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
)
def test_similar_pairs_match_brute_force(token_sets, threshold_pct):
    sizes = np.array(list(map(len, token_sets)))
    rows = np.arange(len(token_sets))
    bitmaps = build_token_bitmaps(
        np.array([token for tokens in token_sets for token in tokens]),
        counts_to_offsets(sizes),
    )
    expected = [
        (i, j)
        for i, j in combinations(rows, 2)
        if 100 * len(token_sets[i] & token_sets[j])
        >= threshold_pct * len(token_sets[i] | token_sets[j])
    ]
    assert (
        sorted(zip(*find_similar_pairs(bitmaps, sizes, rows, None, threshold_pct)))
        == expected
    )
    cross_pairs = find_similar_pairs(bitmaps, sizes, rows[:1], rows[1:], threshold_pct)
    assert sorted(zip(*cross_pairs)) == [(i, j) for i, j in expected if i == 0]


def make_near_duplicate_corpus(writer):
    """Build small clusters, a large one with outliers, a chain, duplicates and short texts."""
    texts = [writer.prose(4) for _ in range(12)]
    texts += [writer.reworded(text, writer.random.randint(0, 3)) for text in texts * 3]
    texts += [writer.reworded(texts[0], writer.random.randint(1, 3)) for _ in range(70)]
    chain_words = writer.words(200)
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 5)]
    texts += [
        texts[3],
        texts[3],
        "One two",
        "one\nTWO ",
        "one two three",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    writer.random.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_weight", [4000, 1 << 18])
def test_components_match_brute_force(documents, writer, block_weight):
    texts = make_near_duplicate_corpus(writer)
    actual = (
        JaccardJoin(block_weight=block_weight).components(documents(texts)).collect()
    )
    expected = brute_force.jaccard_components(texts, 5, 75)
    assert sorted(map(tuple, actual)) == [row[:3] for row in expected]


def test_link_counts_match_brute_force(documents, writer):
    texts = make_near_duplicate_corpus(writer)
    actual = (
        JaccardJoin(3, 80, 4000)
        .components(documents(texts), count_links=True)
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force.jaccard_components(texts, 3, 80)


def test_similarity_threshold_is_inclusive(documents):
    texts = ["a b c d e f g h", "a b c d e f g", "k l m n o p q", "k l m n o p"]
    assert sorted(index_by_doc_id(JaccardJoin().apply(documents(texts)))) == [0, 2, 3]


def test_long_shuffled_path_converges_to_single_root(spark, table, writer):
    nodes = writer.random.sample(range(120), 120)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    with workspace(spark, "path") as ws:
        components = find_connected_components(
            ws, table("doc_id long, root long", edges)
        ).collect()
    assert sorted(map(tuple, components)) == [(node, 0) for node in range(1, 120)]
