"""Tests for the attention model: causality, normalization, training and held-out isolation."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sparkfit.llm.attention import CausalAttention, ContextWindows
from sparkfit.llm.jobs import SCORING_TOKENIZER, language_model_scores
from sparkfit.llm.language_model import TrainingConfig, score_documents
from sparkfit.llm.subwords import BytePairEncoder, resolve_tokenizer_path
from sparkfit.llm.words import counts_to_offsets
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id

NETWORK = CausalAttention(width=5, context=6, groups=3)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(SCORING_TOKENIZER))


def make_weights_and_batch():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.7, len(NETWORK.initial(np.ones(9), 0)))
    slots = rng.integers(0, 9, 30).astype(np.uint16)
    return weights, ContextWindows(slots, np.array([0, 1, 12, 30]), 6, 2).batch(
        slice(None)
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=6), st.integers(0, 5))
def test_windows_score_each_token_once_with_preceding_context(lengths, overlap):
    offsets = counts_to_offsets(np.array(lengths))
    slots = np.arange(1, offsets[-1] + 1)
    slots[offsets[1:] - 1] = 0
    batch = ContextWindows(slots, offsets, 6, overlap).batch(slice(None))
    assert batch.places.tolist() == list(range(offsets[-1]))
    for position, token_index in zip(batch.scored, batch.places):
        history = [0, *slots[offsets[offsets <= token_index].max() : token_index]]
        context = batch.inputs[position // 6, : position % 6 + 1].tolist()
        assert context == history[-len(context) :] and len(context) >= min(
            len(history), overlap + 1
        )


def test_batched_attention_matches_per_token_reference():
    flat_weights, batch = make_weights_and_batch()
    weights = NETWORK.views(flat_weights)

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    expected = []
    for position, target in zip(batch.scored, batch.targets):
        context = weights.embedding[batch.inputs[position // 6, : position % 6 + 1]][
            ::-1
        ]
        attention_scores = context @ (context[0] @ weights.query_key) / NETWORK.width
        attention = softmax(attention_scores + weights.distance_bias[: len(context)])
        hidden = np.append(
            np.maximum(context[0] + attention @ context @ weights.value_output, 0)[:-1],
            1,
        )
        group, member = divmod(target, 3)
        probs = softmax(weights.group_head @ hidden), softmax(
            weights.slot_heads[group] @ hidden
        )
        expected.append(np.log(probs[0][group] * probs[1][member]))
    assert NETWORK.log_likelihoods(weights, batch) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    flat_weights, batch = make_weights_and_batch()
    gradient = np.zeros_like(flat_weights)
    NETWORK.log_likelihoods(NETWORK.views(flat_weights), batch, NETWORK.views(gradient))

    def loss(weights):
        return -NETWORK.log_likelihoods(NETWORK.views(weights), batch).mean()

    expected = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in np.eye(len(flat_weights)) * 1e-6
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_scores_are_finite_with_extreme_logits():
    flat_weights, batch = make_weights_and_batch()
    weights = NETWORK.views(100 * flat_weights.astype(np.float32))
    assert np.isfinite(NETWORK.log_likelihoods(weights, batch)).all()


def test_token_probabilities_sum_to_one(table):
    ids = np.random.default_rng(1).zipf(1.5, (40, 50)).clip(max=39).astype(np.uint16)
    train_df = table(
        "doc_id long, ids binary",
        [(n, tokens.tobytes()) for n, tokens in enumerate(ids)],
    )
    model = TrainingConfig(NETWORK, overlap=2).fit(train_df, 40)
    sequences = np.array([[3, 1, 4, 1, 5, 9, 2, 6, last, 0] for last in range(40)])
    log_probs = model.log_likelihoods(sequences.ravel(), np.arange(41) * 10).reshape(
        sequences.shape
    )
    assert np.exp(log_probs[:, 8]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :8], axis=0) == pytest.approx(0, abs=1e-5)


def test_attention_learns_dependencies_beyond_previous_word(documents, writer, encoder):
    pairs = [
        ("salt", "pepper"),
        ("king", "queen"),
        ("black", "white"),
        ("cats", "dogs"),
    ]
    mismatched = [(first, pairs[i - 1][1]) for i, (first, _) in enumerate(pairs)]

    def make_text(phrases):
        return " ".join(f"{a} and {b}" for a, b in writer.random.choices(phrases, k=40))

    texts = [
        make_text(pairs),
        make_text(mismatched),
        *(make_text(pairs) for _ in range(400)),
    ]
    scores = index_by_doc_id(
        score_documents(documents(texts), col("doc_id") < 2, encoder)
    )
    # One 4-way choice per phrase gives a total log loss of 24; without attention it would double.
    assert -32 < scores[0].score < -20 and scores[1].score < -60


def test_model_is_independent_of_partitioning_and_held_out_texts(
    documents, writer, encoder
):
    texts = [writer.prose() for _ in range(60)]
    held_out = col("doc_id") >= 50
    expected = index_by_doc_id(score_documents(documents(texts), held_out, encoder))
    modified_df = documents([*texts[:51], writer.prose(300)]).repartition(7)
    actual = index_by_doc_id(score_documents(modified_df, held_out, encoder))
    assert [actual[n].score for n in range(51)] == pytest.approx(
        [expected[n].score for n in range(51)]
    )


def test_sample_corpus_word_scores_match_brute_force_and_model_generalizes(
    spark, data_dir, corpus_sql
):
    ids, texts = zip(*corpus_sql("SELECT doc_id, text FROM documents"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    scores = index_by_doc_id(language_model_scores(spark, data_dir))
    for doc_id, is_held_out, expected in zip(
        ids, held_out, brute_force.word_model_scores(texts, held_out)
    ):
        base_score = pytest.approx(expected[3], rel=1e-11)
        assert tuple(scores[doc_id])[1:6] == (is_held_out, *expected[:3], base_score)

    def score_per_subword(is_held_out):
        rows = [row for row in scores.values() if row.held_out == is_held_out]
        return sum(row.score for row in rows) / sum(row.n_subwords for row in rows)

    assert score_per_subword(True) > max(-2.3, 1.15 * score_per_subword(False))
