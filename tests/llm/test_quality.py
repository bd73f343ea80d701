"""Tests for the quality rule cascade, the label model and the weakly supervised classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error

from sparkfit.llm.columns import hash_sample
from sparkfit.llm.jobs import quality_scores
from sparkfit.llm.quality_classifier import fit_quality_model
from sparkfit.llm.quality_rules import (
    Rule,
    first_rejecting_rule,
    evaluate_quality,
    filter_by_quality,
    order_rules,
    plan_cascade,
)
from sparkfit.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_quality_metrics_match_brute_force(documents, writer):
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", " \n", "😀|\t", "c d\r\n"]
    texts = ["".join(writer.random.choices(fragments, k=n)) for n in range(120)]
    texts += ["x " * 8, "x " * 9, None]
    actual = index_by_doc_id(evaluate_quality(documents(texts), measures=MEASURES))
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id])[1:6] == brute_force.quality_measures(text)


def test_filter_drops_low_quality_text_and_keeps_prose(documents, writer):
    good = [writer.sentence(20), *(writer.prose() for _ in range(9))]
    bad = [
        writer.sentence(19),
        f"{writer.sentence(12)} " * 3,
        *map(writer.junk, range(4)),
    ]
    bad += [writer.sentence(40) + "\nmenu" * 5, " ".join(map(str, range(1000, 1040)))]
    assert sorted(index_by_doc_id(filter_by_quality(documents(good + bad)))) == list(
        range(10)
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("slow", "quick", "shadowed", "rare")]
    outcome_counts = {
        (True, True, True, False): 30,
        (True, False, False, False): 20,
        (False, False, False, True): 5,
        (False, False, False, False): 45,
    }
    steps = order_rules(rules, [10, 1, 2, 1], outcome_counts)
    assert [step.rule.name for step in steps] == ["quick", "rare", "slow", "shadowed"]
    assert [step.selectivity for step in steps] == pytest.approx(
        [0.3, 5 / 70, 20 / 65, 0]
    )


def test_cascade_orders_rules_from_sample_and_short_circuits(documents):
    too_short = Rule("short", lambda text: text["n_words"] < 3)
    never_rejects = Rule("never", lambda text: lit(None).cast("boolean"))
    docs = documents(["one two"] * 10)
    assert [step.rule for step in plan_cascade(docs, [never_rejects, too_short])] == [
        too_short,
        never_rejects,
    ]
    always_raises = Rule(
        "explosive", lambda text: raise_error(text.text).cast("boolean")
    )
    assert docs.select(
        first_rejecting_rule([too_short, always_raises])
    ).distinct().collect() == [("short",)]


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    left_df, right_df = (
        spark.range(0, 5000, 1, num_partitions).toDF("doc_id")
        for num_partitions in (2, 5)
    )
    assert len(index_by_doc_id(hash_sample(left_df, 100))) == 100
    assert index_by_doc_id(hash_sample(left_df, 100)) == index_by_doc_id(
        hash_sample(right_df, 100)
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_accuracy = np.mean((votes.mean(axis=1) >= ABSTAIN) == is_good)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good) > majority_accuracy + 0.03
    )


def test_model_trained_on_sample_classifies_unseen_documents(documents, writer):
    def make_mixed_corpus(count):
        return documents(
            [writer.prose() if n % 5 else writer.junk(n) for n in range(count)]
        )

    model = fit_quality_model(make_mixed_corpus(600), max_training_rows=300)
    assert all(
        row.kept == bool(row.doc_id % 5)
        for row in model.score(make_mixed_corpus(100)).collect()
    )


def test_keeps_all_documents_in_clean_corpus(documents, writer):
    docs = documents([writer.prose() for _ in range(200)])
    assert fit_quality_model(docs).score(docs).filter("NOT kept").isEmpty()


def test_classifier_agrees_with_unseen_ground_truth_labels(spark, data_dir, corpus_sql):
    scores = index_by_doc_id(quality_scores(spark, data_dir))
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        from_clause = "FROM labels JOIN documents USING (doc_id)"
        labeled_rows = corpus_sql(
            f"{from_clause} WHERE quality = {label} AND text > ''"
        )
        assert (
            np.mean([scores[row[0]].kept == label for row in labeled_rows])
            >= min_recall
        )
