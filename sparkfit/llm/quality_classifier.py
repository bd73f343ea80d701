"""Weakly supervised document quality classifier that requires no labelled data.

Heuristic labelling functions vote on each document, and a label model converts the votes into
probabilistic labels. These train a logistic regression on hashed features, which can also score
documents on which the labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparkfit.llm.columns import select_corpus_columns, hash_sample
from sparkfit.llm.weak_labels import (
    STANDARD_LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    make_repeat_matcher,
)
from sparkfit.llm.words import (
    TokenizedTexts,
    chunks,
    enumerate_runs,
    hash_strings,
    find_run_offsets,
    split_words,
)
from sparkfit.llm.workspace import workspace
from sparkfit.runtime.frames import collect_bounded, to_list_array, to_matrix

MAX_VOTE_PATTERNS = 3**11
TRAINING_TASKS = 6
# A word's shape is a bitmask of which of these character classes it contains.
_WORD_SHAPE_PATTERNS = (r"\p{Ll}", r"\p{Lu}", r"\pN", r"[.,;:?]", r"[^\pL\pN.,;:?]")


@dataclass(frozen=True)
class QualityModel:
    """Labelling functions, their fitted label model, and the linear classifier trained from it."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``weak_label``, ``quality`` and ``kept`` per row, without a shuffle.

        ``weak_label`` and ``quality`` are the probabilities that a document is high quality,
        according to the label model and the classifier respectively. ``kept`` is true when
        ``quality`` is at least 0.5. Text with no words has quality 0. Each row is scored
        independently and without truncation, including duplicates and rows with a null id. Extra
        columns are ignored, and empty input produces empty output.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                words = split_words(batch["text"])
                doc_indices, feature_indices, values = extract_hashed_features(
                    words, len(self.weights)
                )
                margins = np.bincount(
                    doc_indices, self.weights[feature_indices] * values, batch.num_rows
                )
                quality = 0.5 + 0.5 * np.tanh((margins + self.intercept) / 2)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "weak_label": self.label_model.posterior(
                            _build_label_matrix(self.labellers, words)
                        ),
                        "quality": quality * (words.counts > 0),
                    }
                )

        scored = select_corpus_columns(documents).mapInArrow(
            score_batches, "doc_id long, weak_label double, quality double"
        )
        return scored.withColumn("kept", col("quality") >= 0.5)


def extract_hashed_features(
    words: TokenizedTexts, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as sorted COO arrays ``(doc_indices, feature_indices, values)``.

    Each word contributes two features: its hash, and its shape combined with whether it repeats a
    recent word. Values are square roots of relative frequencies, so that long and short texts are
    comparable.
    """
    word_hashes = hash_strings(words.vocabulary) % np.uint64(num_features)
    word_shapes = sum(
        np.asarray(pc.match_substring_regex(words.vocabulary, pattern)) * (2 << bit)
        for bit, pattern in enumerate(_WORD_SHAPE_PATTERNS)
    )
    feature_groups = (
        word_hashes.astype(np.int64)[words.codes],
        word_shapes[words.codes] + make_repeat_matcher(4)(words),
    )
    row_offsets = enumerate_runs(words.counts)[0] * num_features
    flat_indices = np.sort(
        np.concatenate([row_offsets + group % num_features for group in feature_groups])
    )
    run_offsets = find_run_offsets(flat_indices)
    doc_indices, feature_indices = np.divmod(
        flat_indices[run_offsets[:-1]], num_features
    )
    return (
        doc_indices,
        feature_indices,
        np.sqrt(np.diff(run_offsets) / words.counts[doc_indices]),
    )


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = STANDARD_LABELLING_FUNCTIONS,
    max_training_rows: int = 20_000,
    num_features: int = 1 << 15,
    reg_param: float = 1e-4,
) -> QualityModel:
    """Fit the label model on votes for all documents, and the classifier on a bounded sample.

    The sample contains at most ``max_training_rows`` documents, selected by id hash. Empty input
    produces a classifier with zero weights and a zero intercept.
    """
    corpus = select_corpus_columns(documents)

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            votes = _build_label_matrix(labellers, split_words(batch["text"]))
            yield pa.record_batch({"votes": to_list_array(votes)})

    vote_patterns = (
        corpus.mapInArrow(compute_votes, "votes array<long>").groupBy("votes").count()
    )
    vote_patterns = collect_bounded(
        vote_patterns, MAX_VOTE_PATTERNS, "patterns of votes"
    )
    votes = to_matrix(vote_patterns["votes"], np.int64).reshape(-1, len(labellers))
    order = np.lexsort(votes.T)
    label_model = LabelModel.fit(votes[order], vote_patterns["count"].to_numpy()[order])

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch["text"])
            soft_labels = label_model.posterior(_build_label_matrix(labellers, words))
            yield pa.record_batch(
                {
                    "good": soft_labels,
                    "features": _build_sparse_vectors(words, num_features),
                }
            )

    schema = StructType().add("good", "double").add("features", VectorUDT())
    sample = hash_sample(corpus, max_training_rows).repartition(TRAINING_TASKS)
    with workspace(documents.sparkSession, "quality-classifier") as ws:
        # Expand each soft label p into a positive and a negative example, weighted p and 1 - p.
        examples = sample.mapInArrow(build_examples, schema).selectExpr(
            "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
        )
        examples = ws.table("examples", examples.where("weight > 1e-6")).coalesce(
            TRAINING_TASKS
        )
        if examples.isEmpty():
            return QualityModel(labellers, label_model, np.zeros(num_features), 0.0)
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        ).fit(examples)
    return QualityModel(
        labellers, label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def _build_label_matrix(
    labellers: Sequence[LabellingFunction], words: TokenizedTexts
) -> np.ndarray:
    return np.stack([labeller.votes(words) for labeller in labellers], axis=1)


def _build_sparse_vectors(words: TokenizedTexts, num_features: int) -> pa.StructArray:
    """Return each text's hashed features in MLlib's sparse vector storage format."""
    doc_indices, feature_indices, values = extract_hashed_features(words, num_features)
    num_docs = len(words.counts)
    doc_offsets = np.searchsorted(doc_indices, np.arange(num_docs + 1))
    field_arrays = [
        pa.array(np.zeros(num_docs, np.int8)),
        pa.array(np.full(num_docs, num_features, np.int32)),
        pa.ListArray.from_arrays(doc_offsets, feature_indices.astype(np.int32)),
        pa.ListArray.from_arrays(doc_offsets, values),
    ]
    storage_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(
        field_arrays, [field.name for field in storage_type]
    ).cast(storage_type)
