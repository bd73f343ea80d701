"""Heuristic labelling functions for text quality, and a label model that combines their votes.

Each labelling function is noisy, and there is no ground truth. Expectation-maximisation (Dawid and
Skene, 1979) uses their agreement to estimate how each one votes on good and bad documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from sparkfit.llm.words import TokenizedTexts, enumerate_runs

BAD, ABSTAIN, GOOD = 0, 1, 2


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text based on the fraction of its words matched by ``marks``.

    The vote is GOOD at or beyond the ``good`` threshold, BAD at or beyond the ``bad`` threshold,
    and ABSTAIN in between. A text with no words is labelled BAD.
    """

    name: str
    marks: Callable[[TokenizedTexts], np.ndarray]
    good: float
    bad: float

    def votes(self, words: TokenizedTexts) -> np.ndarray:
        """Return one vote per text."""
        match_ratios = words.totals(self.marks(words)) / np.maximum(words.counts, 1)
        scores = np.where(
            words.counts > 0, (match_ratios - self.bad) / (self.good - self.bad), 0
        )
        return np.select([scores <= 0, scores >= 1], [BAD, GOOD], ABSTAIN)


def make_regex_matcher(pattern: str) -> Callable[[TokenizedTexts], np.ndarray]:
    """Return a matcher that flags words containing a match for the regex ``pattern``."""

    def match_words(words: TokenizedTexts) -> np.ndarray:
        vocab_matches = pc.match_substring_regex(words.vocabulary, pattern)
        return vocab_matches.to_numpy(zero_copy_only=False).take(words.codes)

    return match_words


def make_repeat_matcher(lookback: int) -> Callable[[TokenizedTexts], np.ndarray]:
    """Return a matcher that flags words equal to any of the previous ``lookback`` words."""

    def match_words(words: TokenizedTexts) -> np.ndarray:
        text_indices, _ = enumerate_runs(words.counts)
        keys = text_indices * len(words.vocabulary) + words.codes
        is_repeat = np.zeros(len(keys), bool)
        for distance in range(1, lookback + 1):
            is_repeat[distance:] |= keys[distance:] == keys[:-distance]
        return is_repeat

    return match_words


def repeated_pairs(words: TokenizedTexts) -> np.ndarray:
    """Flag duplicate bigrams within each text, leaving one occurrence of each unflagged."""
    text_indices, _ = enumerate_runs(words.counts)
    vocab_size = len(words.vocabulary)
    keys = (text_indices * vocab_size + words.codes) * vocab_size + np.roll(
        words.codes, 1
    )
    keys[words.bounds[:-1][words.counts > 0]] = -1 - np.arange(
        np.count_nonzero(words.counts)
    )
    order = np.argsort(keys)
    is_repeat = np.zeros(len(keys), bool)
    is_repeat[order[1:]] = np.diff(keys[order]) == 0
    return is_repeat


STANDARD_LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain_words",
        make_regex_matcher(r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$"),
        good=0.8,
        bad=0.6,
    ),
    LabellingFunction(
        "symbols", make_regex_matcher(r"[#*$%&|<>{}^~\\]"), good=0.02, bad=0.15
    ),
    LabellingFunction(
        "piled_punctuation",
        make_regex_matcher(r"[^\pL\pN]{2}|^[^\pL\pN]$"),
        good=0.05,
        bad=0.2,
    ),
    LabellingFunction("capitals", make_regex_matcher(r"\p{Lu}{2}"), good=0.1, bad=0.4),
    LabellingFunction(
        "short_words", make_regex_matcher(r"^\pL{1,3}\pP?$"), good=0.12, bad=0.03
    ),
    LabellingFunction("stutter", make_repeat_matcher(1), good=0.05, bad=0.2),
    LabellingFunction("echoes", make_repeat_matcher(4), good=0.15, bad=0.3),
    LabellingFunction("repeated_pairs", repeated_pairs, good=0.15, bad=0.4),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``prior`` is the fraction of good documents. ``chances[labeller, is_good, vote]`` is the
    probability of a labelling function's vote given the document's class.
    """

    prior: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> LabelModel:
        """Fit the model from distinct vote patterns and their document counts.

        P(bad) is initialised to 0, 0.5 or 1 for documents with zero, one or at least two BAD
        votes. This also determines which of the two latent classes is the good one.
        """
        one_hot_votes = np.eye(3)[votes]
        p_good = 1 - np.minimum((votes == BAD).sum(axis=1), 2) / 2
        # Smooth with one typical pseudo-document per class to stabilise a single-class corpus.
        pseudo_counts = np.array([[0.8, 0.1, 0.1], [0.1, 0.1, 0.8]])
        for _ in range(max_iterations):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->lcv", class_counts, one_hot_votes) + pseudo_counts
            )
            prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.chances * np.array([1 - self.prior, self.prior])[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        log_odds = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return 0.5 + 0.5 * np.tanh(
            (log_odds + np.log(self.prior / (1 - self.prior))) / 2
        )
