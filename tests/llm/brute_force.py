"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from tests.llm.texts import ascii_lower, words


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return row[-1]


def repeated_lines(
    texts, max_edits: int, min_length: int, min_fuzzy_length: int
) -> set[tuple]:
    duplicates, seen = set(), set()
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if len(line) < min_length or not words(line):
                continue
            if line in seen:
                duplicates.add((doc_id, line_no, True))
            elif any(
                abs(len(line) - len(other)) <= max_edits
                and (distance := levenshtein(line, other)) <= max_edits
                and distance * min_fuzzy_length
                <= max_edits * min(len(line), len(other))
                for other in seen
            ):
                duplicates.add((doc_id, line_no, False))
            seen.add(line)
    return duplicates


def remove_repeated_spans(texts, n: int) -> list[list[str]]:
    deduplicated, seen = [], set()
    for tokens in map(words, texts):
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        drop_indices = {
            i + k for i, ngram in enumerate(ngrams) if ngram in seen for k in range(n)
        }
        deduplicated.append(
            [token for i, token in enumerate(tokens) if i not in drop_indices]
        )
        seen.update(ngrams)
    return deduplicated


def jaccard_components(
    texts, n: int, threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return each text's ID, shingle count, connected component and similarity graph degree."""
    shingle_sets = [
        {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }
        for tokens in (words(ascii_lower(text)) for text in texts)
    ]
    roots, degrees = list(range(len(shingle_sets))), Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            degrees.update([i, j])
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (i, len(shingle_sets[i]), roots[i], degrees[i])
        for i in range(len(shingle_sets))
    ]


def smith_waterman(query, passage) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for query_token in query:
        prev, row = row, [0]
        for j, passage_token in enumerate(passage, start=1):
            diagonal = prev[j - 1] + (2 if query_token == passage_token else -1)
            row.append(max(0, prev[j] - 1, row[-1] - 1, diagonal))
        best_score = max(best_score, *row)
    return best_score


def word_model_scores(texts, held_out) -> list[tuple[int, int, int, float]]:
    """Return per-text total, in-vocabulary and training token counts and smoothed log10 probability."""
    docs = [[*words(ascii_lower(text)), None] for text in texts]
    counts = Counter(
        token for doc, is_test in zip(docs, held_out) if not is_test for token in doc
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(doc),
            sum(token in counts for token in doc),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in doc),
        )
        for doc in docs
    ]


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
