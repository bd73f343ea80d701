"""Smith-Waterman local alignment of two sequences of word hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best local alignment score and its half-open span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment (the first on ties) in O(len(passage)) memory."""
    score, item_end, passage_end = _find_best_cell(item, passage)
    if score == 0:
        return Alignment(0, 0, 0)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and its exclusive end index in each sequence."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, all horizontal moves reduce to one cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
