"""Linear-space Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """Score of the best local alignment and its word span `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end in `item`, then shortest."""
    score, item_end, passage_end = _best_cell(item, passage)
    _, _, length = _best_cell(item[:item_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the scoring matrix, with its row and column indices."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
