"""Local alignment of word sequences (Smith and Waterman, 1981)."""

import numpy as np

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH_SCORE = 2
EDIT_PENALTY = 1


def find_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in ``item`` and ``passage``.

    Only one row of the scoring matrix is kept in memory. With a linear gap penalty, gaps along a
    row reduce to a cumulative maximum, so each row takes only a few vectorized operations.
    """
    best = 0, 0, 0
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = EDIT_PENALTY * np.arange(len(row))
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(
            passage == word, MATCH_SCORE, -EDIT_PENALTY
        )
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] - EDIT_PENALTY), 0)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def find_alignment_start(
    item: np.ndarray, passage: np.ndarray, item_end: int, passage_end: int
) -> int:
    """Return the start offset in ``passage`` of the alignment found by ``find_alignment_end``."""
    return (
        passage_end
        - find_alignment_end(item[:item_end][::-1], passage[:passage_end][::-1])[2]
    )
