"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# Each cell is packed as score * _UNIT + the alignment's start index in the passage.
_UNIT = 2**32


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in ``passage``.

    The scoring matrix is computed one row at a time. Horizontal gaps make each cell depend on its
    left neighbour, and are resolved for the whole row with a single cumulative maximum.
    """
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = GAP * _UNIT * zero_score_row
    row, column_max = zero_score_row, zero_score_row
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * _UNIT, MISMATCH * _UNIT)
        row = np.maximum(row + GAP * _UNIT, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column_max = np.maximum(column_max, row)
    end = int(np.argmax(column_max // _UNIT))
    return *divmod(int(column_max[end]), _UNIT), end
