"""Vectorized Smith-Waterman local alignment of one word sequence against many passages."""

from __future__ import annotations

import numpy as np

from panelrisk.llm.arrays import RaggedArray

MATCH, MISMATCH, GAP = 2, -1, -1


def best_alignments(
    query: np.ndarray, passages: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score and the start and end word offsets of each passage's best local alignment with ``query``.

    Passages are concatenated, each preceded by a padding column, and the scoring matrix is filled row by row. Each
    cell is encoded as ``score * width + start_column``, so a single maximum tracks both. Horizontal gaps use a
    cumulative maximum with per-column offsets, which jump enough between passages to stop alignments from crossing
    a boundary. Ties are broken by latest start, then earliest end.
    """
    padded_words = np.insert(passages.values, passages.offsets[:-1], 0)
    boundaries = passages.offsets[:-1] + np.arange(len(passages))
    passage_ids = np.arange(len(passages)).repeat(passages.lengths + 1)
    width = len(padded_words)
    zero_score_row = np.arange(width)
    gap_offsets = (
        passage_ids * (MATCH * len(query) + 1) - GAP * zero_score_row
    ) * width

    row = zero_score_row
    column_max = zero_score_row.copy()
    for word in query:
        cells = np.maximum(row + GAP * width, zero_score_row)
        diagonal = row[:-1] + np.where(
            padded_words[1:] == word, MATCH * width, MISMATCH * width
        )
        np.maximum(cells[1:], diagonal, out=cells[1:])
        cells[boundaries] = boundaries
        row = np.maximum.accumulate(cells + gap_offsets) - gap_offsets
        np.maximum(column_max, row, out=column_max)

    passage_max = np.maximum.reduceat(column_max, boundaries)
    ends = np.minimum.reduceat(
        np.where(column_max == passage_max[passage_ids], zero_score_row, width),
        boundaries,
    )
    return passage_max // width, passage_max % width - boundaries, ends - boundaries
