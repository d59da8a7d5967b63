"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np
import pyarrow as pa

from tickweave.llm.words import to_struct_array, from_lists

MATCH, MISMATCH, GAP = 2, -1, -1

_PAIRS_PER_BATCH = 256


def align(passages: pa.Array, items: pa.Array) -> pa.Array:
    """Return the best local alignment for each pair of integer lists: its ``score``, ``start`` and ``end`` in the passage."""
    batches = [
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(passages), _PAIRS_PER_BATCH)
    ]
    return pa.concat_arrays(
        [
            _align(_pad_sequences(passages[batch], 0), _pad_sequences(items[batch], -1))
            for batch in batches
        ]
    )


def _pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
    values, offsets = from_lists(sequences)
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max()), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _align(passages: np.ndarray, items: np.ndarray) -> pa.Array:
    """Fill the scoring matrices one item word at a time. Each cell encodes its alignment as ``score * scale + start``.

    With a linear gap penalty, gaps along a row reduce to a cumulative maximum, which avoids a loop over the passage.
    """
    scale = passages.shape[1] + 1
    zero_score_row = np.arange(scale, dtype=np.int32)
    gap_penalties = -GAP * scale * zero_score_row
    row = np.tile(zero_score_row, (len(passages), 1))
    best = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None],
            np.int32(MATCH * scale),
            np.int32(MISMATCH * scale),
        )
        row = np.maximum(row + GAP * scale, zero_score_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row + gap_penalties, axis=1) - gap_penalties
        np.maximum(best, row, out=best)
    scores, starts = np.divmod(best.max(axis=1).astype(np.int64), scale)
    return to_struct_array(score=scores, start=starts, end=best.argmax(axis=1))
