"""Task-local suffix arrays, with longest common prefix (LCP) and longest previous factor (LPF) arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sort order and the LCP array: the prefix length each sorted suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    packed = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.array_sort_indices(packed).to_numpy().view(np.int64)
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1).astype(np.min_scalar_type(depth))


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each suffix, the index of the nearest preceding one with a smaller position, and their LCP.

    Uses vectorised binary lifting, skipping back over blocks of halving size that contain no smaller position.
    The first suffix has an LCP of 0, so entries with no previous smaller value get a length of 0.
    """
    sparse_table = [
        (1, np.concatenate([[-1], positions[:-1]]).astype(positions.dtype), lcp)
    ]
    block_size = 1
    while 2 * block_size < len(positions):
        min_positions, min_lcp = (values.copy() for values in sparse_table[-1][1:])
        for next_level, values in zip((min_positions, min_lcp), sparse_table[-1][1:]):
            np.minimum(
                values[block_size:], values[:-block_size], out=next_level[block_size:]
            )
        sparse_table.append((block_size := 2 * block_size, min_positions, min_lcp))
    cursors = np.arange(len(positions))
    lengths = np.full_like(lcp, np.iinfo(lcp.dtype).max)
    for block_size, min_positions, min_lcp in reversed(sparse_table):
        active = np.flatnonzero(min_positions[cursors] >= positions)
        lengths[active] = np.minimum(lengths[active], min_lcp[cursors[active]])
        cursors[active] -= block_size
    return cursors - 1, np.minimum(lengths, lcp[cursors])


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and suffix array index of each suffix's longest match that starts earlier in the corpus.

    ``positions`` holds each suffix's start position in the corpus. The best earlier match is the previous or next
    entry with a smaller position (Crochemore and Ilie 2008). The index is undefined when the length is 0.
    """
    prev_indices, prev_lcp = _previous_smaller(positions, lcp)
    next_from_end, next_lcp = (
        values[::-1]
        for values in _previous_smaller(positions[::-1].copy(), np.roll(lcp[::-1], 1))
    )
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_indices, len(positions) - 1 - next_from_end
    )
