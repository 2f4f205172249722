"""Divide-and-conquer alignment of two tokenisations of the same bytes.

Each token range is split at a shared token boundary near its midpoint, and both halves are
processed recursively. A range with no shared boundary is a leaf and forms one alignment group.
Each recursion level is vectorised with NumPy, avoiding recursive calls and per-range Python loops.
"""

import numpy as np


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask for each side, marking the tokens that end an alignment group.

    Both arguments are ascending token end offsets in bytes and must have the same last offset.
    """
    a_mask = np.zeros(len(a_ends), np.bool_)
    b_mask = np.zeros(len(b_ends), np.bool_)
    low, high = np.array([0]), np.array([len(a_ends)])
    while (is_active := low < high).any():
        low = low.compress(is_active)
        high = high.compress(is_active)
        middle = (low + high) >> 1
        boundary = _find_next_shared_boundary(a_ends, b_ends, middle, high)
        a_mask[boundary.compress(boundary < high)] = True
        # No offset between the midpoint and the boundary is shared, so both halves skip them.
        low = np.stack([low, boundary + 1], 1).ravel()
        high = np.stack([middle, high], 1).ravel()
    b_mask[b_ends.searchsorted(a_ends.compress(a_mask))] = True
    return a_mask, b_mask


def _find_next_shared_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the index of the first A token in each range whose end is also in B, or ``stop``.

    The search window doubles each iteration, so long runs with no shared boundary take few passes.
    """

    def is_shared_boundary(indices: np.ndarray) -> np.ndarray:
        ends = a_ends.take(indices)
        return b_ends.take(b_ends.searchsorted(ends)) == ends

    matches_at_start = is_shared_boundary(start)
    boundaries = np.where(matches_at_start, start, stop)
    pending = np.flatnonzero(~matches_at_start & (start + 1 < stop))
    width = 1
    while len(pending):
        first = start.take(pending) + width
        limit = stop.take(pending)
        matches = is_shared_boundary(
            np.minimum(first + np.arange(width)[:, None], limit - 1)
        )
        has_match = matches.any(axis=0)
        boundaries[pending] = np.where(has_match, first + matches.argmax(axis=0), limit)
        pending = pending.compress(~has_match & (first + width < limit))
        width = 2 * width
    return boundaries


def find_overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all A and B token pairs whose byte ranges overlap, in text order.

    There is one pair for each distinct token end offset across the two sides.
    """
    end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
    end_flags[a_ends] = 1
    end_flags[b_ends] |= 2
    end_flags = end_flags.compress(end_flags > 0)
    is_a_end, is_b_end = end_flags & 1, end_flags >> 1
    return (
        is_a_end.cumsum(dtype=np.intp) - is_a_end,
        is_b_end.cumsum(dtype=np.intp) - is_b_end,
    )
