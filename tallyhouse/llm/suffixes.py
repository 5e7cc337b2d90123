"""Suffix array construction by prefix doubling, and longest previous factors (Crochemore and Ilie, 2008)."""

import numpy as np

from tallyhouse.llm.arrays import sort_with_indices


def prefix_ranks(symbols: np.ndarray, depth: int) -> list[np.ndarray]:
    """Rank the substrings at each position lexicographically, for widths 1, 2, 4, ... until ``depth`` is reached.

    Equal ranks mean equal substrings. An end-of-input sentinel is appended and sorts before every symbol.
    """
    levels = [np.append(symbols.astype(np.int32) + 1, np.int32(0))]
    while (width := 1 << len(levels) - 1) < depth:
        ranks = levels[-1]
        keys = ranks * np.int64(ranks.max() + 1)
        keys[:-width] += ranks[width:]
        keys, order = sort_with_indices(keys)
        ranks = np.zeros_like(ranks)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        levels.append(ranks)
    return levels


def suffix_array(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes at ``starts`` and their longest common prefix (LCP) array.

    Each LCP is with the preceding suffix, capped at ``depth``. At least ``depth`` symbols must follow every start.
    """
    levels = prefix_ranks(symbols, depth)
    _, order = sort_with_indices(levels[-1][starts].astype(np.int64))
    prev_starts = starts[order[:-1]]
    next_starts = starts[order[1:]]
    lcp = np.zeros(len(order), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        is_match = ranks.take(prev_starts + lcp[1:], mode="clip") == ranks.take(
            next_starts + lcp[1:], mode="clip"
        )
        lcp[1:] += is_match * (1 << level)
    return order, np.minimum(lcp, depth)


def longest_previous_factors(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (capped at ``depth``) and source index of each start's longest match at an earlier start.

    ``starts`` must be ascending. The best match is one of the two earlier suffixes nearest in suffix order: the
    previous or next smaller value in the suffix array. The source is undefined where the length is 0.
    """
    order, lcp = suffix_array(symbols, starts, depth)
    prev_smaller, prev_lcp = _previous_smaller(order, lcp)
    next_smaller, next_lcp = (
        x[::-1] for x in _previous_smaller(order[::-1], np.roll(lcp[::-1], 1))
    )
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    sources[order] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, sources


def _previous_smaller(
    values: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each previous smaller value and the minimum LCP (``shared``) over that range, using binary lifting."""
    values = values.astype(np.int32)
    shared = shared.astype(np.int32)
    # Each level holds the minima of the 2 ** level entries before each position. A -1 sentinel precedes the first value.
    sparse_table = [(np.append(np.int32(-1), values[:-1]), np.roll(shared, 1))]
    while 2 * (width := 1 << len(sparse_table) - 1) < len(values):
        sparse_table.append(
            tuple(
                np.minimum(minima, np.roll(minima, width))
                for minima in sparse_table[-1]
            )
        )
    positions = np.arange(len(values))
    for level, (min_value, min_lcp) in reversed(list(enumerate(sparse_table))):
        active_idx = np.flatnonzero(min_value[positions] > values)
        shared[active_idx] = np.minimum(
            shared[active_idx], min_lcp[positions[active_idx]]
        )
        positions[active_idx] -= 1 << level
    return values[positions - 1], shared
