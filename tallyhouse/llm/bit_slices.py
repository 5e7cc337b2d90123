"""Bit-sliced Hamming distance computation against 64 fingerprints at a time.

Fingerprints are transposed into bit planes: a block of 64 fingerprints is 64 words, and word ``b`` holds bit ``b``
of each fingerprint, one per lane. Distance counters use the same layout, one word per counter bit, so a few bitwise
operations update all lanes in parallel.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block. The last block is zero-padded."""
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, 64
    )
    return (
        np.packbits(blocks.transpose(2, 0, 1).ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(64, -1)
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``a < b`` in the same group whose Hamming distance is at most ``radius``.

    ``offsets`` delimits the groups. Each fingerprint is compared with the blocks containing the rest of its group.
    """
    planes = bit_planes(fingerprints)
    group_ends = np.repeat(offsets[1:], np.diff(offsets))
    queries = np.flatnonzero(np.arange(len(fingerprints)) + 1 < group_ends)
    first_blocks = (queries + 1) // LANES
    block_counts = (group_ends[queries] - 1) // LANES - first_blocks + 1
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(block_counts)[:-1] // _COMPARISONS_PER_BATCH)
    ):
        query = np.repeat(queries[start:end], block_counts[start:end])
        block = concat_ranges(first_blocks[start:end], block_counts[start:end])
        lane_masks = _lane_mask_from(query + 1 - block * LANES) & ~_lane_mask_from(
            group_ends[query] - block * LANES
        )
        matches, lane_masks = _within_radius(
            planes, block, fingerprints[query], lane_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield query[matches[row]], block[matches[row]] * LANES + lane


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        _ALL_LANES_MASK << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block comparisons with an active lane within ``radius``, and masks of those lanes.

    The counters are initialized to overflow as soon as the distance exceeds ``radius``, which clears the lane.
    """
    num_bits = max(radius.bit_length(), 1)
    bias = (1 << num_bits) - 1 - radius
    counters = np.stack(
        [
            np.full(len(blocks), _ALL_LANES_MASK * np.uint64(bias >> digit & 1))
            for digit in range(num_bits)
        ]
    )
    candidates = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        a, b = (
            planes[n, blocks]
            ^ (queries >> np.uint64(n) & np.uint64(1)) * _ALL_LANES_MASK
            for n in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the least significant counter bit and propagates a single carry.
        carry = a & b | counters[0] & (a ^ b)
        counters[0] ^= a ^ b
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidates, blocks, queries, lane_masks = (
                candidates[active],
                blocks[active],
                queries[active],
                lane_masks[active],
            )
            counters = counters[:, active]
            if not len(active):
                break
    return candidates, lane_masks
