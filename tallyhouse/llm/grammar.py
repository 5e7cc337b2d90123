"""Re-Pair compression (Larsson and Moffat, 1999): encode a sequence as pair rules plus a reduced sequence."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets, sort_with_indices

# A rule is stored as two symbols and a length, so it needs this many uses to break even.
MIN_USES = 3

# Stop after the first pass that shortens the sequence by no more than this fraction.
_MIN_GAIN = 0.005


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are input IDs. Nonterminal ``terminals + r`` produces ``left[r]``
    followed by ``right[r]``, and expands to ``lengths[r]`` IDs."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar by repeatedly replacing frequent pairs with new symbols.

        Each pass creates multiple rules. Where two occurrences overlap, the more frequent pair takes priority, as it
        would if pairs were replaced one at a time. An infrequent pair never becomes frequent, so each pass only counts
        positions that previously held a frequent pair or are adjacent to a new symbol.
        """
        n_terminals = int(ids.max(initial=0)) + 1
        sequence = ids.astype(np.uint32)
        lengths = np.ones(n_terminals, np.int64)
        rules = [np.empty((2, 0), np.int64)]
        candidates = np.arange(len(ids) - 1)
        while len(candidates):
            priority, pairs = _frequent_pairs(sequence, candidates, len(lengths))
            positions, rule_ids, pairs = _select_replacements(priority, pairs)
            sequence[positions] = len(lengths) + rule_ids
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=0)])
            rules.append(pairs)

            retained = np.ones(len(sequence), bool)
            is_candidate = priority > 0
            retained[positions + 1], is_candidate[positions - 1] = False, True
            retained = np.flatnonzero(retained)
            sequence = sequence.take(retained)
            candidates = np.flatnonzero(is_candidate.take(retained[:-1]))
            if len(positions) <= _MIN_GAIN * len(sequence):
                break
        return cls(
            n_terminals,
            *np.concatenate(rules, axis=1),
            lengths[n_terminals:],
            sequence.astype(np.int64)
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the IDs in ``[start, stop)``, using the stored lengths to skip rules outside the range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        start = start - offsets[first]
        stop = stop - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            in_range = (positions < stop) & (positions + self.lengths[rule_ids] > start)
            left = self.left[rule_ids[in_range]]
            right = self.right[rule_ids[in_range]]
            positions = positions[in_range]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start:stop]


def _frequent_pairs(
    sequence: np.ndarray, candidates: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's pair rank (from 1 by ascending frequency, or 0 if infrequent) and the frequent pairs."""
    keys = sequence.take(candidates) * np.int64(n_symbols)
    keys += sequence[1:].take(candidates)
    keys, order = sort_with_indices(keys)
    offsets = run_offsets(keys)
    counts = np.diff(offsets)
    frequent = np.flatnonzero(counts >= MIN_USES)
    frequent = frequent[sort_with_indices(counts[frequent])[1]]
    ranks = np.zeros(len(counts), np.int32)
    priority = np.zeros(len(sequence), np.int32)
    ranks[frequent] = np.arange(1, len(frequent) + 1)
    priority[
        order if len(candidates) == len(sequence) - 1 else candidates.take(order)
    ] = ranks.repeat(counts)
    return priority, np.stack(np.divmod(keys[offsets[frequent]], n_symbols))


def _select_replacements(
    priority: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping pairs, the new rule ID for each, and the rules as a (2, n) array."""
    prev_priority = np.roll(priority, 1)
    eligible = (priority > 0) & (priority >= prev_priority)
    # In a run of identical symbols the pair overlaps itself, so only alternate positions are selected.
    repeats = np.flatnonzero(eligible & (priority == prev_priority))
    runs = run_offsets(repeats - np.arange(len(repeats)))
    eligible[
        repeats[
            (np.arange(len(repeats)) - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0
        ]
    ] = False

    positions = np.flatnonzero(eligible[:-1] & (priority[:-1] >= priority[1:]))
    pair_idx = priority.take(positions) - np.int64(1)
    meets_min_uses = np.bincount(pair_idx, minlength=pairs.shape[1]) >= MIN_USES
    selected = meets_min_uses.take(pair_idx)
    return (
        positions[selected],
        (np.cumsum(meets_min_uses) - 1).take(pair_idx[selected]),
        pairs[:, meets_min_uses],
    )


def pack(values: np.ndarray) -> bytes:
    """Bit-pack non-negative integers at the bit width of the largest, as a count header followed by the bit planes."""
    values = values.astype(np.uint32)
    bit_width = int(values.max(initial=0)).bit_length()
    planes = (
        np.packbits((values & np.uint32(1 << bit)) != 0) for bit in range(bit_width)
    )
    return b"".join(
        [len(values).to_bytes(4, "little"), *(plane.tobytes() for plane in planes)]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the integers encoded by ``pack``."""
    count = int.from_bytes(packed[:4], "little")
    values = np.zeros(count, np.uint32)
    for plane in np.frombuffer(packed, np.uint8, offset=4).reshape(
        -1, (count + 7) // 8 or 1
    )[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=count)
    return values.astype(np.int64)
