"""Approximate passage search in long symbol sequences, allowing substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
symbol at the read head, and a random bit for that step and symbol determines whether the head advances. Walks over
two similar strings diverge at an edit, but eventually resynchronize and stay aligned. This maps a small edit distance
to a small Hamming distance, so embeddings that match on a few sampled coordinates are candidates for verification.

A walk starts at every position in a text. A window's embedding is a prefix of that walk, so one walk covers all
window sizes. For each size, coordinates are sampled from the steps that a walk spends inside a window of that size.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)

MAX_LENGTH = 64
MAX_WALKS = 256

# Passages are bucketed by the largest window size that does not exceed their length.
_WINDOW_SIZES = np.array([1, 2, 3, 5, 8, 14, 24, 40])
_SAMPLES_PER_SIZE = 6
_TRIALS_PER_SIZE = 500
_VERIFY_BATCH_SIZE = 4096
_KEY_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Sequences:
    """Sequences of 64-bit symbols, stored as a flat array with offsets."""

    symbols: np.ndarray
    offsets: np.ndarray

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def head_positions(
    symbols: np.ndarray, starts: np.ndarray, seed: int, steps: list[int]
) -> dict[int, np.ndarray]:
    """Return the head positions of walks from ``starts`` at each of the ascending ``steps``, capped at ``len(symbols)``.

    The advance between consecutive ``steps`` is computed for all positions at once, in reverse step order:
    a head that moves advances by one plus the remaining advance from the next position.
    """
    heads, positions, byte_planes = starts, {}, []
    for prev_step, step in zip([0, *steps], steps, strict=False):
        while 8 * len(byte_planes) < step:
            bits = mix64(symbols + np.uint64(seed + (len(byte_planes) << 40)))
            byte_planes.extend(
                np.ascontiguousarray(bits.view(np.uint8).reshape(-1, 8).T)
            )
        advance = np.zeros(len(symbols) + 1, np.uint8)
        for step_idx in reversed(range(prev_step, step)):
            delta = advance[1:] - advance[:-1]
            delta += 1
            delta *= (byte_planes[step_idx // 8] & (1 << step_idx % 8) != 0).view(
                np.uint8
            )
            advance[:-1] += delta
        heads = positions[step] = heads + advance.take(heads)
    return positions


class _WalkEmbedding:
    """A single CGK embedding, with one passage hash table per sample of its coordinates."""

    def __init__(self, passages: Sequences, rng: np.random.Generator, n_coords: int):
        lengths = np.diff(passages.offsets)
        self._seed = int(rng.integers(1 << 62))
        sizes = np.unique(_window_sizes(lengths)).repeat(_SAMPLES_PER_SIZE)
        self._samples = sorted({_sample_steps(size, n_coords, rng) for size in sizes})
        self._steps = sorted({step for sample in self._samples for step in sample})

        heads = head_positions(
            passages.symbols, passages.offsets[:-1], self._seed, self._steps
        )
        self._tables = []
        for sample, keys in zip(
            self._samples, self._keys(passages, heads), strict=True
        ):
            positions = (
                np.stack([heads[step] for step in sample]) - passages.offsets[:-1]
            )
            # A key built from too few distinct positions would match almost anywhere.
            is_selective = 1 + np.count_nonzero(
                np.diff(positions, axis=0), axis=0
            ) >= np.minimum(n_coords, lengths // 2 + 1)
            valid_idx = np.flatnonzero(is_selective & (positions[-1] < lengths))
            valid_idx = valid_idx[np.argsort(keys[valid_idx])]
            self._tables.append(
                (
                    keys[valid_idx],
                    valid_idx.astype(np.int32),
                    positions[0, valid_idx].astype(np.int8),
                )
            )
        self._shift = np.uint32(32 - min(len(lengths).bit_length() + 11, 22))
        self._slots = [keys >> self._shift for keys, _, _ in self._tables]

    def indexed(self) -> np.ndarray:
        """Return the indices of passages in any hash table. Exact copies of these are always candidates."""
        return np.concatenate([passages for _, passages, _ in self._tables])

    def candidates(self, texts: Sequences) -> np.ndarray:
        """Return a (3, n) array of hash collisions: text index, passage index and estimated start within the text."""
        heads = head_positions(
            texts.symbols, np.arange(len(texts.symbols)), self._seed, self._steps
        )
        occupied = np.zeros(1 << 32 - int(self._shift), bool)
        collisions = []
        lookups = zip(
            self._samples,
            self._keys(texts, heads),
            self._tables,
            self._slots,
            strict=True,
        )
        for sample, keys, table, slots in lookups:
            table_keys, passages, first_positions = table
            occupied[slots] = True
            windows = np.flatnonzero(occupied.take(keys >> self._shift))
            occupied[slots] = False
            lower, upper = (
                np.searchsorted(table_keys, keys[windows], side)
                for side in ("left", "right")
            )
            windows, entries = np.repeat(windows, upper - lower), concat_ranges(
                lower, upper - lower
            )
            starts = heads[sample[0]][windows] - first_positions[entries]
            collisions.append(
                np.stack(
                    [windows, heads[sample[-1]][windows], passages[entries], starts]
                )
            )
        windows, ends, passage_idx, starts = np.concatenate(collisions, axis=1)
        text_idx = texts.holding(windows)
        return np.stack([text_idx, passage_idx, starts - texts.offsets[text_idx]])[
            :, ends < texts.offsets[text_idx + 1]
        ]

    def _keys(self, sequences: Sequences, heads: dict[int, np.ndarray]):
        symbols = np.append(sequences.symbols.astype(np.uint32), np.uint32(0))
        embedding = {step: symbols.take(positions) for step, positions in heads.items()}
        for first_step, *remaining_steps in self._samples:
            keys = embedding[first_step] * _KEY_BASE
            for step in remaining_steps:
                keys += embedding[step]
                keys *= _KEY_BASE
            yield keys


class PassageIndex:
    """An index for finding passages with up to ``edit_share`` of their symbols edited.

    Requires at least one passage, each of 1 to ``MAX_LENGTH`` symbols. Walks are added until every passage is indexed
    and every window size reaches ``target_recall`` on trial copies with the maximum allowed edits at random positions.
    ``recall`` is the minimum measured recall across window sizes.
    """

    def __init__(self, passages: Sequences, edit_share: float, target_recall: float):
        self._passages = passages
        self._lengths = np.diff(passages.offsets)
        self._allowed = (self._lengths * edit_share + 1e-9).astype(np.int64)
        rng = np.random.default_rng(0)
        sizes = _window_sizes(self._lengths)
        size_buckets = (np.flatnonzero(sizes == size) for size in np.unique(sizes))
        source_idx = np.concatenate(
            [rng.choice(bucket, _TRIALS_PER_SIZE) for bucket in size_buckets]
        )
        trials = self._edited_copies(source_idx, rng)
        # Two words of natural text match by chance with probability about 1/200, so more passages need longer keys.
        n_coords = max(3, int(np.ceil(np.log(4000 * len(sizes)) / np.log(200))))

        self.walks, self.recall = [], 0.0
        found = np.zeros(len(source_idx), bool)
        indexed = np.zeros(len(sizes), bool)
        while self.recall < target_recall or not indexed.all():
            if len(self.walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks reach a recall of only {self.recall:.2f}; allow fewer edits."
                )
            self.walks.append(walk := _WalkEmbedding(passages, rng, n_coords))
            indexed[walk.indexed()] = True
            trial_idx, passage_idx, _ = candidates = walk.candidates(trials)
            found[
                self._verified(
                    trials,
                    candidates[
                        :, (source_idx[trial_idx] == passage_idx) & ~found[trial_idx]
                    ],
                )[0]
            ] = True
            self.recall = float(found.reshape(-1, _TRIALS_PER_SIZE).mean(axis=1).min())

    def search(self, texts: Sequences) -> np.ndarray:
        """Return the best match per text and passage as a (5, n) array: text, passage, edit distance, start and end."""
        return self._verified(
            texts,
            np.concatenate([walk.candidates(texts) for walk in self.walks], axis=1),
        )

    def _verified(self, texts: Sequences, candidates: np.ndarray) -> np.ndarray:
        candidates = _deduplicate_columns(candidates, 3)
        matches = [np.empty((5, 0), np.int64)]
        for batch_start in range(0, candidates.shape[1], _VERIFY_BATCH_SIZE):
            text_idx, passage_idx, start = candidates[
                :, batch_start : batch_start + _VERIFY_BATCH_SIZE
            ]
            lengths = self._lengths[passage_idx]
            max_edits = self._allowed[passage_idx]
            region_start = np.maximum(start - max_edits, 0)
            widths = (
                np.minimum(
                    start + lengths + max_edits, np.diff(texts.offsets)[text_idx]
                )
                - region_start
            )
            patterns = _rows(
                self._passages.symbols,
                self._passages.offsets[passage_idx],
                lengths.max(),
            )
            regions = _rows(
                texts.symbols, texts.offsets[text_idx] + region_start, widths.max()
            )
            distance, begin, end = best_alignments(patterns, lengths, regions, widths)
            matches.append(
                np.stack(
                    [
                        text_idx,
                        passage_idx,
                        distance,
                        region_start + begin,
                        region_start + end,
                    ]
                )[:, distance <= max_edits]
            )
        return _deduplicate_columns(np.concatenate(matches, axis=1), 2)

    def _edited_copies(
        self, source_idx: np.ndarray, rng: np.random.Generator
    ) -> Sequences:
        lengths = self._lengths[source_idx]
        offsets = lengths_to_offsets(lengths)
        symbols = self._passages.symbols[
            concat_ranges(self._passages.offsets[source_idx], lengths)
        ]
        copy_idx = offsets_to_parent_indices(offsets)
        shuffled_idx = np.argsort(copy_idx + rng.random(len(copy_idx)))
        edit_idx = shuffled_idx[
            np.arange(len(copy_idx)) - offsets[copy_idx]
            < self._allowed[source_idx][copy_idx]
        ]
        # Emit each edited symbol 0, 1 or 2 times and randomize the first copy: a deletion, substitution or insertion.
        repeat_counts = np.ones(len(copy_idx), np.int64)
        repeat_counts[edit_idx] = rng.integers(3, size=len(edit_idx))
        symbols = symbols.repeat(repeat_counts)
        new_positions = lengths_to_offsets(repeat_counts)
        replace_idx = new_positions[edit_idx[repeat_counts[edit_idx] > 0]]
        symbols[replace_idx] = rng.integers(
            1 << 64, size=len(replace_idx), dtype=np.uint64
        )
        return Sequences(symbols, new_positions[offsets])


def best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per column, the minimum edit distance from the pattern to any substring of the region, and its bounds.

    Only the first ``lengths`` pattern symbols and ``widths`` region symbols are used. Each dynamic programming cell
    stores its cost times 256 plus the start position of its alignment.
    """
    columns = np.arange(len(regions) + 1, dtype=np.int32)[:, None]
    row = columns.repeat(len(lengths), axis=1)
    last_rows = np.empty_like(row)
    for prefix_len, symbols in enumerate(patterns, 1):
        diagonal = row[:-1] + (regions != symbols) * np.int32(256)
        row += 256
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - (columns << 8), axis=0) + (columns << 8)
        last_rows[:, lengths == prefix_len] = row[:, lengths == prefix_len]
    ends = np.where(columns <= widths, last_rows, np.iinfo(np.int32).max).argmin(axis=0)
    return *np.divmod(last_rows[ends, np.arange(len(ends))], 256), ends


def _rows(symbols: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    return symbols.take(starts + np.arange(count)[:, None], mode="clip")


def _deduplicate_columns(matrix: np.ndarray, n_keys: int) -> np.ndarray:
    """Sort columns lexicographically and deduplicate on the first ``n_keys`` rows, keeping the first occurrence."""
    matrix = matrix[:, np.lexsort(matrix[::-1])]
    return matrix[:, run_offsets(*matrix[:n_keys])[:-1]]


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    return _WINDOW_SIZES[np.searchsorted(_WINDOW_SIZES, lengths, "right") - 1]


def _sample_steps(
    window_size: int, n_coords: int, rng: np.random.Generator
) -> tuple[int, ...]:
    """Sample non-adjacent steps. A walk averages two steps per symbol, so adjacent steps often emit the same one."""
    steps = np.arange(0, 2 * window_size, 4 if window_size > 8 else 2)
    return tuple(
        sorted(rng.choice(steps, min(n_coords, len(steps)), replace=False).tolist())
    )
