"""Vectorized batch operations on variable-length sequences stored as a flat array with offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.workers import stage_cache

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence with a 64-bit accumulator. Empty sequences sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative int64 ``keys`` and return the sorted keys with their original indices.

    If key and index can be packed into one word, this uses a plain sort, which is several times faster than argsort.
    """
    index_bits = max(len(keys) - 1, 0).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each of ``query_keys``, or ``default`` if not found. ``keys`` must be unique."""
    indices = pc.index_in(pa.array(query_keys), pa.array(keys)).fill_null(-1).to_numpy()
    return np.where(indices < 0, default, np.append(values, 0)[indices])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(_HASH_BASE)
    values ^= values >> np.uint64(29)
    return values


class SpanHashes:
    """Constant-time 64-bit polynomial hashing of spans of ``symbols``. Hashes are independent of position."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _hash_powers(max(len(symbols).bit_length(), 20))
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, powers[: len(symbols)], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hashes of the spans from ``starts`` to ``ends`` (exclusive)."""
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of length ``width``."""
        return self.of(slice(max(len(self._prefixes) - width, 0)), slice(width, None))


@stage_cache
def _hash_powers(size_bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = (
        np.cumprod(np.full(1 << size_bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    return powers * np.uint64(_HASH_BASE), inverses


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary column. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def struct_column(**fields) -> pa.Array:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_column(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
