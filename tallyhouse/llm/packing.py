"""Pack documents into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each task makes one pass over its documents and keeps a bounded number of windows open. Only the windows still open
when the task ends are shuffled, to be merged with those of a few other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit, rpad
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import binary_column
from tallyhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    slice_batches,
    materialize_step,
)
from tallyhouse.llm.tokens import ID_TYPE, Encoder

_WINDOWS_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary, leftover boolean,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""
_ID_BYTES = ID_TYPE.itemsize
_ENCODE_BATCH_BYTES = 2 << 20
_WINDOWS_PER_BATCH = 256

# A sequence id has the partition id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 32
_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of token ids."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice of this piece from token ``start`` to ``stop`` (exclusive)."""
        return self._replace(
            start=self.start + start, ids=self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        )


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)


def pack_sequences(
    docs: DataFrame,
    *,
    tokenizer: str | None = None,
    end_id: int = 1,
    length: int = 2048,
    open_windows: int = 256,
    merged_tasks: int = 8,
) -> DataFrame:
    """Return one row per sequence of up to ``length`` tokens: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` is binary (little-endian unsigned 32-bit integers), padded with ``end_id`` after the first ``n_tokens``.
    Each piece records its ``doc_id``, its ``start`` in that document, its ``length``, the document's ``doc_tokens``
    and its ``offset`` in the sequence.

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it exceeds ``length`` or
    when merging leftovers. Every row is packed: null or empty text becomes just ``end_id``, and null document ids and
    duplicate rows are kept. Empty input produces no sequences. Sequence ids are unique but not consecutive, and which
    documents share a sequence depends on the partitioning. Each task keeps up to ``open_windows`` sequences open, and
    holds ``merged_tasks`` times as many while merging leftovers.
    """
    if min(length, open_windows, merged_tasks) < 1:
        raise ValueError("length, open_windows and merged_tasks must be positive.")
    encoder = Encoder(docs.sparkSession, tokenizer, end_id)
    schema = to_arrow_schema(StructType.fromDDL(_WINDOWS_SCHEMA))

    def pack_partition(batches: Batches) -> Batches:
        active_windows: list[Window] = []
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        new_windows = (Window(sequence_id, length) for sequence_id in sequence_ids)
        closed_windows = best_fit(
            _encode_pieces(batches, encoder, length),
            active_windows,
            new_windows,
            open_windows,
        )
        while chunk := list(islice(closed_windows, _WINDOWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                [_row(window, leftover=False) for window in chunk], schema
            )
        yield pa.RecordBatch.from_pylist(
            [_row(window, leftover=True) for window in active_windows], schema
        )

    def merge_group(rows: pa.Table) -> pa.Table:
        merged = merge_leftovers(
            [
                _window_from_row(row, length)
                for row in rows.sort_by("sequence_id").to_pylist()
            ],
            length,
        )
        return pa.Table.from_pylist(
            [_row(window, leftover=False) for window in merged], schema
        )

    windows = materialize_step(
        map_batches(select_id_and_text(docs), pack_partition, _WINDOWS_SCHEMA)
    )
    group_key = expr(f"sequence_id DIV {merged_tasks << _COUNTER_BITS}")
    leftovers = (
        windows.where("leftover")
        .withColumn("neighbours", group_key)
        .groupBy("neighbours")
    )
    sequences = (
        windows.where("NOT leftover")
        .unionByName(leftovers.applyInArrow(merge_group, _WINDOWS_SCHEMA))
        .drop("leftover")
    )
    return sequences.withColumn(
        "ids",
        rpad("ids", length * _ID_BYTES, lit(end_id.to_bytes(_ID_BYTES, "little"))),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its fields, ``sequence_id`` and slice of ``ids``."""
    piece_token_ids = expr(
        f"substring(ids, offset * {_ID_BYTES} + 1, length * {_ID_BYTES})"
    )
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_token_ids
    )


def best_fit(
    pieces: Iterable[Piece],
    windows: list[Window],
    new_windows: Iterator[Window],
    max_open: int,
) -> Iterator[Window]:
    """Add each piece to the fullest of the open ``windows`` that fits it, and yield windows as they close.

    If none fits and ``max_open`` are open, the fullest is closed and replaced from ``new_windows``. Full windows
    close immediately.
    """
    for piece in pieces:
        index = bisect_left(windows, piece.length, key=_get_remaining_capacity)
        if index == len(windows) == max_open:
            yield windows.pop(0)
        window = windows.pop(index) if index < len(windows) else next(new_windows)
        _add_piece(window, piece)
        if window.room:
            insort(windows, window, key=_get_remaining_capacity)
        else:
            yield window


def merge_leftovers(windows: list[Window], length: int) -> list[Window]:
    """Repack the tokens into the minimum number of windows.

    The emptiest windows are evicted and their pieces are redistributed by best fit, longest first. A piece that fits
    in no window is split to fill the one with the most remaining capacity.
    """
    windows = sorted(windows, key=_get_remaining_capacity)
    min_windows = len(windows) - sum(map(_get_remaining_capacity, windows)) // length
    windows, evicted = windows[:min_windows], windows[min_windows:]
    pending = sorted(
        (piece for window in evicted for piece in window.pieces),
        key=attrgetter("length"),
    )
    while pending:
        piece = pending.pop()
        window = windows.pop(
            min(
                bisect_left(windows, piece.length, key=_get_remaining_capacity),
                min_windows - 1,
            )
        )
        if piece.length > window.room:
            pending.append(piece.part(window.room, piece.length))
        _add_piece(window, piece.part(0, window.room))
        insort(windows, window, key=_get_remaining_capacity)
    return windows


def _add_piece(window: Window, piece: Piece) -> None:
    window.pieces.append(piece)
    window.room -= piece.length


def _encode_pieces(batches: Batches, encoder: Encoder, length: int) -> Iterator[Piece]:
    for batch in slice_batches(batches, size=_ENCODE_BATCH_BYTES):
        encoded = binary_column(*encoder.encode(batch["text"]))
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoded.to_pylist(), strict=True
        ):
            document = Piece(doc_id, 0, len(ids) // _ID_BYTES, ids)
            yield from (
                document.part(start, start + length)
                for start in range(0, document.length, length)
            )


def _row(window: Window, leftover: bool) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    ids = b"".join(piece.ids for piece in window.pieces)
    return {
        "sequence_id": window.sequence_id,
        "n_tokens": offset,
        "ids": ids,
        "leftover": leftover,
        "pieces": pieces,
    }


def _window_from_row(row: dict, length: int) -> Window:
    window = Window(row["sequence_id"], length)
    for piece in row["pieces"]:
        ids = row["ids"][
            piece["offset"]
            * _ID_BYTES : (piece["offset"] + piece["length"])
            * _ID_BYTES
        ]
        _add_piece(
            window, Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
        )
    return window
