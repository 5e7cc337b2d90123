"""Test that sequence packing preserves every token, needs little padding, and uses bounded-space best fit."""

from collections import defaultdict
from itertools import accumulate, count
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    Piece,
    Window,
    best_fit,
    merge_leftovers,
    pack_sequences,
    explode_pieces,
)
from tallyhouse.llm.tokens import ID_TYPE
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    documents,
    fail_first_attempt,
    sort_rows,
    edge_case_rows,
    random_text,
    token_ids,
)


def packed(sizes: list[int], max_open: int) -> tuple[list[Window], list[Window]]:
    pieces = (
        Piece(doc_id, 0, size, np.arange(size, dtype=ID_TYPE).tobytes())
        for doc_id, size in enumerate(sizes)
    )
    open_windows = []
    return (
        list(
            best_fit(pieces, open_windows, (Window(i, 10) for i in count()), max_open)
        ),
        open_windows,
    )


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    closed_windows, open_windows = (
        [[piece.length for piece in w.pieces] for w in windows]
        for windows in packed([5, 7, 2, 6, 4], 2)
    )
    assert (closed_windows, open_windows) == ([[7, 2], [6, 4]], [[5]])


@given(st.lists(st.integers(1, 10)), st.integers(1, 9))
def test_merge_leftovers_minimizes_windows_and_preserves_tokens(sizes, max_open):
    closed_windows, open_windows = packed(sizes, max_open)
    assert len(open_windows) <= max_open
    merged = merge_leftovers(open_windows, 10)
    assert sum(window.room for window in merged) < 10 and all(
        window.room >= 0 for window in merged
    )
    pieces = [piece for window in closed_windows + merged for piece in window.pieces]
    assert all(np.frombuffer(piece.ids, ID_TYPE)[0] == piece.start for piece in pieces)
    ids = sorted(
        (piece.doc_id, token)
        for piece in pieces
        for token in np.frombuffer(piece.ids, ID_TYPE)
    )
    assert ids == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]


def test_packs_edge_cases_without_loss_or_gaps_despite_task_failures(at_scale):
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, random_text(doc_id, Random(doc_id).randrange(150)))
            for doc_id in range(100, 400)
        ),
    ]
    sequences = pack_sequences(
        fail_first_attempt(documents(at_scale, rows)),
        length=256,
        open_windows=8,
        merged_tasks=2,
    )
    packed_tokens, layouts = [], defaultdict(list)
    for doc_id, start, length, doc_tokens, offset, sequence_id, ids in sorted_tuples(
        explode_pieces(sequences)
    ):
        packed_tokens += [
            (doc_id, doc_tokens, *token)
            for token in enumerate(np.frombuffer(ids, ID_TYPE).tolist(), start)
        ]
        layouts[sequence_id].append((offset, length))
    encoded = [(doc_id, token_ids(text, 1)) for doc_id, text in rows]
    assert sort_rows(packed_tokens) == sort_rows(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    for layout in layouts.values():
        offsets, lengths = zip(*sorted(layout), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 256
    for n_tokens, ids in sorted_tuples(sequences.select("n_tokens", "ids")):
        assert np.frombuffer(ids, ID_TYPE)[n_tokens:].tolist() == [1] * (256 - n_tokens)


def test_empty_input_returns_no_sequences(spark):
    assert sorted_tuples(pack_sequences(documents(spark, []))) == []


def test_generated_documents_need_little_padding(spark, generated):
    pieces = queries.packed_pieces(spark, generated).toPandas()
    assert pieces["length"].sum() > 0.99 * 2048 * pieces["sequence_id"].nunique()
    assert (
        pieces.groupby("doc_id")["length"].sum()
        == pieces.groupby("doc_id")["doc_tokens"].max()
    ).all()
