"""Tests for embedding and alignment against naive reference implementations, and for recall on edited copies."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.decontamination import find_leaks, drop_contaminated_docs
from tallyhouse.llm.edit_search import (
    PassageIndex,
    Sequences,
    best_alignments,
    head_positions,
)
from tests.compare import make_df, sorted_tuples
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

ITEMS_SCHEMA = "item_id bigint, text string"


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_symbol != text_symbol),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_sequences(rows: list[list[int]]) -> Sequences:
    return Sequences(
        np.array([x for row in rows for x in row], np.uint64),
        lengths_to_offsets(list(map(len, rows))),
    )


def test_heads_advance_by_one_random_bit_per_step_and_symbol():
    symbols = np.random.default_rng(1).choice(
        np.array([5, 2**40, 2**63 + 9], np.uint64), 400
    )
    all_positions = head_positions(symbols, np.arange(200), 3, list(range(80)))
    moves = {
        (step, symbols[a], b - a)
        for step in range(79)
        for a, b in zip(all_positions[step], all_positions[step + 1], strict=True)
    }
    assert (
        len(moves) == len({move[:2] for move in moves})
        and 0.4 < np.mean([move[2] for move in moves]) < 0.6
    )
    sampled_positions = head_positions(symbols, np.arange(200), 3, [4, 70])
    assert all(
        (heads == all_positions[step]).all()
        for step, heads in sampled_positions.items()
    )


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=12),
    st.lists(st.integers(0, 2), max_size=20),
)
@settings(deadline=None)
def test_alignments_are_optimal_with_correct_offsets(pattern, region):
    padded = (np.array([[*row, 0, 1]]).T for row in (pattern, region))
    (distance,), (start,), (end,) = best_alignments(
        next(padded), np.array([len(pattern)]), next(padded), np.array([len(region)])
    )
    assert (
        distance
        == edit_distance(pattern, region, anywhere=True)
        == edit_distance(pattern, region[start:end])
    )


@pytest.mark.parametrize("target", [0.95, 0.99])
def test_recall_against_brute_force_meets_target(target):
    rng = Random(2)
    vocabulary = [rng.getrandbits(64) for _ in range(3000)]

    def sample_words(count: int) -> list[int]:
        return rng.choices(vocabulary, [1 / rank for rank in range(5, 3005)], k=count)

    passages = [sample_words(rng.randint(5, 64)) for _ in range(150)]
    texts = []
    for passage in passages * 4:
        edited = list(passage)
        for _ in range(
            rng.choice([0, len(passage) // 5, len(passage) // 5, len(passage) // 3])
        ):
            position = rng.randrange(len(edited))
            edited[position : position + 1] = rng.choice(
                [[], sample_words(1), [*sample_words(1), edited[position]]]
            )
        texts.append(
            [*sample_words(rng.randrange(9)), *edited, *sample_words(rng.randrange(9))]
        )
    distances = {
        n: edit_distance(passages[n % 150], text, anywhere=True)
        for n, text in enumerate(texts)
    }
    expected_ids = {
        n
        for n, distance in distances.items()
        if distance <= len(passages[n % 150]) // 5
    }

    matches = (
        PassageIndex(make_sequences(passages), 0.2, target)
        .search(make_sequences(texts))
        .T.tolist()
    )
    detected_ids = {
        text_id for text_id, passage_id, *_ in matches if passage_id == text_id % 150
    }
    assert {
        n for n in expected_ids if distances[n] == 0
    } <= detected_ids <= expected_ids and len(detected_ids) >= target * len(
        expected_ids
    )
    assert all(
        edit_distance(passages[p], texts[t][start:end]) == edits
        for t, p, edits, start, end in matches
    )


@pytest.mark.parametrize("block_passages", [100, 3])
def test_detects_reformatted_edited_and_partial_leaks_among_edge_case_documents(
    spark, block_passages
):
    short_item = random_text("item", 30, "bb")
    long_item = random_text("essay", 200, "cc")
    unspaced_item = "山川草木花鳥風月雨雪"
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (None, unspaced_item),
        (3, None),
        (4, ""),
        (5, "ka lo"),
    ]
    contaminated_rows = [
        (20, f"Antes… {short_item}"),
        (21, f"{random_text(1, 50)} {short_item.upper().replace(' ', ', ')}!"),
        (22, short_item.replace(" ", " extra ", 2)),
        (23, " ".join(long_item.split()[40:110])),
        (24, f"これは{unspaced_item}です"),
    ]
    clean_rows = [
        *edge_case_rows(),
        (25, " ".join(short_item.split()[:12])),
        (26, " ".join(reversed(short_item.split()))),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    result = find_leaks(docs, benchmark, block_passages=block_passages).collect()
    leaks_by_doc = {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in result if row.leaks
    }
    assert len(result) == len(clean_rows + contaminated_rows) and leaks_by_doc[20] == [
        (1, 7, 7 + len(short_item), 0)
    ]
    item_ids_by_doc = {
        doc_id: [item_id for item_id, *_ in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    }
    assert item_ids_by_doc == {20: [1], 21: [1], 22: [1], 23: [2], 24: [None]}

    clean_docs = drop_contaminated_docs(docs, benchmark, block_passages=block_passages)
    assert clean_docs.columns == docs.columns and sorted_tuples(
        clean_docs.select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_empty_corpus_or_benchmark_yields_no_leaks(spark):
    rows = [(1, random_text(1, 20))]
    assert sorted_tuples(
        find_leaks(documents(spark, rows), make_df(spark, [], ITEMS_SCHEMA))
    ) == [(1, [])]
    assert (
        sorted_tuples(
            find_leaks(documents(spark, []), make_df(spark, rows, ITEMS_SCHEMA))
        )
        == []
    )
    assert sorted_tuples(
        find_leaks(documents(spark, [(1, None)]), make_df(spark, rows, ITEMS_SCHEMA))
    ) == [(1, [])]


def test_detects_all_verbatim_leaks_in_generated_documents(spark, generated):
    docs, items = (
        sorted_tuples(queries.table(spark, generated, name))
        for name in ("documents", "benchmark")
    )
    expected_ids = {
        doc_id for doc_id, text, *_ in docs if any(item in text for _, item in items)
    }
    detected_ids = {
        doc_id
        for doc_id, contaminated, *_ in sorted_tuples(
            queries.benchmark_leaks(spark, generated)
        )
        if contaminated
    }
    assert (
        expected_ids
        and expected_ids <= detected_ids
        and len(detected_ids) <= 1.1 * len(expected_ids)
    )
