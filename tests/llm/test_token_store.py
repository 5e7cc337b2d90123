"""Test token IDs against the reference tokenizer, and grammars and token stores with exact round trips."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, tokens
from tallyhouse.llm.grammar import Grammar, pack, unpack
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokens import ID_TYPE, Encoder
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    token_ids,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "a",
    "it",
    "'s",
    "'",
    "7",
    "é",
    " ",
    " ",
    "　",
    "€",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, f"{os.environ['TOKENIZER_DIR']}/{name}", end_id=9)

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=300)
    def check(texts):
        assert encode_to_lists(encoder, texts) == [
            token_ids(text, 9, name) for text in texts
        ]

    check()


def test_single_newline_text_is_not_merged_into_previous_text(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_loaded", cache(tokens._loaded.__wrapped__))
    texts = ["a\n", "\n", "b"]
    assert encode_to_lists(Encoder(spark, None, end_id=0), texts) == [
        token_ids(text, 0) for text in texts
    ]


def test_whitespace_before_added_token_is_not_split(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_loaded", cache(tokens._loaded.__wrapped__))
    texts = ["a\n\n<|endoftext|>", "\n<|endoftext|>", "a\n"]
    assert encode_to_lists(Encoder(spark, None, end_id=0), texts) == [
        token_ids(text, 0) for text in texts
    ]


def test_trailing_newlines_are_not_split_by_next_text(spark):
    texts = ["a\n\n", "b"]
    assert encode_to_lists(Encoder(spark, None, end_id=0), texts) == [
        token_ids(text, 0) for text in texts
    ]


def test_encoding_is_correct_when_word_cache_is_full_or_has_hash_collisions(
    spark, monkeypatch
):
    for setting, value in (("_SLOT_BITS", 4), ("_REMEMBERED_BYTES", 600)):
        with monkeypatch.context() as patch:
            patch.setattr(tokens, setting, value)
            patch.setattr(tokens, "_loaded", cache(tokens._loaded.__wrapped__))
            encoder = Encoder(spark, None, end_id=0)
            for text in [random_text(seed, 30) for seed in range(5)] * 2:
                assert encode_to_lists(encoder, [text]) == [token_ids(text, 0)]


@given(st.lists(st.integers(0, 3), max_size=300), st.integers(1, 5), st.data())
@settings(deadline=None, max_examples=300)
def test_grammar_round_trips_any_range(pattern, n_copies, data):
    ids = pattern * n_copies
    grammar = Grammar.of(np.array(ids, ID_TYPE))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_grammar_creates_rule_for_most_frequent_pair_and_compresses_repeats():
    ids = token_ids(random_text(1, 200), 0) * 64
    grammar = Grammar.of(np.array(ids))
    assert Counter(pairwise(ids)).most_common(1)[0][0] in zip(
        grammar.left, grammar.right, strict=True
    )
    assert len(grammar.sequence) <= 16 and grammar.lengths.max() >= len(ids) // 64
    assert len(Grammar.of(np.zeros(4096, int)).sequence) == 4


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        *edge_case_rows(),
        *((doc_id, random_text(doc_id, 80)) for doc_id in range(400, 100, -3)),
    ]


@pytest.fixture(scope="module")
def store(at_scale, rows, tmp_path_factory) -> TokenStore:
    return TokenStore.write(
        documents(at_scale, rows),
        str(tmp_path_factory.mktemp("store")),
        shard_bytes=4000,
    )


def read_token_rows(store: TokenStore, doc_ids=None) -> list[tuple]:
    stored_rows = sorted_tuples(
        store.documents(doc_ids).select("start", "n_tokens", "doc_id", "ids")
    )
    return [(*row, np.frombuffer(ids, ID_TYPE).tolist()) for *row, ids in stored_rows]


def test_edge_case_documents_round_trip_in_order(store, rows):
    starts, sizes, doc_ids, ids = zip(*read_token_rows(store), strict=True)
    assert sort_rows(zip(doc_ids, ids, strict=True)) == sort_rows(
        (doc_id, token_ids(text, 0)) for doc_id, text in rows
    )
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_rows(rows)]
    assert list(starts) == [0, *accumulate(sizes)][:-1] and list(sizes) == list(
        map(len, ids)
    )


def test_random_access_by_doc_id_and_token_range(store):
    all_rows = read_token_rows(store)
    assert read_token_rows(store, [7, 250, 253, 99]) == [
        row for row in all_rows if row[2] in (7, 250, 253)
    ]
    stream = [token for *_, ids in all_rows for token in ids]
    for start, stop in [
        (0, 1),
        (5000, 5003),
        (len(stream) - 9000, len(stream) + 5),
        (8, 8),
    ]:
        token_bytes = b"".join(
            ids for _, ids in sorted_tuples(store.token_range(start, stop))
        )
        assert np.frombuffer(token_bytes, ID_TYPE).tolist() == stream[start:stop]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path))
    assert read_token_rows(store) == sorted_tuples(store.token_range(0, 5)) == []


def test_generated_document_checksums_match_reference(spark, generated):
    expected, start = [], 0
    for doc_id, text in sorted_tuples(
        queries.table(spark, generated, "documents").select("doc_id", "text")
    ):
        ids = np.array(token_ids(text, 0), ID_TYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_tuples(queries.compressed_tokens(spark, generated)) == expected
