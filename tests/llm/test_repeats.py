"""Test suffix arrays, longest previous factors and substring deduplication against brute-force references."""

import hashlib
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyhouse.llm import queries, repeats
from tallyhouse.llm.suffixes import longest_previous_factors
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text


def reference_removal(rows: list[tuple], width: int, keep_first: bool) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[n : n + width])
        for _, text in texts
        for n in range(len(text) - width + 1)
    )
    seen, results = set(), []
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if counts[window_hash := hash(text[start : start + width])] > 1:
                removed[start : start + width] |= window_hash in seen or not keep_first
                seen.add(window_hash)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                doc_id,
                len(text),
                boundaries[::2],
                boundaries[1::2],
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return sort_rows(results)


def run_removal(docs, **options) -> list[tuple]:
    deduplicated_df = repeats.deduplicate_substrings(docs, **options)
    return sorted_tuples(
        deduplicated_df.select(
            "doc_id", "n_bytes", "removed.start", "removed.end", "kept"
        )
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes),
    st.integers(1, 9),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=300)
def test_previous_factors_are_the_longest_earlier_matches(text, depth, stride):
    starts = np.arange(0, len(text) - depth + 1, stride)
    windows = [text[start : start + depth] for start in starts]
    lengths, sources = longest_previous_factors(
        np.frombuffer(text, np.uint8), starts, depth
    )
    for i, window in enumerate(windows):
        prefix_lengths = [
            len(os.path.commonprefix([window, earlier])) for earlier in windows[:i]
        ]
        assert lengths[i] == max(prefix_lengths, default=0)
        assert lengths[i] == 0 or prefix_lengths[sources[i]] == lengths[i]


def make_overlapping_docs() -> list[tuple]:
    """Build rows with duplicates, periodic runs, near-minimum-length matches, and a passage shared by a third of them."""
    rng = Random(3)
    common_passage = random_text("common", 12, "cc")
    texts = [
        "a" * 3000,
        "ab" * 17,
        "xyz" * 11,
        "q" * 32,
        "0123456789" * 3,
        "0123456789" * 3,
        "0123456789" * 3,
    ]
    for i in range(90):
        earlier = rng.choice(texts)
        start = rng.randrange(60)
        middle = (
            common_passage
            if i % 3 == 0
            else earlier[start : start + rng.choice([31, 32, 33, 80])]
        )
        texts.append(
            earlier
            if i % 10 == 1
            else random_text(i, 9) + middle + random_text(-i, 9, "bb")
        )
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("keep_first", "bucket_segments"), [(True, 1024), (True, 2), (False, 2)]
)
def test_substring_deduplication_matches_reference(spark, keep_first, bucket_segments):
    actual = run_removal(
        documents(spark, make_overlapping_docs()),
        min_bytes=32,
        keep_first=keep_first,
        bucket_segments=bucket_segments,
    )
    assert actual == reference_removal(make_overlapping_docs(), 32, keep_first)


def test_buckets_skewed_by_common_passage_are_split_to_size_limit(at_scale):
    def max_bucket_size(segments) -> int:
        return (
            segments.groupBy("anchor")
            .agg(count_distinct("content").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )

    segments = repeats._candidate_segments(
        repeats._select_keyed_content(documents(at_scale, make_overlapping_docs())),
        32,
        24,
    )
    assert (
        max_bucket_size(segments) > 15
        and max_bucket_size(repeats._split_oversized_buckets(segments, 32, [2, 1], 3))
        <= 3
    )


def test_duplicate_segments_in_oversized_buckets_are_split_once(spark):
    def count_rows_added_by_split(n_copies: int) -> int:
        rows = [
            (1000 * copy + doc_id, text)
            for copy in range(n_copies)
            for doc_id, text in make_overlapping_docs()
        ]
        segments = repeats._candidate_segments(
            repeats._select_keyed_content(documents(spark, rows)), 32, 24
        )
        return (
            repeats._split_oversized_buckets(segments, 32, [2, 1], 3).count()
            - segments.count()
        )

    assert count_rows_added_by_split(2) == count_rows_added_by_split(10) > 0


def make_near_duplicates(count: int) -> list[tuple]:
    """Build copies of one text, each with a unique word inserted."""
    words = random_text("near", 30).split()
    return [
        (n, " ".join([*words[: n % len(words)], f"<{n}>", *words[n % len(words) :]]))
        for n in range(count)
    ]


def test_subsegments_shared_by_near_duplicates_are_deduplicated(spark):
    segments = repeats._candidate_segments(
        repeats._select_keyed_content(documents(spark, make_near_duplicates(120))),
        32,
        24,
    )
    subsegments = repeats._split_oversized_buckets(segments, 32, [2, 1], 3).join(
        segments, "anchor", "left_anti"
    )
    n_rows, n_distinct = subsegments.agg(
        F.count("content"), count_distinct("anchor", "content")
    ).first()
    assert n_rows == n_distinct > 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_substrings_shared_by_near_duplicates(spark, keep_first):
    rows = make_near_duplicates(120)
    actual = run_removal(
        documents(spark, rows), min_bytes=32, keep_first=keep_first, bucket_segments=3
    )
    assert actual == reference_removal(rows, 32, keep_first)


def test_duplicate_document_is_reported_as_single_span(spark):
    text = random_text(1, 100)
    spans = repeats.find_repeated_spans(
        documents(spark, [(1, text), (2, text)]), min_bytes=32
    )
    assert sorted_tuples(spans.filter("key.doc_id = 2").drop("key")) == [
        (0, len(text.encode()), True)
    ]


def test_removes_only_repeated_substrings_from_edge_case_documents(at_scale):
    rows = [*edge_case_rows(), (9, random_text("long", 500))]
    assert run_removal(
        documents(at_scale, rows), keep_first=False
    ) == reference_removal(rows, 400, keep_first=False)


def test_identical_rows_both_count_as_first_occurrence_and_null_id_ranks_last(spark):
    text = random_text(1, 100)
    actual = run_removal(documents(spark, [(None, text), (5, text), (5, text)]))
    assert [(doc_id, kept_bytes) for doc_id, *_, kept_bytes in actual] == [
        (None, b""),
        (5, text.encode()),
        (5, text.encode()),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert run_removal(documents(spark, [])) == []


def test_generated_document_digests_match_reference(spark, generated):
    rows = sorted_tuples(
        queries.table(spark, generated, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, kept_bytes in reference_removal(
            rows, 400, keep_first=False
        )
    ]
    assert (
        sorted_tuples(queries.repeated_strings(spark, generated).drop("n_later_bytes"))
        == expected
    )
