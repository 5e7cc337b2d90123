"""Test SimHash fingerprints, bit-sliced Hamming distances and grouping against an all-pairs reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.bit_slices import find_hamming_pairs
from tests.compare import make_df, sorted_tuples
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_groups(fingerprints, radius: int) -> dict[int, frozenset]:
    return connected_groups(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ),
    )


def reference_result(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fingerprint for _, fingerprint in hashed_rows}, 2)
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    return sort_rows(
        (doc_id, fingerprint, min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    )


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 3, 4, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([3, count])]) ^ flip_mask
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_hamming_pairs_match_popcount_reference(radius):
    fingerprints = [0, *make_clustered_fingerprints(radius, 400)]
    group_offsets = np.array([0, 70, 71, 128, 300])
    group_ids = np.searchsorted(group_offsets, np.arange(300), "right")
    batches = find_hamming_pairs(
        np.array(fingerprints[:300], np.uint64), group_offsets, radius
    )
    actual = [pair for a, b in batches for pair in zip(a, b, strict=True)]
    pairs_in_radius = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert sorted(actual) == [
        (a, b) for a, b in pairs_in_radius if group_ids[a] == group_ids[b]
    ]


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 4096), (2, 8), (3, 16)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_size
):
    fingerprints = (
        np.array(make_clustered_fingerprints(1, 600), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = sorted_tuples(
        simhash.build_fingerprint_edges(fingerprints_df, radius, bucket_size)
    )
    assert connected_groups(fingerprints, edges) == reference_groups(
        fingerprints, radius
    )


def test_dense_fingerprint_cluster_has_bounded_bucket_size_and_edge_count(spark):
    cluster_df = spark.range(1024).selectExpr("id AS fingerprint")
    assert (
        simhash._bucket_fingerprints(cluster_df, 2, 64)
        .groupBy("mask", "bucket")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 64
    )
    assert simhash.build_fingerprint_edges(cluster_df, 2, 4096).count() == 1023


def test_groups_edge_case_documents_and_keeps_one_per_group(at_scale):
    original = random_text("original", 3000)
    copies = [
        original,
        original.upper().replace(" ", "\n "),
        *(f"{original} {suffix}" for suffix in "abcdef"),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(copies, 100),
        (None, original),
        (50, "two Words"),
        (51, "TWO words"),
    ]
    docs = documents(at_scale, rows)
    expected = reference_result(rows)
    actual = sorted_tuples(simhash.near_duplicate_groups(docs))
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        )
        == expected
    )
    assert (
        len(
            {
                fingerprint
                for doc_id, fingerprint, group_id in expected
                if group_id == 100
            }
        )
        > 1
    )

    deduplicated_df = simhash.remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id, _, group_id in set(expected) if doc_id == group_id
    )


def test_empty_input_returns_no_groups(spark):
    assert sorted_tuples(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_generated_document_groups_match_reference(spark, generated):
    expected = reference_result(
        sorted_tuples(
            queries.table(spark, generated, "documents").select("doc_id", "text")
        )
    )
    assert sorted_tuples(queries.near_duplicates(spark, generated)) == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
