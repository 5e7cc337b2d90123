"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002).

If two fingerprints differ in at most ``r`` bits and are split into ``r + 2`` blocks, at least two blocks match exactly.
Each distinct fingerprint is therefore assigned to one bucket per pair of blocks. Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size per task without missing any matching pair.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.llm.bit_slices import unpack_bits, find_hamming_pairs
from tallyhouse.llm.tasks import (
    Batches,
    document_key,
    map_batches,
    apply_to_texts,
    materialize_step,
    rebatch_by_group,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_join
from tallyhouse.runtime import broadcast_if_small, checkpoint, spread

_SEED = 42
_ENTRIES_SCHEMA = "fingerprint bigint, mask bigint, bucket bigint"


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits in a bigint) and ``component_id`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes; a text shorter than ``shingle_words`` is a single shingle. Fingerprints within
    Hamming distance ``radius`` are connected, and ``component_id`` is the lowest id in the connected component.
    ``bucket_size`` limits the number of fingerprints compared in one bucket and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. ``component_id`` is null only if
    every id in the component is null. Duplicate input rows are preserved.
    """
    grouped = _assign_components(
        _compute_fingerprints(docs, shingle_words), radius, bucket_size
    )
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Keep only the row with the lowest id in each ``near_duplicate_groups`` group, preserving all columns.

    A null id is kept only if its group has no non-null id. Rows with identical id and text are deduplicated.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), radius, bucket_size
    ).filter("first = leader")
    keyed_docs = docs.select(
        document_key().alias("leader"), struct("*").alias("row")
    ).dropDuplicates(["leader"])
    return keyed_docs.join(representatives, "leader", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[n:] for n in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    majority_bits = unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority_bits, bitorder="little").view(np.int64)[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within Hamming distance ``radius``.
    """
    if not 0 <= radius <= 8:
        raise ValueError("radius must be from 0 to 8.")
    entries = _bucket_fingerprints(
        fingerprints, radius, max(bucket_size, 1 << radius + 1)
    )
    sorted_entries = spread(entries, "mask", "bucket").sortWithinPartitions(
        "mask", "bucket", "fingerprint"
    )
    return map_batches(
        sorted_entries, partial(_spanning_edges, radius=radius), "a bigint, b bigint"
    ).distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return materialize_step(
        docs.select(
            document_key().alias("key"),
            apply_to_texts(fingerprint_batch, "bigint").alias("fingerprint"),
        )
    )


def _assign_components(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    return salted_join(
        fingerprints,
        _find_representatives(fingerprints, radius, bucket_size),
        "fingerprint",
        by="key",
    )


def _find_representatives(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its lowest document key (``first``) and its component's (``leader``)."""
    distinct_fingerprints = materialize_step(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, radius, bucket_size)
    )
    labelled = materialize_step(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return salted_join(labelled, representatives, "component", by="fingerprint")


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_size`` entries, keyed by ``mask`` and the masked bits."""
    entries = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    finalized_dfs = []
    while True:
        entries = map_batches(
            entries, partial(_refine_buckets, radius=radius), _ENTRIES_SCHEMA
        )
        # Deduplicate, since two oversized buckets can split into the same sub-bucket.
        entries = materialize_step(entries.distinct()) if finalized_dfs else entries
        oversized_buckets = checkpoint(
            entries.groupBy("mask", "bucket").count().filter(col("count") > bucket_size)
        )
        if not (n_oversized := oversized_buckets.count()):
            return reduce(DataFrame.unionByName, finalized_dfs, entries)
        oversized_buckets = broadcast_if_small(oversized_buckets, n_oversized)
        finalized_dfs.append(
            entries.join(oversized_buckets, ["mask", "bucket"], "left_anti")
        )
        entries = entries.join(oversized_buckets, ["mask", "bucket"], "left_semi")


def _refine_buckets(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        masks, mask_indices = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        refined_masks = np.stack(
            [_refine_mask(mask, radius) for mask in masks.tolist()]
        )[mask_indices]
        fingerprints = batch["fingerprint"].to_numpy().repeat(refined_masks.shape[1])
        yield pa.record_batch(
            {
                "fingerprint": fingerprints,
                "mask": refined_masks.ravel(),
                "bucket": fingerprints & refined_masks.ravel(),
            }
        )


def _refine_mask(mask: int, radius: int) -> np.ndarray:
    """Split the unset bits of ``mask`` into ``radius + 2`` blocks and return ``mask`` extended by each block pair."""
    unset_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    block_masks = [
        np.bitwise_or.reduce(block) for block in np.array_split(unset_bits, radius + 2)
    ]
    return np.array([mask | a | b for a, b in combinations(block_masks, 2)], np.int64)


def _spanning_edges(batches: Batches, radius: int) -> Batches:
    """Run union-find within each bucket and connect each fingerprint only to the lowest in its local component."""
    for batch in rebatch_by_group(batches, "mask", "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_offsets = run_offsets(
            batch["mask"].to_numpy(), batch["bucket"].to_numpy()
        )
        root = np.arange(len(fingerprints))
        for a, b in find_hamming_pairs(
            fingerprints.view(np.uint64), bucket_offsets, radius
        ):
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
        is_non_root = fingerprints[root] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[root[is_non_root]], "b": fingerprints[is_non_root]}
        )
