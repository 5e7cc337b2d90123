"""Detect benchmark contamination in documents, including reformatted or lightly reworded items.

Texts are compared as sequences of lowercase words without punctuation, using word-level edit distance. The index is
broadcast, so document text is not shuffled. Large benchmarks are indexed in bounded-size blocks, one at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    size,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    struct_column,
)
from tallyhouse.llm.edit_search import MAX_LENGTH, PassageIndex, Sequences
from tallyhouse.llm.tasks import (
    Batches,
    document_key,
    map_batches,
    apply_to_texts,
    slice_batches,
    materialize_step,
    sanitize_text,
)
from tallyhouse.llm.words import LETTERS_AND_DIGITS, Words
from tallyhouse.operators.patterns import union_by_name
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.runtime import broadcast_if_small

_LEAKS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each row of ``docs``, with the best match for each passage found.

    Each leak has an ``item_id``, a code point span and the number of ``edits``. Options are passed to
    ``leak_columns``. The array is empty for null or empty texts, and for all documents if the benchmark is empty.
    """
    return _with_leaks(docs.select("doc_id", "text"), benchmark, options).select(
        "row.doc_id", "leaks"
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, options).filter(size("leaks") == 0).select("row.*")
    )


def leak_columns(
    benchmark: DataFrame,
    *,
    edit_share: float = 0.2,
    target_recall: float = 0.95,
    min_words: int = 5,
    block_passages: int = 25_000,
) -> Iterator[Column]:
    """For each block of the benchmark (``item_id``, ``text``), yield an expression that finds its leaks in ``text``.

    Items longer than 64 words are split into evenly sized passages, which are searched independently. A passage has
    leaked if its edit distance to some span of words is at most ``edit_share`` times its length. Exact copies are
    always found, copies with the maximum allowed edits are found at ``target_recall``, and every match is verified.
    Items shorter than ``min_words``, including null and empty ones, are skipped because they would match by chance.
    Repeated items are deduplicated.
    """

    def split_into_passages(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = Words(batch["text"], LETTERS_AND_DIGITS)
            lengths = np.diff(words.offsets)
            item_offsets = lengths_to_offsets(n_passages := -(-lengths // MAX_LENGTH))
            item_idx = offsets_to_parent_indices(item_offsets)
            starts = (
                words.offsets[item_idx]
                + (np.arange(len(item_idx)) - item_offsets[item_idx])
                * lengths[item_idx]
                // n_passages[item_idx]
            )
            symbols = binary_column(words.hashes, np.append(starts, len(words.hashes)))
            passages = pa.record_batch(
                {"item_id": batch["item_id"].take(item_idx), "symbols": symbols}
            )
            yield passages.filter(lengths[item_idx] >= min_words)

    if not 0 <= edit_share <= 0.5:
        raise ValueError("edit_share must be from 0 to 0.5.")
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    passages = map_batches(
        items, split_into_passages, "item_id bigint, symbols binary"
    ).distinct()
    passages = materialize_step(rank_rows(passages, ["item_id", "symbols"]))
    for start_rank in range(1, passages.count() + 1, block_passages):
        block = (
            passages.filter(
                col("place").between(start_rank, start_rank + block_passages - 1)
            )
            .toArrow()
            .sort_by("place")
        )
        symbol_bytes, offsets = flatten_bytes(block["symbols"].combine_chunks())
        index = PassageIndex(
            Sequences(symbol_bytes.view(np.uint64), offsets // 8),
            edit_share,
            target_recall,
        )
        broadcast_index = benchmark.sparkSession.sparkContext.broadcast(
            (index, block["item_id"].combine_chunks())
        )
        yield apply_to_texts(
            lambda texts, broadcast_index=broadcast_index: _find_batch_leaks(
                texts, *broadcast_index.value
            ),
            _LEAKS_TYPE,
        )


def _with_leaks(docs: DataFrame, benchmark: DataFrame, options: dict) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``leaks``.

    A task holds only one index at a time, so the leaks for all blocks except the last are materialized first.
    """
    empty_leaks = array().cast(_LEAKS_TYPE)
    leak_cols = leak_columns(benchmark, **options)
    materialized_dfs = []
    current_col = next(leak_cols, empty_leaks)
    for next_col in leak_cols:
        block_leaks_df = docs.select(
            document_key().alias("key"), current_col.alias("leaks")
        )
        materialized_dfs.append(
            materialize_step(
                block_leaks_df.select("key", explode("leaks").alias("leak"))
            )
        )
        current_col = next_col

    leaks_df = docs.select(
        struct("*").alias("row"),
        document_key().alias("key"),
        current_col.alias("leaks"),
    )
    if not materialized_dfs:
        return leaks_df
    prior_leaks_df = broadcast_if_small(
        union_by_name(materialized_dfs)
        .groupBy("key")
        .agg(collect_set("leak").alias("earlier"))
    )
    merged_leaks = concat(sort_array(coalesce("earlier", empty_leaks)), "leaks")
    return leaks_df.join(prior_leaks_df, "key", "left").withColumn(
        "leaks", merged_leaks
    )


def _find_batch_leaks(
    texts: pa.Array, index: PassageIndex, item_ids: pa.Array
) -> pa.Array:
    words = Words(texts, LETTERS_AND_DIGITS)
    text_idx, passage_idx, edits, word_start, word_end = index.search(
        Sequences(words.hashes, words.offsets)
    )
    leaks = struct_column(
        item_id=item_ids.take(passage_idx),
        start=words.starts[words.offsets[text_idx] + word_start]
        - words.text_offsets[text_idx],
        end=words.ends[words.offsets[text_idx] + word_end - 1]
        - words.text_offsets[text_idx],
        edits=edits,
    )
    return list_column(leaks, np.searchsorted(text_idx, np.arange(len(texts) + 1)))
