"""Deduplicate long substrings in a corpus using longest previous factors over a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* is its minimizer: the lowest hash among its
fixed-length substrings. Equal windows have equal anchors, so the suffix array can be built independently per anchor.
Adjacent windows usually share an anchor and are shuffled together as one *segment*.

1. Only anchors are shuffled at first. Segments whose anchor occurs once contain no repeats and are never extracted.
2. Segments with a skewed anchor, such as one in boilerplate text, are split again using longer substrings and
   eventually whole windows. This bounds the amount of data each task sorts.
3. Identical segments are deduplicated before and after every split, regardless of their number. Only first
   occurrences are sorted, and windows not contained in any of them are marked as later occurrences.
4. A window whose longest previous factor is at least ``min_bytes`` is a later occurrence of that factor's source.

Hashes are only used to partition suffixes. String equality is always checked on the bytes themselves.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    SpanHashes,
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    struct_column,
    sums,
)
from tallyhouse.llm.suffixes import longest_previous_factors
from tallyhouse.llm.tasks import (
    KEY_TYPE,
    Batches,
    document_key,
    map_batches,
    apply_to_values,
    slice_batches,
    materialize_step,
    rebatch_by_group,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.runtime import broadcast_if_small, checkpoint, spread

_CUTS_TYPE = (
    "array<struct<anchor: bigint, start: bigint, length: bigint, recurs: boolean>>"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, later: boolean>>"
_KEY_FIELD = f"key {KEY_TYPE}"
_SEGMENTS_SCHEMA = f"{_KEY_FIELD}, anchor bigint, start bigint, length bigint, recurs boolean, content binary"
_SEGMENT_SPANS_SCHEMA = (
    f"{_KEY_FIELD}, start bigint, length bigint, spans {_SPANS_TYPE}"
)
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, n_later_bytes bigint
"""
_WINDOWS_PER_SEGMENT = 1024
_SORT_BATCH_BYTES = 1 << 16


def deduplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_segments: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurred earlier, ordered by ``doc_id`` and position.

    If ``keep_first`` is false, the first occurrence is removed too. Substrings are matched against the original
    input, may overlap, and never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal
    ``removed`` byte ranges, the ``kept`` bytes (a removal may split a multi-byte character), and ``n_later_bytes``,
    the number of bytes covered when counting only later occurrences. ``bucket_segments`` limits the number of
    distinct segments sorted together and does not affect the result.

    Null and empty texts produce empty ``kept`` bytes. Null ids sort last, and ties on id are broken by text hash. Rows
    with identical id and text share a position and result: their substrings count as repeated, but neither is later.
    """
    texts = _select_keyed_content(docs)
    spans = find_repeated_spans(
        docs, min_bytes=min_bytes, bucket_segments=bucket_segments
    )
    spans_by_doc = spans.groupBy("key").agg(
        collect_set(struct("start", "end", "later")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_doc, "key", "left").select(
        "key.doc_id", "content", "spans"
    )
    return map_batches(
        texts_with_spans, partial(_remove_spans, keep_first=keep_first), _RESULT_SCHEMA
    )


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 400, bucket_segments: int = 1024
) -> DataFrame:
    """Return overlapping byte ranges covering all repeats, as document ``key``, ``start``, ``end`` and ``later``."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    initial_choices, *fallback_choices = sorted(
        {max(3 * min_bytes // 4, 1), max(min_bytes // 16, 1), 1}, reverse=True
    )
    segments = _split_oversized_buckets(
        _candidate_segments(_select_keyed_content(docs), min_bytes, initial_choices),
        min_bytes,
        fallback_choices,
        bucket_segments,
    )
    sorted_segments = spread(
        _deduplicate_segments(segments), "anchor"
    ).sortWithinPartitions("anchor", "first")
    segment_spans = map_batches(
        sorted_segments,
        partial(_find_segment_repeats, min_bytes=min_bytes),
        _SEGMENT_SPANS_SCHEMA,
    )
    return _add_duplicate_spans(segment_spans, segments, min_bytes)


def segments_of(contents: pa.Array, min_bytes: int, choices: int) -> pa.Array:
    """Split each value into segments, selecting each window's anchor from ``choices`` substrings.

    ``recurs`` flags segments where the anchor leaves the sliding window and is replaced by another occurrence of the
    same anchor, which always happens between two equal windows.
    """
    content, offsets = flatten_bytes(contents)
    hashes = SpanHashes(content).sliding(min_bytes - choices + 1).view(np.int64)
    anchors, n_covered = hashes, 1
    while n_covered < choices:
        step = min(n_covered, choices - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_offsets(anchors), offsets, window_ends]))
    in_bounds = (
        boundaries[:-1]
        < window_ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    chunk_counts = -((starts - ends) // _WINDOWS_PER_SEGMENT)
    starts = (
        np.repeat(starts, chunk_counts)
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        * _WINDOWS_PER_SEGMENT
    )
    ends = np.minimum(np.repeat(ends, chunk_counts), starts + _WINDOWS_PER_SEGMENT)

    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    segment_offsets = np.searchsorted(starts, offsets)
    segments = struct_column(
        anchor=anchors[starts],
        start=starts - offsets[offsets_to_parent_indices(segment_offsets)],
        length=ends - starts + min_bytes - 1,
        recurs=np.searchsorted(anchor_exits, starts)
        < np.searchsorted(anchor_exits, ends - 1),
    )
    return list_column(segments, segment_offsets)


def _select_keyed_content(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"),
        coalesce("text", lit("")).cast("binary").alias("content"),
    )


def _segments_column(min_bytes: int, choices: int) -> Column:
    return apply_to_values(
        partial(segments_of, min_bytes=min_bytes, choices=choices),
        _CUTS_TYPE,
        col("content"),
        1 << 17,
    )


def _candidate_segments(texts: DataFrame, min_bytes: int, choices: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes."""
    segments = materialize_step(
        texts.withColumn("cuts", _segments_column(min_bytes, choices)).select(
            "key", inline("cuts")
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(expr("count(*) > 1 OR any(recurs) AS repeated"))
        .filter("repeated")
    )
    candidates = (
        salted_join(
            segments,
            repeated_anchors,
            "anchor",
            by=struct("key", "start"),
            how="left_semi",
        )
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "length", "recurs")).alias("cuts"))
    )
    return materialize_step(
        map_batches(
            texts.join(materialize_step(candidates), "key"),
            _attach_segment_bytes,
            _SEGMENTS_SCHEMA,
        )
    )


def _attach_segment_bytes(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "content"):
        content, offsets = flatten_bytes(batch["content"])
        segments = batch["cuts"].flatten()
        row_indices = batch["cuts"].value_parent_indices().to_numpy()
        starts = offsets[row_indices] + segments.field("start").to_numpy()
        # Sort by position so overlapping segments are adjacent and compress well.
        order = np.argsort(starts)
        segments = pa.RecordBatch.from_struct_array(segments.take(order))
        buffer, bounds = content.tobytes(), zip(
            starts[order].tolist(), segments["length"].to_pylist(), strict=True
        )
        segment_bytes = pa.array(
            [buffer[start : start + length] for start, length in bounds], pa.binary()
        )
        yield segments.add_column(
            0, "key", batch["key"].take(row_indices)
        ).append_column("content", segment_bytes)


def _split_oversized_buckets(
    segments: DataFrame, min_bytes: int, fallback_choices: list[int], max_segments: int
) -> DataFrame:
    """Re-segment the same windows so that at most ``max_segments`` distinct segments share an anchor.

    A segment in an oversized bucket is kept with null ``content`` to record its position, and only its first
    occurrence is split again. Near duplicates share most of their subsegments, so these are deduplicated too, with
    the occurrence count stored in ``copies``.
    """
    finalized_dfs = []
    segments = segments.withColumn("copies", lit(1).cast("bigint"))
    for choices in fallback_choices:
        bucket_sizes = segments.groupBy("anchor").agg(
            count_distinct(xxhash64("content")).alias("size")
        )
        oversized_buckets = checkpoint(bucket_sizes.filter(col("size") > max_segments))
        if not (n_oversized := oversized_buckets.count()):
            break
        oversized_buckets = broadcast_if_small(oversized_buckets, n_oversized)
        finalized_dfs.append(segments.join(oversized_buckets, "anchor", "left_anti"))
        skewed_segments = segments.join(oversized_buckets, "anchor", "left_semi")
        finalized_dfs.append(skewed_segments.withColumn("content", lit(None)))
        subsegments = (
            spread(
                _deduplicate_segments(skewed_segments).select(
                    "first.*", "content", "copies"
                ),
                "key",
            )
            .withColumn("cuts", _segments_column(min_bytes, choices))
            .select("key", "start", "content", "copies", explode("cuts").alias("cut"))
            .selectExpr(
                *(
                    "key",
                    "cut.anchor",
                    "start + cut.start AS start",
                    "cut.recurs",
                    "copies",
                ),
                "substring(content, cut.start + 1, cut.length) AS content",
            )
        )
        length = F.length("content").cast("bigint").alias("length")
        segments = materialize_step(
            _deduplicate_segments(subsegments).select(
                "first.*", "anchor", length, "recurs", "copies", "content"
            )
        )
    return reduce(DataFrame.unionByName, finalized_dfs, segments)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its ``first`` position and total number of ``copies``."""
    first_position = F.min(struct("key", "start")).alias("first")
    grouped = segments.filter("content IS NOT NULL").groupBy("anchor", "content")
    return grouped.agg(
        first_position, F.sum("copies").alias("copies"), F.max("recurs").alias("recurs")
    )


def _add_duplicate_spans(
    segment_spans: DataFrame, segments: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the spans in ``segment_spans`` plus a ``later`` span for each run of windows dropped by deduplication.

    Uses one sweep-line pass per document over the boundaries where each segment's windows start and end.
    """

    def explode_boundaries(df: DataFrame, delta_column: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"stack(2, start, 1, start + length - {min_bytes - 1}, -1) AS (edge, {delta_column})",
        )

    segment_events = explode_boundaries(segments, "placed").select(
        "key", "edge", "placed"
    )
    first_copy_events = explode_boundaries(segment_spans, "judged").selectExpr(
        "key", "edge", "judged", "IF(judged > 0, spans, NULL) AS spans"
    )
    window_spec = Window.partitionBy("key").orderBy("edge")
    in_segment, in_first_copy = (
        zeroifnull(F.sum(delta_column).over(window_spec)) > 0
        for delta_column in ("placed", "judged")
    )
    return (
        segment_events.unionByName(first_copy_events, allowMissingColumns=True)
        .withColumn("folded", in_segment & ~in_first_copy)
        .withColumn(
            "turns", col("folded") != lag("folded", default=False).over(window_spec)
        )
        .filter("turns OR size(spans) > 0")
        .withColumn("end", lead("edge").over(window_spec) + min_bytes - 1)
        .selectExpr(
            "key",
            "inline(IF(folded, array(struct(edge AS start, end, true AS later)), spans))",
        )
    )


def _find_segment_repeats(batches: Batches, min_bytes: int) -> Batches:
    """Yield the repeated spans in each distinct segment's first occurrence, sorting small buckets together."""
    for batch in rebatch_by_group(batches, "anchor"):
        bucket_offsets = run_offsets(batch["anchor"].to_numpy())
        bucket_starts = flatten_bytes(batch["content"])[1][bucket_offsets[:-1]]
        for start_row, end_row in pairwise(
            bucket_offsets[run_offsets(bucket_starts // _SORT_BATCH_BYTES)]
        ):
            chunk = batch[start_row:end_row]
            key, start = chunk["first"].flatten()
            length = pc.binary_length(chunk["content"]).cast(pa.int64())
            spans = _compute_repeat_spans(chunk, start.to_numpy(), min_bytes)
            yield pa.record_batch(
                {"key": key, "start": start, "length": length, "spans": spans}
            )


def _compute_repeat_spans(
    segments: pa.RecordBatch, starts: np.ndarray, min_bytes: int
) -> pa.Array:
    has_duplicates = segments["copies"].to_numpy() > 1
    bucket_sizes = np.diff(run_offsets(segments["anchor"].to_numpy()))
    may_repeat = (
        has_duplicates
        | np.repeat(bucket_sizes > 1, bucket_sizes)
        | segments["recurs"].to_numpy(zero_copy_only=False)
    )
    content, offsets = flatten_bytes(segments["content"].filter(may_repeat))
    window_counts = np.diff(offsets) - min_bytes + 1
    segment_indices = np.repeat(np.flatnonzero(may_repeat), window_counts)

    factors, sources = longest_previous_factors(
        content, concat_ranges(offsets[:-1], window_counts), min_bytes
    )
    is_later = factors >= min_bytes
    is_repeated = is_later | has_duplicates[segment_indices]
    is_repeated[sources[is_later]] = True

    runs = run_offsets(segment_indices, is_repeated, is_later)
    first = runs[:-1][is_repeated[runs[:-1]]]
    last = runs[1:][is_repeated[runs[:-1]]] - 1
    positions = concat_ranges(starts[may_repeat], window_counts)
    spans = struct_column(
        start=positions[first], end=positions[last] + min_bytes, later=is_later[first]
    )
    return list_column(
        spans, np.searchsorted(segment_indices[first], np.arange(len(segments) + 1))
    )


def _remove_spans(batches: Batches, keep_first: bool) -> Batches:
    for batch in slice_batches(batches, "content"):
        content, offsets = flatten_bytes(batch["content"])
        row_indices = batch["spans"].value_parent_indices().to_numpy()
        starts, ends, is_later = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["spans"].flatten().flatten()
        )
        later_starts, later_ends, later_offsets = later_spans = _merge_spans(
            row_indices[is_later], starts[is_later], ends[is_later], len(batch)
        )
        starts, ends, span_offsets = (
            later_spans
            if keep_first
            else _merge_spans(row_indices, starts, ends, len(batch))
        )
        kept_bytes = np.delete(
            content,
            concat_ranges(
                offsets[offsets_to_parent_indices(span_offsets)] + starts, ends - starts
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_column(
                    struct_column(start=starts, end=ends), span_offsets
                ),
                "kept": binary_column(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "n_later_bytes": sums(later_ends - later_starts, later_offsets),
            }
        )


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row and return their starts, ends and per-row offsets."""
    starts = np.sort(row_indices << 32 | starts)
    ends = np.sort(row_indices << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return (
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
        np.searchsorted(starts >> 32, np.arange(n_rows + 1)),
    )
