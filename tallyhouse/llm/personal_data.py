"""Detect and redact personal data (PII) using validated regex matches supplemented by a character-level tagger."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import cycle, islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from tallyhouse.llm.personal_patterns import (
    BASE_KINDS,
    find_base_spans,
    augment_example,
    generate_weak_labels,
)
from tallyhouse.llm.span_tagger import TRAINING_CHARS, Span, SpanTagger
from tallyhouse.llm.tasks import (
    Batches,
    bounded_sample,
    map_batches,
    apply_to_texts,
    slice_batches,
    materialize_step,
    sanitize_text,
)

Example = tuple[str, list[Span]]

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_DETECTED_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
)
_EXAMPLE_TYPE = f"struct<text: string, spans: {_SPANS_TYPE}>"


def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    *,
    sample_windows: int = 8000,
    steps: int = 400,
) -> SpanTagger:
    """Train a tagger on the non-overlapping labelled spans (kind, start, end) in the column named by ``spans``.

    If no column is given, rule-based weak labels are used. Spark extracts a window around every span, plus one random
    window per text. At most ``sample_windows`` are collected to the driver, half with spans and half without. Null
    span arrays are treated as empty, and a tagger trained without any spans detects nothing.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_EXAMPLE_TYPE))

    def get_labels(row: dict) -> list[Span]:
        return (
            [Span(**span) for span in row["spans"] or ()]
            if "spans" in row
            else generate_weak_labels(row["text"])
        )

    def extract_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            samples = [
                sample
                for row in batch.to_pylist()
                for sample in _sample_training_windows(row["text"], get_labels(row))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(samples, arrow_type))

    label_cols = [col(spans).alias("spans")] if spans else []
    windows = map_batches(
        docs.select(sanitize_text().alias("text"), *label_cols),
        extract_windows,
        _EXAMPLE_TYPE,
    )
    windows = materialize_step(windows.withColumn("marked", F.size("spans") > 0))
    rng, examples = Random(0), []
    for has_spans, count in sorted(windows.groupBy("marked").count().collect()):
        sampled = bounded_sample(
            windows.where(col("marked") == has_spans),
            sample_windows // 2,
            xxhash64("text"),
            count,
        )
        for row in islice(cycle(sampled.to_pylist()), sample_windows // 2):
            text, augmented_spans = augment_example(row["text"], get_labels(row), rng)
            examples.append(
                _sample_window(
                    text,
                    augmented_spans,
                    rng.choice(augmented_spans or [None]),
                    TRAINING_CHARS,
                    rng,
                )
            )
    min_lengths = dict(
        windows.selectExpr("inline(spans)")
        .groupBy("kind")
        .agg(expr("min(`end` - start)"))
        .collect()
    )
    for kind, start, end in (
        span for _, example_spans in examples for span in example_spans
    ):
        min_lengths[kind] = min(min_lengths.get(kind, end - start), end - start)
    return replace(
        SpanTagger.fit(examples, steps=steps), shortest=tuple(min_lengths.items())
    )


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, as code point ranges sorted by kind and start.

    Spans flagged ``base`` come from the regex patterns and are always kept. Tagger spans are added unless they are
    fully covered by base spans or shorter than every span of their kind seen by ``fit_tagger``.
    Null and empty texts have no spans.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_DETECTED_SPANS_TYPE))
    return docs.select(
        "doc_id",
        apply_to_texts(
            lambda texts: pa.array(_found(texts, tagger), arrow_type),
            _DETECTED_SPANS_TYPE,
        ).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_mask_spans, texts.to_pylist(), _found(texts, tagger))),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), apply_to_texts(redact_batch, "string"))
    )


def _found(texts: pa.Array, tagger: SpanTagger) -> list[list[tuple]]:
    kinds = [*BASE_KINDS, *tagger.kinds]
    spans_per_text = []
    min_lengths = dict(tagger.shortest)
    for text, tagger_spans in zip(texts.to_pylist(), tagger.tag(texts), strict=True):
        base_spans = find_base_spans(text)
        covered_positions = {
            position for span in base_spans for position in range(span.start, span.end)
        }
        candidates = [
            span
            for span in tagger_spans
            if span.end - span.start >= min_lengths.get(span.kind, 0)
        ]
        extra_spans = [
            span
            for span in candidates
            if not covered_positions.issuperset(range(span.start, span.end))
        ]
        spans = [
            *((*span, True) for span in base_spans),
            *((*span, False) for span in extra_spans),
        ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (kinds.index(span[0]), *span[1:]))
        )
    return spans_per_text


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sample_training_windows(text: str, spans: list[Span]) -> Iterator[Example]:
    if text:
        rng = Random(xxh64_intdigest(text))
        spans = sorted(spans, key=lambda span: span.start)
        yield _sample_window(text, spans, None, TRAINING_CHARS, rng)
        for index, span in enumerate(spans):
            nearby_spans = spans[
                max(index - TRAINING_CHARS, 0) : index + TRAINING_CHARS
            ]
            yield _sample_window(text, nearby_spans, span, 2 * TRAINING_CHARS, rng)


def _sample_window(
    text: str, spans: Sequence[Span], anchor: Span | None, size: int, rng: Random
) -> Example:
    """Sample a random window of at most ``size`` characters, around ``anchor`` if given, without splitting a span."""
    low, high = (
        (min(anchor.end - size, anchor.start), anchor.start)
        if anchor
        else (0, len(text) - size)
    )
    start = max(rng.randint(low, max(low, high)), 0)
    end = start + size
    for span in spans:
        start = span.end if span.start < start < span.end else start
        end = span.start if span.start < end < span.end else end
    window_spans = [
        Span(kind, span_start - start, span_end - start)
        for kind, span_start, span_end in spans
        if start <= span_start < span_end <= end
    ]
    return text[start:end], window_spans
