"""Test PII patterns against reference regexes, and the tagger on held-out text. All PII and keys are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import lstm, personal_data, queries, span_tagger
from tallyhouse.llm.chains import viterbi
from tallyhouse.llm.personal_patterns import find_base_spans
from tallyhouse.llm.span_tagger import Span, SpanTagger
from tests.compare import make_df, sorted_tuples
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

TEXT_FRAGMENTS = [
    *"a_@.- +(é1",
    "b.c",
    "0007",
    "255",
    "256",
    "1.2.3",
    "4111 1111 ",
    "5550100",
]


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(character) for character in reversed(value) if character.isdigit()]

    def is_card(value: str) -> bool:
        checksum = sum(reversed_digits(value)[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits(value)[1::2]
        )
        return 13 <= len(reversed_digits(value)) <= 19 and checksum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(reversed_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in detectors.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if detectors[kind][1](match[0])
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join))
@settings(max_examples=1500, deadline=None)
def test_patterns_match_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


def test_patterns_handle_adjacent_matches_and_very_long_runs():
    text = (
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 4111-1111-1111-1111 +1 (555) 010-0100"
    )
    assert (
        find_base_spans(text) == reference_spans(text)
        and len(find_base_spans(text)) == 5
    )
    assert find_base_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def make_text_with_pii(seed: int, words_before: int) -> tuple[str, Span]:
    rng = Random(seed)
    kind, value = rng.choice(
        [
            (
                "email",
                f"{random_text(seed, 1)}.{rng.randrange(99)}@mail{seed % 9}.example.com",
            ),
            ("ip", f"192.0.2.{rng.randrange(256)}"),
            ("card", str(rng.randrange(10**15, 10**16))),
            ("phone", f"+1 ({rng.randrange(200, 999)}) 555-01{rng.randrange(10, 99)}"),
            ("secret", f"{rng.getrandbits(160):040x}"),
        ]
    )
    prefix = random_text(seed, words_before) + " "
    return f"{prefix}{value} {random_text(-seed, 30)}", Span(
        kind, len(prefix), len(prefix) + len(value)
    )


@pytest.fixture(scope="module")
def tagger(spark) -> SpanTagger:
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            *(
                (doc_id, make_text_with_pii(doc_id, doc_id % 60)[0])
                for doc_id in range(100, 1100)
            ),
        ],
    )
    return personal_data.fit_tagger(docs)


def test_finds_exact_held_out_spans_across_window_boundaries(tagger):
    texts, spans = zip(
        *(make_text_with_pii(5000 + i, i % 130) for i in range(400)), strict=True
    )
    exact_match = np.array(
        [
            predicted == [span]
            for predicted, span in zip(tagger.tag(pa.array(texts)), spans, strict=True)
        ]
    )
    crosses_boundary = np.array(
        [
            span.start // span_tagger._CORE < (span.end - 1) // span_tagger._CORE
            for span in spans
        ]
    )
    assert (
        exact_match.mean() > 0.9
        and crosses_boundary.sum() > 10
        and exact_match[crosses_boundary].mean() > 0.8
    )


def test_decoding_only_candidate_regions_matches_full_viterbi(tagger):
    text = f"{make_text_with_pii(1, 4)[0][:90]} 12.5 a@b {make_text_with_pii(2, 3)[0][:90]} and so on"
    window = ("\n" * span_tagger._MARGIN + text).ljust(
        span_tagger._CORE + 2 * span_tagger._MARGIN, "\n"
    )
    scores = lstm.ForwardPass(
        tagger.weights,
        span_tagger._alphabet()[[[ord(character)] for character in window]],
    ).scores
    emissions = scores[span_tagger._MARGIN :, :, 0][: len(text)]
    labels = viterbi(emissions, tagger.weights["transitions"], np.array([0, len(text)]))
    (spans,) = tagger.tag(pa.array([text]))
    assert [
        pos for span in spans for pos in range(span.start, span.end)
    ] == np.flatnonzero(labels).tolist()


def test_tagger_finds_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    embed_in_text = f"{random_text(1, 12)} {{}} {random_text(2, 12)}".format
    redactions = {
        "(415) 555-0132": "[PHONE]",
        "4111 1111 1111 1112": "[CARD]",
        "x@y.zz": "[EMAIL]",
    }
    redactions["2031-05-17"] = "2031-05-17"
    docs = documents(
        spark, [*edge_case_rows(), *enumerate(map(embed_in_text, redactions), 20)]
    )
    spans_df = personal_data.find_personal_data(docs, tagger).filter("size(spans) > 0")
    assert sorted_tuples(spans_df.select("doc_id", "spans.base")) == [
        (20, [False]),
        (21, [False]),
        (22, [True]),
    ]

    redacted_df = personal_data.redact_personal_data(docs, tagger)
    assert redacted_df.columns == docs.columns
    expected = [
        *edge_case_rows(),
        *enumerate(map(embed_in_text, redactions.values()), 20),
    ]
    assert sorted_tuples(redacted_df.select("doc_id", "text")) == sort_rows(expected)


def test_tagger_learns_custom_entity_type(spark):
    def make_name_example(seed: int) -> tuple[str, list[Span]]:
        prefix = f"{random_text(seed, 9).title()} Dr. "
        name = random_text(-seed, 1, "bb").title()
        return f"{prefix}{name} {random_text(seed + 1, 9)}", [
            Span("name", len(prefix), len(prefix) + len(name))
        ]

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    labelled_df = make_df(
        spark, [*map(make_name_example, range(300)), (None, None)], schema
    )
    tagger = personal_data.fit_tagger(
        labelled_df, "spans", sample_windows=400, steps=120
    )
    texts, spans = zip(*map(make_name_example, range(1000, 1100)), strict=True)
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(
                    tagger.tag(pa.array(texts)), spans, strict=True
                )
            ]
        )
        > 0.9
    )


def test_short_spans_are_detected_and_redacted(spark):
    # The names are synthetic test data.
    def make_name_example(seed: int, name: str) -> tuple[str, list[Span]]:
        prefix = f"{random_text(seed, 3).lower()[:25]} Dr. "
        return f"{prefix}{name} {random_text(seed + 1, 3).lower()[:25]}", [
            Span("name", len(prefix), len(prefix) + len(name))
        ]

    names = ["Li", "Ana", "Smith"]
    tagger = SpanTagger.fit(
        [make_name_example(seed, names[seed % 3]) for seed in range(100, 400)],
        steps=120,
    )
    examples = [make_name_example(doc_id, name) for doc_id, name in enumerate(names)]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    spans_df = personal_data.find_personal_data(docs, tagger).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert sorted_tuples(spans_df) == [
        (doc_id, *span, False) for doc_id, (_, (span,)) in enumerate(examples)
    ]
    redacted_df = personal_data.redact_personal_data(docs, tagger).select(
        "doc_id", "text"
    )
    assert sorted_tuples(redacted_df) == [
        (doc_id, make_name_example(doc_id, "[NAME]")[0]) for doc_id in range(3)
    ]


def test_patterns_work_without_training_labels(spark):
    empty_df = documents(spark, [])
    tagger = personal_data.fit_tagger(empty_df)
    assert sorted_tuples(personal_data.find_personal_data(empty_df, tagger)) == []
    redacted_df = personal_data.redact_personal_data(
        documents(spark, [(1, "ñ 1.2.3.4@example.com!")]), tagger
    )
    assert redacted_df.first().text == "ñ [EMAIL]!"


def test_generated_document_spans_include_all_base_spans(spark, generated):
    docs = sorted_tuples(
        queries.table(spark, generated, "documents").select("doc_id", "text")
    )
    actual = sorted_tuples(queries.personal_data_spans(spark, generated))
    for (_, text), (_, *counts, digest, spans) in zip(docs, actual, strict=True):
        expected = [":".join(map(str, span)) for span in reference_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(
            ",".join(expected).encode()
        ).hexdigest() and set(expected) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", text)
