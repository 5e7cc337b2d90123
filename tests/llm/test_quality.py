"""Test text statistics against a pure-Python reference, and learned rules against held-out labels."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from tallyhouse.llm import quality, queries
from tallyhouse.llm.decision_list import DecisionList
from tests.compare import make_df, sorted_tuples
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def reference_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_counts_and_predictions_match_reference_without_labels(spark):
    rng = Random(4)
    fragments = ["a ", "a ", "a ", "a ", "é|", "\n", "\n", "\r\n", " ", " ", "<b>\t"]
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 90)))
            for doc_id in range(100, 500)
        ),
    ]
    rows += [(doc_id, "w " * doc_id) for doc_id in range(7, 11)]
    classified_df = quality.classify_quality(
        documents(spark, rows), make_df(spark, [(1, None), (None, 0)], LABELS_SCHEMA)
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    expected = [
        (doc_id, *counts, not counts[-1])
        for doc_id, text in rows
        if (counts := reference_counts(text))
    ]
    assert sorted_tuples(classified_df.select("doc_id", *columns)) == sort_rows(
        expected
    )


def test_decision_list_recovers_conjunctions_from_noisy_labels_and_runs_in_spark(spark):
    rng = np.random.default_rng(5)
    x, y, z, noise = features = rng.random((4, 8000))
    true_labels = ~(((x > 0.7) & (y <= 0.4)) | (z > 0.9))
    noisy_labels = true_labels ^ (rng.random(8000) < 0.04)
    model = DecisionList.learn(
        dict(zip(["x", "y", "z", "noise"], features[:, :6000], strict=True)),
        noisy_labels[:6000],
    )
    assert (
        len(model.rules) <= 4
        and not model.verdict
        and model.sql().startswith("CASE\n  WHEN ")
    )

    held_out_df = spark.createDataFrame(
        pa.table({"x": x, "y": y, "z": z, "noise": noise, "good": true_labels})[6000:]
    )
    predictions = sorted_tuples(
        held_out_df.select("good", model.decision(), model.reason())
    )
    assert np.mean([expected == kept for expected, kept, _ in predictions]) > 0.98
    assert all(kept == (reason is None) for _, kept, reason in predictions)


def test_random_or_single_class_labels_produce_no_rules():
    rng = np.random.default_rng(6)
    features = {"x": rng.random(3000), "constant": np.ones(3000)}
    assert DecisionList.learn(features, rng.random(3000) < 0.8) == DecisionList(
        (), verdict=False
    )
    assert DecisionList.learn(features, np.zeros(3000, bool)) == DecisionList(
        (), verdict=True
    )


def test_learns_uppercase_rule_from_bounded_sample_with_conflicting_labels(spark):
    rows = [
        (
            doc_id,
            (
                random_text(doc_id, 40).upper()
                if doc_id % 4 == 0
                else random_text(doc_id, 40)
            ),
        )
        for doc_id in range(600)
    ]
    labels = make_df(
        spark,
        [*((doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)), (0, 1), (1, None)],
        LABELS_SCHEMA,
    )
    classified_df = quality.classify_quality(
        documents(spark, rows), labels, sample_rows=100
    )
    assert sorted_tuples(classified_df.select("doc_id", "kept")) == [
        (doc_id, doc_id % 4 > 0) for doc_id in range(600)
    ]


def test_empty_input_returns_no_predictions(spark):
    assert (
        sorted_tuples(
            quality.classify_quality(
                documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
            )
        )
        == []
    )


def test_predictions_match_held_out_labels_on_generated_documents(spark, generated):
    docs, labels = (
        queries.table(spark, generated, name) for name in ("documents", "labels")
    )
    classified_df = quality.classify_quality(
        docs, labels.filter("doc_id % 3 > 0")
    ).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    predictions = sorted_tuples(
        classified_df.filter("NOT base_failed").select("kept", "quality")
    )
    assert (
        np.mean([kept == label for kept, label in predictions])
        > 0.97
        > np.mean([label for _, label in predictions])
    )
