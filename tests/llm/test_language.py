"""Tests for language identification on held-out documents and on words in code-switched text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    LanguageModel,
    identify_languages,
    filter_known_languages,
)
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Train a model on imbalanced data where one language has 90% of the labels."""
    rows = [
        (doc_id, random_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 540 + ["bb", "cc"] * 30)
    ]
    invalid_rows = [
        (None, None, "zz"),
        (1, "", "aa"),
        (2, "12 34", "bb"),
        (3, random_text(1, 50), None),
    ]
    return LanguageModel.fit(
        documents(spark, rows + invalid_rows, LABELLED_SCHEMA), sample_docs=150
    )


def test_identifies_language_per_word_in_code_switched_text(model):
    rng, parts = Random(11), []
    for i in range(60):
        lang = list(SYLLABLES)[i % 3]
        parts.append(
            (lang, random_text(f"mixed{i}", rng.randrange(4, 20), lang) + ", ")
        )
    expected = np.array([lang for lang, part in parts for _ in part])
    text = "".join(part for _, part in parts)
    predicted = np.full(len(expected), "  ")
    for segment in model.predict(pa.array(["ka lo", text]))[1]["segments"].as_py():
        predicted[segment["start"] : segment["end"]] = segment["lang"]
    assert (predicted == expected)[
        [character.isalpha() for character in text]
    ].mean() > 0.98


def test_ambiguous_word_is_labelled_from_context(model):
    texts = [
        f"{random_text(1, 8, lang)} anel {random_text(2, 8, lang)}"
        for lang in SYLLABLES
    ]
    segments = model.predict(pa.array(texts)).field("segments").to_pylist()
    assert [
        [segment["lang"] for segment in doc_segments] for doc_segments in segments
    ] == [["aa"], ["bb"], ["cc"]]
    assert (model.weights["transitions"].argmax(axis=1) == range(3)).all()


def test_labels_edge_cases_and_drops_documents_without_dominant_language(spark, model):
    mixed_text = " ".join(random_text(1, 30, lang) for lang in SYLLABLES)
    rows = [*edge_case_rows(), (20, "12 + 34 = 46!"), (21, mixed_text)]
    docs = documents(spark, rows)
    predictions = sorted_tuples(identify_languages(docs, model).drop("segments"))
    assert [doc_id for doc_id, *_ in predictions] == [
        doc_id for doc_id, _ in sort_rows(rows)
    ]
    for doc_id, lang, score in predictions:
        assert (
            (lang, score) == ("und", 0)
            if doc_id in (1, 2, 3, 20)
            else lang in SYLLABLES and 0.33 < score <= 1
        )

    filtered_df = filter_known_languages(docs, model)
    ids = [doc_id for (doc_id,) in sorted_tuples(filtered_df.select("doc_id"))]
    assert (
        filtered_df.columns == docs.columns
        and {None, 6, 7, 8} <= set(ids)
        and not {1, 2, 3, 20, 21} & set(ids)
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA))
    assert sorted_tuples(
        identify_languages(documents(spark, [(1, "ka lo")]), model)
    ) == [(1, "und", 0, [])]
    assert sorted_tuples(identify_languages(documents(spark, []), model)) == []


def test_classifies_held_out_generated_documents_without_label_leakage(
    spark, generated, tmp_path
):
    docs = queries.table(spark, generated, "documents")
    mislabelled_df = docs.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    pairs = sorted_tuples(predictions_df.select("lang_pred", "lang"))
    assert (
        len(pairs) > 200
        and np.mean([predicted == lang for predicted, lang in pairs]) > 0.98
    )
