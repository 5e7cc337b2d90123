"""Tests for masked language model scoring on held-out text."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.pseudo_likelihood import MaskedModel
from tallyhouse.llm.window_network import log_probabilities
from tallyhouse.llm.words import WITH_PUNCTUATION, Words
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, sort_rows, edge_case_rows


def random_word_pairs(seed: int, n_pairs: int) -> str:
    """Generate random pairs of words that determine each other, so predicting the first requires right context."""
    return " ".join(
        f"open{pair_id} close{pair_id}"
        for pair_id in Random(seed).choices(range(20), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark) -> MaskedModel:
    rows = [
        (None, None),
        *((doc_id, random_word_pairs(doc_id, 400)) for doc_id in range(900)),
    ]
    return MaskedModel.fit(documents(spark, rows), branches=4)


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    text = random_word_pairs(-1, 200)
    shuffled = " ".join(Random(1).sample(text.split(), 400))
    rows = sorted_tuples(
        model.score(
            documents(spark, [(1, text), (2, shuffled), (3, "zqxj wvkq " * 200)])
        )
    )
    fluent_perplexity, shuffled_perplexity, gibberish_perplexity = (
        perplexity for *_, perplexity in rows
    )
    # A unidirectional model could not reach a perplexity below sqrt(20).
    assert fluent_perplexity < 1.5 and 40 < shuffled_perplexity < gibberish_perplexity


def test_score_sums_log_probabilities_of_individually_masked_tokens(model):
    texts = pa.array(["open1 close1 open7", "Close7 open2 close2 open2"])
    tokens = model.vocabulary.tokens(Words(texts[1:], WITH_PUNCTUATION))
    padded = np.pad(tokens, 2, constant_values=64)
    expected = sum(
        log_probabilities(
            model.weights, padded[[[n, n + 1, n + 3, n + 4]]], tokens[[n]]
        )[0]
        for n in range(4)
    )
    assert model.sums(texts)[1].as_py() == {
        "n_tokens": 4,
        "pseudo_log_likelihood": pytest.approx(expected, rel=1e-4),
    }


def test_vocabulary_counts_every_token(model):
    assert (
        len(model.vocabulary.words) == 40
        and model.vocabulary.frequencies.sum() == 900 * 800 + 64
    )


def test_out_of_vocabulary_words_are_scored_by_frequency(either_session):
    # Synthetic words with the same letters and suffix, so only their counts distinguish them. The last is unseen.
    counts = {"abcdxy": 40, "badcxy": 4, "cdabxy": 1, "dcbaxy": 0}
    texts = [
        random_word_pairs(0, 2000),
        *(f"{word} " * n for word, n in counts.items()),
    ]
    model = MaskedModel.fit(
        documents(either_session, list(enumerate(texts))), branches=2, averagings=1
    )
    test_rows = [*enumerate(counts), (0, "abcdxy"), (None, "abcdxy")]
    rows = sorted_tuples(model.score(documents(either_session, test_rows)))
    scores = {doc_id: score for doc_id, _, score, _ in rows}
    assert [scores[doc_id] - scores[2] for doc_id in (0, 1)] == pytest.approx(
        [math.log(40), math.log(4)], abs=1e-3
    )
    assert scores[3] < scores[2] - 5
    assert [score for doc_id, _, score, _ in rows if not doc_id] == pytest.approx(
        [scores[0]] * 3
    )
    assert len(model.vocabulary.words) + model.rare_words.count() == 43

    # The single rare-word class has 36 word types, plus one for unseen words.
    class_frequency = 4045 - (model.vocabulary.frequencies[1:] - 1).sum()
    class_log_prob = log_probabilities(
        model.weights, np.full((1, 4), 8), np.array([0])
    )[0]
    assert scores[2] == pytest.approx(
        class_log_prob - math.log(class_frequency + 37), abs=1e-3
    )


def test_edge_case_documents_have_finite_scores(spark):
    docs = documents(spark, edge_case_rows())
    rows = sorted_tuples(MaskedModel.fit(docs, branches=4).score(docs))
    assert [doc_id for doc_id, *_ in rows] == [
        doc_id for doc_id, _ in sort_rows(edge_case_rows())
    ]
    for doc_id, n_tokens, score, perplexity in rows:
        assert (
            (n_tokens, score, perplexity) == (0, 0, None)
            if doc_id in (1, 2, 3)
            else -math.inf < score < 0 < n_tokens
        )


def test_model_trained_on_empty_input_can_score(spark):
    model = MaskedModel.fit(documents(spark, []), branches=3, averagings=1)
    assert sorted_tuples(model.score(documents(spark, []))) == []
    assert (
        -math.inf
        < model.sums(pa.array(["a b"]))[0]["pseudo_log_likelihood"].as_py()
        < 0
    )


def test_model_beats_unigram_baseline_on_held_out_generated_documents(spark, generated):
    docs = queries.table(spark, generated, "documents")
    model = MaskedModel.fit(docs.filter("doc_id % 5 > 0"))
    texts = docs.filter("doc_id % 5 = 0").toArrow()["text"]
    vocabulary = model.vocabulary
    words = Words(texts.combine_chunks(), WITH_PUNCTUATION)
    tokens = vocabulary.tokens(words)
    unigram_scores = np.log(vocabulary.frequencies / vocabulary.frequencies.sum())[
        tokens
    ]
    unigram_scores += vocabulary.spelling_logs(words, tokens)
    model_scores = (
        model.sums(texts.combine_chunks()).field("pseudo_log_likelihood").to_numpy()
    )
    assert model_scores.sum() > unigram_scores.sum() + 0.3 * len(tokens)
