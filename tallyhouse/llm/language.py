"""Word-level language identification with a linear-chain CRF (Lafferty, McCallum and Pereira, 2001).

Each word's features are its affixes, its character n-grams, and its entry in a lexicon built from the labelled
corpus. Labels are per document, so training concatenates excerpts from different documents into code-switched
sequences, from which the transition weights learn how rarely the language changes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    list_column,
    lookup_values,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    struct_column,
    sums,
)
from tallyhouse.llm.chains import forward_backward, likelihood_gradients
from tallyhouse.llm.learning import Adam, Weights, scatter_add_rows
from tallyhouse.llm.tasks import (
    Batches,
    bounded_sample,
    map_batches,
    most_frequent,
    apply_to_texts,
    slice_batches,
    materialize_step,
    sanitize_text,
)
from tallyhouse.llm.words import LETTERS, Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SEGMENTS_TYPE = "array<struct<lang: string, start: bigint, end: bigint>>"
_PREDICTION_TYPE = (
    f"struct<lang_pred: string, score: double, segments: {_SEGMENTS_TYPE}>"
)
_FEATURE_BITS = 16
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEXICON_LEVELS = 8
_EXCERPTS_PER_STEP = 96
_EXCERPTS_PER_CHAIN = 2
_SLICE_BYTES = 7 << 17
# Each word has dozens of features, so extract them in batches to limit memory use.
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. The lexicon maps each word hash to its most likely language and a confidence level."""

    languages: list[str]
    lexicon_words: np.ndarray
    lexicon_entries: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        sample_docs: int = 8000,
        excerpt_chars: int = 500,
        lexicon_size: int = 100_000,
        steps: int = 120,
    ) -> "LanguageModel":
        """Train on rows with non-null ``text`` and ``lang``; no other column is read.

        The lexicon holds the ``lexicon_size`` most frequent words across those rows. The weights are trained on the
        driver, on one excerpt of up to ``excerpt_chars`` characters from each of at most ``sample_docs`` rows, sampled
        by hash and balanced by language. With no labelled rows, the model always predicts ``und``.
        """
        labelled_df = labelled_df.dropna(subset=["text", "lang"]).select(
            sanitize_text().alias("text"), "lang"
        )
        doc_counts = dict(
            labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
        label_index = (
            array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
        )
        labelled_df = labelled_df.select("text", label_index.cast("int").alias("label"))

        shapes = {
            "features": (1 << _FEATURE_BITS, len(doc_counts)),
            "transitions": (len(doc_counts), len(doc_counts)),
        }
        weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
        if not doc_counts:
            return cls([], np.empty(0, np.uint64), np.empty(0, np.int64), weights)
        model = cls(
            list(doc_counts), *_build_lexicon(labelled_df, lexicon_size), weights
        )
        model._train(
            _sample_excerpts(
                labelled_df, list(doc_counts.values()), sample_docs, excerpt_chars
            ),
            steps,
        )
        return model

    def prediction(self) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and single-language ``segments`` for ``text``.

        ``lang_pred`` is the language with the highest mean word probability, and ``score`` is that mean. Ties are
        broken alphabetically. Segments are code point ranges. Null or letterless text gets ``und`` with score 0.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_to_texts(
            lambda texts: broadcast_model.value.predict(texts),
            _PREDICTION_TYPE,
            _SLICE_BYTES,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict languages for one batch of texts. See ``prediction`` for the output fields."""
        words = Words(texts if self.languages else pa.repeat("", len(texts)), LETTERS)
        marginals = np.empty((0, 1))
        if len(words.hashes):
            unique_indices, inverse = words.distinct()
            chunks = np.array_split(
                unique_indices, -(-len(unique_indices) // _WORDS_PER_BATCH)
            )
            emissions = np.concatenate(
                [self._emissions(*self._features(words, chunk)) for chunk in chunks]
            )
            marginals, _ = forward_backward(
                emissions[inverse], self.weights["transitions"], words.offsets
            )

        names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(words.offsets)
        mean_probs = (
            sums(marginals, words.offsets) / np.maximum(word_counts, 1)[:, None]
        )
        labels = marginals.argmax(axis=1)
        text_indices = offsets_to_parent_indices(words.offsets)
        runs = run_offsets(text_indices, labels)
        run_starts = runs[:-1]
        text_starts = words.text_offsets[text_indices[runs[:-1]]]
        segments = struct_column(
            lang=names.take(labels[run_starts]),
            start=words.starts[run_starts] - text_starts,
            end=words.ends[runs[1:] - 1] - text_starts,
        )
        return struct_column(
            lang_pred=names.take(
                np.where(
                    word_counts > 0, mean_probs.argmax(axis=1), len(self.languages)
                )
            ),
            score=np.minimum(mean_probs.max(axis=1), 1),
            segments=list_column(segments, np.searchsorted(run_starts, words.offsets)),
        )

    def _features(
        self, words: Words, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' hashed feature indices into the weight table, and per-word offsets into them."""
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        entries = lookup_values(
            self.lexicon_words, self.lexicon_entries, words.hashes[word_indices], -1
        )
        templates = [(entries.astype(np.uint64), 1)]
        for size in _AFFIX_SIZES:
            templates.append(
                (words.spans.of(starts, np.minimum(starts + size, ends)), 1)
            )
            templates.append((words.spans.of(np.maximum(ends - size, starts), ends), 1))
        for size in _NGRAM_SIZES:
            counts = np.maximum(ends - starts - size + 1, 0)
            ngram_starts = concat_ranges(starts, counts)
            templates.append(
                (words.spans.of(ngram_starts, ngram_starts + size), counts)
            )

        offsets = lengths_to_offsets(sum(counts for _, counts in templates))
        features = np.empty(offsets[-1], np.uint64)
        cursors = offsets[:-1].copy()
        for template_id, (hashes, counts) in enumerate(templates):
            features[
                cursors if np.isscalar(counts) else concat_ranges(cursors, counts)
            ] = hashes + np.uint64(template_id << 32)
            cursors += counts
        return (mix64(features) >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        ), offsets

    def _emissions(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.weights["features"].take(features, axis=0), offsets[:-1]
        )

    def _train(self, excerpts: pa.Table, steps: int) -> None:
        rng = np.random.default_rng(0)
        optimizer = Adam(self.weights, damping=0.1)
        for step in range(steps if len(excerpts) else 0):
            batch = excerpts.take(rng.integers(len(excerpts), size=_EXCERPTS_PER_STEP))
            words = Words(batch["text"].combine_chunks(), LETTERS)
            if not len(words.hashes):
                continue
            unique_indices, inverse = words.distinct()
            features, offsets = self._features(words, unique_indices)
            grad_emissions, grad_transitions = likelihood_gradients(
                self._emissions(features, offsets)[inverse],
                self.weights["transitions"],
                words.offsets[::_EXCERPTS_PER_CHAIN],
                np.repeat(batch["label"].to_numpy(), np.diff(words.offsets)),
            )
            grad_features = scatter_add_rows(
                inverse, grad_emissions, len(unique_indices)
            )[offsets_to_parent_indices(offsets)]
            gradients = {
                "features": scatter_add_rows(
                    features, grad_features, 1 << _FEATURE_BITS
                ),
                "transitions": grad_transitions,
            }
            optimizer.step(gradients, 0.06 * (1 - step / steps))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.prediction`` fields for each row of ``docs``."""
    return docs.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    Null texts and texts without letters are dropped. If the model has no languages, all rows are dropped.
    """
    scored_df = docs.select(struct("*").alias("row"), model.prediction().alias("found"))
    is_known_language = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored_df.filter(is_known_language).select("row.*")


def _build_lexicon(labelled_df: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon's word hashes and entries. Words seen only once are excluded to avoid label leakage."""

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            words = Words(batch["text"], LETTERS)
            unique_indices, word_ids = words.distinct()
            labels = np.repeat(batch["label"].to_numpy(), np.diff(words.offsets))
            pairs, counts = np.unique(
                word_ids * np.int64(MAX_LANGUAGES) + labels, return_counts=True
            )
            word_ids, labels = np.divmod(pairs, MAX_LANGUAGES)
            yield pa.record_batch(
                {
                    "word": words.hashes[unique_indices[word_ids]].view(np.int64),
                    "label": labels,
                    "n": counts,
                }
            )

    counts = map_batches(
        labelled_df, count_words, "word bigint, label bigint, n bigint"
    )
    counts = materialize_step(
        counts.groupBy("word", "label").agg(F.sum("n").alias("n"))
    )
    # Small enough to broadcast: one row per language.
    totals = broadcast(counts.groupBy("label").agg(F.sum("n").alias("total")))
    entry_sql = f"""
        max_by(label, struct(n / total, label)) * {_LEXICON_LEVELS}
        + floor(max(n / total) / sum(n / total) * {_LEXICON_LEVELS - 1})
    """
    entries = (
        counts.join(totals, "label")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), expr(entry_sql).alias("entry"))
    )
    lexicon = most_frequent(materialize_step(entries.filter("n > 1")), size)
    return lexicon["word"].to_numpy().view(np.uint64), lexicon["entry"].to_numpy()


def _sample_excerpts(
    labelled_df: DataFrame, doc_counts: list[int], limit: int, max_chars: int
) -> pa.Table:
    """Sample excerpts stratified by language, with hash-based start positions and lengths up to ``max_chars``."""
    quota = max(limit // len(doc_counts), 1)
    fraction = lit([quota / doc_count for doc_count in doc_counts])[col("label")]
    sampled_df = labelled_df.filter(
        pmod(xxhash64("text", lit("drawn")), 1 << 53) < fraction * (1 << 53)
    )
    length = max_chars - pmod(
        F.hash("text", lit("length")), max_chars - max_chars // 25
    )
    start = 1 + pmod(
        F.hash("text", lit("start")), greatest(F.length("text") - length + 1, lit(1))
    )
    excerpts = sampled_df.select(
        substring("text", start, length).alias("text"), "label"
    ).distinct()
    return bounded_sample(excerpts, limit, xxhash64("text"), limit)
