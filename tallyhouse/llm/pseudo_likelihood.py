"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020) using a model trained on the full corpus.

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are summed.
Tokens are lowercased words and single punctuation marks. Frequent words get their own token ids. Rare words are mapped
to suffix classes for both input and prediction, with count-based probabilities within each class. Those counts stay
in a Spark table with one row per rare word, so the vocabulary scales with the corpus. Each class reserves probability
mass for unseen words (Witten and Bell, 1991), which are scored character by character so that gibberish is not
treated as a single high-probability unknown token.

Counting and training both use all documents, without sampling. Each task trains a replica of the network on its own
partition, and Spark periodically averages the replicas' weights.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import list_column, lookup_values, struct_column, sums
from tallyhouse.llm.learning import Adam, Weights
from tallyhouse.llm.tasks import (
    Batches,
    map_batches,
    most_frequent,
    apply_to_texts,
    slice_batches,
    materialize_step,
    sanitize_text,
)
from tallyhouse.llm.window_network import (
    LEVELS,
    gradients,
    initial_weights,
    log_probabilities,
    neighbours,
)
from tallyhouse.llm.words import WITH_PUNCTUATION, Words, code_points

# Characters at or above this code point are counted in a single bucket.
_MAX_CODE_POINT = 0xFFFF
_COUNT_BATCH_BYTES = 7 << 18
_TOKENS_PER_STEP = 2048
_WEIGHTS_PER_ROW = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Token vocabulary: the rare-word ``classes``, followed by the frequent ``words`` in descending frequency."""

    classes: int
    words: np.ndarray
    frequencies: np.ndarray
    character_logs: np.ndarray
    word_end_log: float
    unseen_logs: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, vocab_size: int) -> tuple["Vocabulary", DataFrame]:
        """Count all words and characters, and return a vocabulary of ``vocab_size`` tokens and a rare-word table.

        In a class with ``total`` occurrences of ``types`` distinct words (counting all unseen words as one type), a
        word seen ``n`` times has probability ``(n + types * spelling_prob) / (total + types)``. The table holds each
        rare word's ``key`` and ``gain``, the increase in its log-probability relative to ``n = 0``.
        """
        observed_chars = map_batches(texts, _count_characters, "code bigint, n bigint")
        observed_chars = (
            observed_chars.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
        )
        char_counts = np.full(_MAX_CODE_POINT + 1, 1 / _MAX_CODE_POINT)
        char_counts[observed_chars["code"].to_numpy()] += observed_chars["n"].to_numpy()
        classes = max(vocab_size // 16, 1)
        character_logs = np.log(char_counts / char_counts.sum())

        count_words = partial(
            _count_words, classes=classes, character_logs=character_logs
        )
        word_counts = map_batches(
            texts, count_words, "key bigint, n bigint, token bigint, letters_log double"
        )
        metadata_aggs = (F.max(name).alias(name) for name in ("token", "letters_log"))
        word_counts = materialize_step(
            word_counts.groupBy("key").agg(F.sum("n").alias("n"), *metadata_aggs)
        )
        top_words = most_frequent(word_counts, vocab_size - classes)
        total_words = word_counts.agg(F.sum("n")).first()[0] or 0
        frequencies = np.ones(vocab_size)
        frequencies[classes:][: len(top_words)] += top_words["n"].to_numpy()
        frequencies[:classes] += (
            total_words - top_words["n"].to_numpy().sum()
        ) / classes
        word_end_log = float(np.log((total_words + 1) / (char_counts.sum() + 1)))

        rare_words = word_counts.join(
            broadcast(texts.sparkSession.createDataFrame(top_words.select(["key"]))),
            "key",
            "left_anti",
        )
        type_counts = np.ones(classes)
        class_totals = np.zeros(classes)
        for token, n_distinct, n_occurrences in (
            rare_words.groupBy("token").agg(F.count("n"), F.sum("n")).collect()
        ):
            type_counts[token], class_totals[token] = n_distinct + 1, n_occurrences
        log_odds = (
            log(col("n") / lit(type_counts.tolist())[col("token")])
            - col("letters_log")
            - word_end_log
        )
        # Numerically stable softplus, log(1 + exp(log_odds)), to avoid overflow on long words.
        gain = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
        spelling_params = (
            character_logs,
            word_end_log,
            np.log(type_counts / (class_totals + type_counts)),
        )
        vocabulary = cls(
            classes,
            top_words["key"].to_numpy().view(np.uint64),
            frequencies,
            *spelling_params,
        )
        return vocabulary, materialize_step(
            rare_words.select("key", gain.alias("gain"))
        )

    def tokens(self, words: Words) -> np.ndarray:
        """Return the token id of each word, falling back to the suffix class for rare words."""
        class_ids = _word_classes(words, self.classes)
        return lookup_values(
            self.words,
            self.classes + np.arange(len(self.words)),
            words.hashes,
            class_ids,
        )

    def spelling_logs(self, words: Words, tokens: np.ndarray) -> np.ndarray:
        """Return each rare word's within-class log-probability as if it were unseen, and 0 for frequent words."""
        log_probs = np.zeros(len(tokens))
        rare_indices = np.flatnonzero(tokens < self.classes)
        log_probs[rare_indices] = (
            _letter_log_probs(words, self.character_logs, rare_indices)
            + self.word_end_log
            + self.unseen_logs[tokens[rare_indices]]
        )
        return log_probs


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model: a vocabulary, window network weights and a rare-word table (``None`` on executors)."""

    vocabulary: Vocabulary
    weights: Weights
    rare_words: DataFrame | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        branches: int = 16,
        context_radius: int = 2,
        embedding_dim: int = 12,
        hidden_dim: int = 32,
        averagings: int = 3,
        epochs: int = 1,
    ) -> "MaskedModel":
        """Train on every token of ``docs`` for ``epochs`` epochs, with a vocabulary size of ``branches`` cubed.

        The network takes ``context_radius`` tokens on each side, as embeddings of size ``embedding_dim``. Each epoch
        splits the documents by hash into ``averagings`` shards and averages the tasks' weights after each shard, so
        the weights depend slightly on the partitioning. Null and empty texts do not contribute to training. If the
        corpus has no tokens, the model predicts a uniform distribution.
        """
        texts = docs.select(sanitize_text().alias("text"))
        vocabulary, rare_words = Vocabulary.count(texts, branches**LEVELS)
        model = cls(
            vocabulary,
            initial_weights(
                vocabulary.frequencies, context_radius, embedding_dim, hidden_dim
            ),
            rare_words,
        )
        for round_index in range(epochs * averagings):
            shard = texts.filter(
                pmod(xxhash64("text"), averagings) == round_index % averagings
            )
            model = model._trained_on(
                shard, 0.01 * (1 - round_index / (epochs * averagings))
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each input row.

        Texts that are null or have no tokens get a pseudo-log-likelihood of 0 and a null perplexity.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            replace(self, rare_words=None)
        )
        result_type = "struct<n_tokens: bigint, pseudo_log_likelihood: double, rare_keys: array<bigint>>"
        scores = apply_to_texts(
            lambda texts: broadcast_model.value.sums(texts, with_rare_keys=True),
            result_type,
        )
        base_scores = docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
        # doc_id may be null or duplicated, so add a surrogate key. Materializing keeps it stable across retries.
        base_scores = materialize_step(
            base_scores.withColumn("row", monotonically_increasing_id())
        )

        rare_occurrences = base_scores.select("row", explode("rare_keys").alias("key"))
        gains = (
            rare_occurrences.join(self.rare_words, "key")
            .groupBy("row")
            .agg(F.sum("gain").alias("gain"))
        )
        scored = base_scores.join(gains, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "pseudo_log_likelihood + coalesce(gain, 0) AS pseudo_log_likelihood",
        )
        return scored.withColumn(
            "pseudo_perplexity",
            expr("exp(try_divide(-pseudo_log_likelihood, n_tokens))"),
        )

    def sums(self, texts: pa.Array, *, with_rare_keys: bool = False) -> pa.Array:
        """Return the token count and summed log-probability of each text in a batch.

        This is the executor-side step of ``score``. Rare words are scored as unseen; their gains are joined in by key
        afterwards.
        """
        words = Words(texts, WITH_PUNCTUATION)
        tokens = self.vocabulary.tokens(words)
        log_probs = log_probabilities(
            self.weights, neighbours(tokens, words.offsets, self.weights), tokens
        )
        log_probs += self.vocabulary.spelling_logs(words, tokens)
        fields = {
            "n_tokens": np.diff(words.offsets),
            "pseudo_log_likelihood": sums(log_probs, words.offsets),
        }
        if with_rare_keys:
            rare_indices = np.flatnonzero(tokens < self.vocabulary.classes)
            fields["rare_keys"] = list_column(
                words.hashes[rare_indices].view(np.int64),
                np.searchsorted(rare_indices, words.offsets),
            )
        return struct_column(**fields)

    def _trained_on(self, texts: DataFrame, rate: float) -> "MaskedModel":
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            replace(self, rare_words=None)
        )
        partition_weights = map_batches(
            texts,
            partial(_train_partition, shared=broadcast_model, rate=rate),
            "block bigint, tokens double, values array<float>",
        )
        weighted_mean = vector_to_array(
            Summarizer.mean(array_to_vector(col("values")), col("tokens")), "float32"
        )
        blocks = (
            partition_weights.groupBy("block")
            .agg(weighted_mean.alias("values"))
            .toArrow()
            .sort_by("block")
        )
        broadcast_model.destroy()
        if not len(blocks):
            return self
        averaged_weights = blocks["values"].combine_chunks().flatten().to_numpy()
        return replace(self, weights=_unflatten_weights(self.weights, averaged_weights))


def _unflatten_weights(weights: Weights, flat: np.ndarray) -> Weights:
    """Split a flat array into views with the same names and shapes as ``weights``."""
    parts = np.split(flat, np.cumsum([values.size for values in weights.values()])[:-1])
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts, strict=True)
    }


def _word_classes(
    words: Words, classes: int, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Assign each word at ``indices`` to a class by hashing its last two characters."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    return (words.spans.of(np.maximum(ends - 2, starts), ends) >> np.uint64(32)).view(
        np.int64
    ) * classes >> 32


def _letter_log_probs(
    words: Words, character_logs: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sum the character log-probabilities of each word at ``indices``."""
    prefix_sums = np.zeros(len(words.codes) + 1)
    character_logs.take(words.codes, mode="clip", out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return prefix_sums[words.ends[indices]] - prefix_sums[words.starts[indices]]


def _count_characters(batches: Batches) -> Batches:
    for batch in slice_batches(batches, size=_COUNT_BATCH_BYTES):
        counts = np.bincount(code_points(batch["text"])[0])
        observed_codes = np.flatnonzero(counts)
        lowercase_codes = Words(
            pa.array(["".join(map(chr, observed_codes))]), WITH_PUNCTUATION
        ).codes
        yield pa.record_batch(
            {
                "code": np.minimum(lowercase_codes, _MAX_CODE_POINT).astype(np.int64),
                "n": counts[observed_codes],
            }
        )


def _count_words(batches: Batches, classes: int, character_logs: np.ndarray) -> Batches:
    for batch in slice_batches(batches, size=_COUNT_BATCH_BYTES):
        words = Words(batch["text"], WITH_PUNCTUATION)
        unique_indices, inverse_indices = words.distinct()
        yield pa.record_batch(
            {
                "key": words.hashes[unique_indices].view(np.int64),
                "n": np.bincount(inverse_indices),
                "token": _word_classes(words, classes, unique_indices),
                "letters_log": _letter_log_probs(words, character_logs, unique_indices),
            }
        )


def _train_partition(batches: Batches, shared: Broadcast, rate: float) -> Batches:
    """Train for one pass over a partition and yield the weights in blocks, with the number of tokens processed."""
    model: MaskedModel = shared.value
    flat_weights = np.concatenate([values.ravel() for values in model.weights.values()])
    flat_grads = np.empty_like(flat_weights)
    weights = _unflatten_weights(model.weights, flat_weights)
    grads = _unflatten_weights(model.weights, flat_grads)
    rng = np.random.default_rng(0)
    optimizer = Adam({"all": flat_weights}, damping=0.01)
    n_tokens = 0
    for batch in slice_batches(batches):
        words = Words(batch["text"], WITH_PUNCTUATION)
        tokens = model.vocabulary.tokens(words)
        contexts = neighbours(tokens, words.offsets, weights)
        order = rng.permutation(len(tokens))
        for start in range(0, len(tokens), _TOKENS_PER_STEP):
            minibatch_indices = order[start : start + _TOKENS_PER_STEP]
            flat_grads.fill(0)
            gradients(
                weights,
                contexts.take(minibatch_indices, axis=0),
                tokens[minibatch_indices],
                grads,
            )
            optimizer.step({"all": flat_grads}, rate)
        n_tokens += len(tokens)
    if n_tokens:
        blocks = list_column(
            flat_weights,
            np.append(
                np.arange(0, len(flat_weights), _WEIGHTS_PER_ROW), len(flat_weights)
            ),
        )
        token_counts = np.full(len(blocks), float(n_tokens))
        yield pa.record_batch(
            {"block": np.arange(len(blocks)), "tokens": token_counts, "values": blocks}
        )
