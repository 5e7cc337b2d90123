"""Quality filtering with interpretable rules: two fixed rules and a decision list learned from labelled documents."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from tallyhouse.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    sort_with_indices,
    struct_column,
    sums,
)
from tallyhouse.llm.decision_list import DecisionList
from tallyhouse.llm.suffixes import prefix_ranks
from tallyhouse.llm.tasks import bounded_sample, apply_to_texts, materialize_step

BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Features available to learned rules, as (numerator, denominator) count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}

_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_COUNT_COLUMNS = [
    *(
        "n_words",
        "word_chars",
        "n_short_words",
        "n_distinct_words",
        "n_echoes",
        "n_repeat_words",
    ),
    *("n_lines", "n_dup_lines", *_CHARACTERS),
]
_WINDOW_WORDS = 8
_SHORT_WORD_BYTES = 3


def classify_quality(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 50_000
) -> DataFrame:
    """Learn rules from ``labels`` and apply them to ``docs``; see ``learn_rules`` and ``apply_rules``."""
    statistics = materialize_step(text_statistics(docs))
    return apply_rules(
        statistics, learn_rules(statistics, labels, sample_rows=sample_rows)
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the count columns, the ``RATIOS`` features and ``base_failed`` for each input row.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than
    once in the text, and ``n_echoes`` counts words equal to the previous word. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier line. Null and empty texts get 0 for every statistic and
    fail the base rules.
    """
    counts = apply_to_texts(
        _text_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>",
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    counts_df = docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return counts_df.withColumns({**ratios, "base_failed": expr(BASE_FAILED)})


def learn_rules(
    statistics: DataFrame, labels: DataFrame, *, sample_rows: int = 50_000
) -> DecisionList:
    """Learn rules that classify documents passing the base rules as good (``quality`` 1) or bad (0).

    Collects a hash-based sample of at most ``sample_rows`` labelled documents. Null labels and null ids are ignored,
    and a document with several labels uses the lowest. Without labels, the learned rules keep every document.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    examples = materialize_step(
        statistics.filter("NOT base_failed")
        .select("doc_id", *RATIOS)
        .join(doc_labels, "doc_id")
    )
    sample = bounded_sample(examples, sample_rows, xxhash64("doc_id"), examples.count())
    is_good = sample["good"].to_numpy().astype(bool)
    return DecisionList.learn(
        {name: sample[name].to_numpy() for name in RATIOS}, is_good
    )


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``kept`` (passes both the base rules and the decision list) and ``rule`` (the matching learned rule)."""
    return statistics.withColumns(
        {"kept": ~col("base_failed") & rules.decision(), "rule": rules.reason()}
    )


def _text_counts(texts: pa.Array) -> pa.Array:
    content, offsets = flatten_bytes(texts)
    counts = (
        _character_counts(content, offsets)
        | _word_counts(content, offsets)
        | _line_counts(texts)
    )
    return struct_column(**{name: counts[name] for name in _COUNT_COLUMNS})


def _character_counts(
    content: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    histograms = np.bincount(
        offsets_to_parent_indices(offsets) << 8 | content,
        minlength=(len(offsets) - 1) << 8,
    ).reshape(-1, 256)
    byte_groups = {
        name: list(characters.encode()) for name, characters in _CHARACTERS.items()
    }
    # Exclude UTF-8 continuation bytes (0x80 to 0xBF) so each code point is counted once.
    byte_groups["word_chars"] = sorted(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    )
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in byte_groups.items()
    }


def _word_counts(
    content: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_ids = (
        binary_column(content[in_word], lengths_to_offsets(lengths))
        .dictionary_encode()
        .indices.to_numpy()
    )
    offsets = np.searchsorted(starts, text_offsets)
    text_indices = offsets_to_parent_indices(offsets)
    n_texts = len(offsets) - 1

    # Reassign word ids so that no id is shared between texts.
    keys, order = sort_with_indices(text_indices * len(word_ids) + word_ids)
    key_offsets = run_offsets(keys)
    word_ids = np.empty_like(order)
    word_ids[order] = offsets_to_parent_indices(key_offsets)

    ngram_ranks = prefix_ranks(word_ids, _WINDOW_WORDS)[-1][:-1]
    repeat_coverage = np.cumsum(np.bincount(ngram_ranks)[ngram_ranks] > 1)
    repeat_coverage[_WINDOW_WORDS:] -= repeat_coverage[:-_WINDOW_WORDS].copy()
    return {
        "n_words": np.diff(offsets),
        "n_short_words": sums(lengths <= _SHORT_WORD_BYTES, offsets),
        "n_distinct_words": np.bincount(
            text_indices[key_offsets[:-1]], minlength=n_texts
        ),
        "n_echoes": np.bincount(
            text_indices[1:][word_ids[1:] == word_ids[:-1]], minlength=n_texts
        ),
        "n_repeat_words": sums(repeat_coverage > 0, offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    counts = np.array([len(lines) for lines in lines_per_text])
    return {
        "n_lines": counts,
        "n_dup_lines": counts - [len(set(lines)) for lines in lines_per_text],
    }
