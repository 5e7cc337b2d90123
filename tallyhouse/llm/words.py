"""Vectorized code point decoding and word segmentation for batches of text."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyhouse.llm.arrays import SpanHashes, flatten_bytes, lengths_to_offsets

# Letters from scripts written without spaces. Each is treated as a separate word.
_UNSPACED_SCRIPTS = (
    r"[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]"
)
_SKIPPED, _JOINING, _ALONE = range(3)


@dataclass(frozen=True)
class WordRule:
    """Character classes for segmentation: runs of ``joining`` form words, and each ``alone`` character is one word."""

    joining: str
    alone: str = _UNSPACED_SCRIPTS


LETTERS = WordRule(r"\p{L}")
LETTERS_AND_DIGITS = WordRule(r"[\p{L}\p{M}\p{N}]")
WITH_PUNCTUATION = WordRule(
    LETTERS_AND_DIGITS.joining, rf"[{_UNSPACED_SCRIPTS}[^\s\p{{L}}\p{{M}}\p{{N}}]]"
)


class Words:
    """The lowercased words in a batch of texts.

    Word ``w`` is ``codes[starts[w]:ends[w]]`` and has the hash ``hashes[w]``. Text ``t`` starts at the code point
    ``text_offsets[t]`` and contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        codes, self.text_offsets = code_points(texts)
        packed = _build_code_point_table(rule).take(codes)
        self.codes = packed >> 2
        roles = packed.astype(np.uint8) & 3
        continues_word = np.zeros(len(codes) + 1, bool)
        continues_word[1:-1] = (roles[1:] & roles[:-1]) == _JOINING
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero((roles != _SKIPPED) & ~continues_word[:-1])
        self.ends = np.flatnonzero((roles != _SKIPPED) & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.spans = SpanHashes(self.codes)
        self.hashes = self.spans.of(self.starts, self.ends)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse indices for all words."""
        encoded = pa.array(self.hashes).dictionary_encode()
        inverse_idx = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[inverse_idx] = np.arange(len(inverse_idx))
        return unique_idx, inverse_idx


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. ``texts`` must not contain nulls."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def character_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask over all code points, marking those that match a regex character class."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"(?V1){character_class}+", _all_characters()):
        mask[match.start() : match.end()] = True
    return mask


def _all_characters() -> str:
    """Return a string of all code points in order. Surrogates never occur in valid text and are replaced by spaces."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes[0xD800:0xE000] = ord(" ")
    return str(codes, "utf-32-le")


@cache
def _build_code_point_table(rule: WordRule) -> np.ndarray:
    """Build a lookup table of each code point's lowercase form, packed with its segmentation role in the low two bits."""
    lower, _ = code_points(pc.utf8_lower(pa.array([_all_characters()])))
    roles = np.select(
        [character_class_mask(rule.alone), character_class_mask(rule.joining)],
        [_ALONE, _JOINING],
        _SKIPPED,
    )
    return lower << 2 | roles.astype(np.uint32)
