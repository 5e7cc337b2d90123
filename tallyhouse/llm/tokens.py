"""Tokenization with a ``tokenizers`` file, encoding each distinct word in a batch only once."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    SpanHashes,
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from tallyhouse.llm.workers import stage_cache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The dtype of token ids in binary columns. Decode with ``numpy.frombuffer(value, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

# Maximum bytes of words cached per worker. Once the cache is full, new words are encoded once per batch.
_REMEMBERED_BYTES = 24 << 20
_SLOT_BITS = 23
_WORDS_PER_CALL = 32


class Encoder:
    """A broadcast tokenizer for Spark tasks. Its file, in ``$TOKENIZER_DIR`` by default, is only needed on the driver."""

    def __init__(self, spark: SparkSession, path: str | None, end_id: int):
        tokenizer_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        self._definition = spark.sparkContext.broadcast(
            tokenizer_file.read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return untruncated token ids and per-text offsets. The only special token added to each text is ``end_id``."""
        ids, offsets = _loaded(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))


class _TextEncoder:
    """Fallback encoder that supports any tokenizer by encoding one full text at a time."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = pa.array(encoded, pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class _ChunkedBinaryStore:
    """Append-only store of binary values, preallocated to avoid copying as it grows. Index 0 holds the empty value."""

    def __init__(self, size: int):
        self._content = np.empty(size, np.uint8)
        self._offsets = np.zeros(2 + (1 << _SLOT_BITS), np.int32)
        self._count = 1

    @property
    def room(self) -> int:
        return len(self._content) - int(self._offsets[self._count])

    def add(self, values: pa.Array) -> np.ndarray:
        (content, offsets), start_idx, used_bytes = (
            flatten_bytes(values),
            self._count,
            self._offsets[self._count],
        )
        self._count += len(values)
        self._content[used_bytes : used_bytes + len(content)] = content
        self._offsets[start_idx : self._count + 1] = used_bytes + offsets
        return np.arange(start_idx, self._count)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)


class _CachedWordEncoder:
    """Byte-level BPE encoder that caches token ids per word and only tokenizes cache misses.

    The pre-tokenizer always splits before the last character of a whitespace run, and merges never cross a split.
    A text's ids are therefore the concatenated ids of its words, each including its leading space or newline.
    Added tokens are extracted before pre-tokenization, so the whitespace before one must not be split.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added_starts = {
            ord(token.content[0])
            for token in tokenizer.get_added_tokens_decoder().values()
        }
        # Hash table without chaining: on a collision, the new word is not cached.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = _ChunkedBinaryStore(_REMEMBERED_BYTES)
        self._ids = _ChunkedBinaryStore(_REMEMBERED_BYTES * ID_TYPE.itemsize)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = flatten_bytes(texts)
        is_boundary = _word_boundary_mask(content, self._added_starts)
        # Ignore boundaries at a text's last byte, where the lookahead reads into the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(content, boundaries).dictionary_encode()
        ids, offsets = flatten_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        content, offsets = flatten_bytes(words)
        slots = (
            SpanHashes(content).of(offsets[:-1], offsets[1:])
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots)
        is_miss = pc.not_equal(self._words.take(entries), words)
        miss_idx = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_ids = self._encoded(words.take(miss_idx))

        cacheable_idx = np.flatnonzero(entries[miss_idx] == 0)
        free_slots, first_idx = np.unique(
            slots[miss_idx[cacheable_idx]], return_index=True
        )
        if (
            words_to_cache := words.take(miss_idx[cacheable_idx[first_idx]])
        ).nbytes <= self._words.room:
            self._words.add(words_to_cache)
            self._slots[free_slots] = self._ids.add(
                new_ids.take(cacheable_idx[first_idx])
            )
        return pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those the tokenizer will re-split and recovering boundaries from token lengths."""
        content, offsets = flatten_bytes(words)
        # A lone space or newline is a false boundary, caused by looking ahead into the next word.
        is_boundary = _word_boundary_mask(content, self._added_starts)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        batch_offsets = run_offsets(
            np.arange(len(words)) // _WORDS_PER_CALL, np.cumsum(~is_boundary)
        )
        ids = []
        for start, end in pairwise(offsets[batch_offsets].tolist()):
            joined = str(content[start:end], "utf-8")
            ids += self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, ID_TYPE)
        return binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _word_boundary_mask(content: np.ndarray, added_starts: set[int]) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces and newlines followed by non-whitespace.

    No boundary is marked before a byte in ``added_starts``, the first bytes of the added tokens.
    """
    current_byte = content[:-1]
    next_byte = content[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    next_starts_word = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    for start_byte in added_starts:
        next_starts_word &= next_byte != start_byte
    is_boundary[:-2] = (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    ) & next_starts_word
    return is_boundary


@stage_cache
def _loaded(definition: str) -> _TextEncoder | _CachedWordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordEncoder(tokenizer)
        if _is_plain_byte_level_bpe(json.loads(definition))
        else _TextEncoder(tokenizer)
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with no step that crosses a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
