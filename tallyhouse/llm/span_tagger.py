"""Character-level span tagging with a bidirectional LSTM-CRF (Huang, Xu and Yu, 2015).

Labels use BIO encoding: 0 is outside any span, and kind ``k`` uses ``2k + 1`` for a span's first character and
``2k + 2`` for the rest. Texts are scored in overlapping windows, with each character scored by the window whose core
contains it. Viterbi decoding then covers the whole text, so no span is split or duplicated at a window boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm import lstm
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from tallyhouse.llm.chains import likelihood_gradients, viterbi
from tallyhouse.llm.learning import Adam, Weights
from tallyhouse.llm.words import code_points, character_class_mask

TRAINING_CHARS = 80

# Non-ASCII characters map to the first matching class.
_CLASSES = (r"\p{Lu}", r"[\p{L}\p{M}]", r"\p{N}", r"\s", r"[\s\S]")
# Pads windows that extend past either end of a text.
_PADDING = "\n"
_CORE, _MARGIN = 320, 32
_WINDOWS_PER_BATCH = 768
_WINDOWS_PER_STEP = 48
_TRANSITION_LIMIT = 1.0


class Span(NamedTuple):
    """A labeled range of code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanTagger:
    """A fitted span tagger. Predicts no spans if ``kinds`` is empty."""

    kinds: list[str]
    weights: Weights
    shortest: tuple[tuple[str, int], ...] = ()

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        *,
        hidden: int = 12,
        steps: int = 400
    ) -> "SpanTagger":
        """Fit by maximum likelihood on labeled texts of at most ``TRAINING_CHARS`` code points."""
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        if not kinds:
            return cls([], {})
        padded = pa.array(
            [text.ljust(TRAINING_CHARS, _PADDING) for text, _ in examples]
        )
        char_ids = _alphabet()[code_points(padded)[0]].reshape(
            len(examples), TRAINING_CHARS
        )
        labels = np.zeros(char_ids.shape, np.int64)
        for example_labels, (_, spans) in zip(labels, examples, strict=True):
            for kind, start, end in spans:
                example_labels[start:end] = 2 * kinds.index(kind) + 2
                example_labels[start] -= 1

        num_labels = 2 * len(kinds) + 1
        weights = lstm.initial_weights(128 + len(_CLASSES), num_labels, 8, hidden)
        weights["output_bias"][0] = 3
        weights["transitions"] = transitions = np.zeros(
            (num_labels, num_labels), np.float32
        )
        rng = np.random.default_rng(0)
        optimizer = Adam(weights)
        offsets = np.arange(_WINDOWS_PER_STEP + 1) * TRAINING_CHARS
        for step in range(steps):
            batch_idx = rng.integers(len(examples), size=_WINDOWS_PER_STEP)
            forward = lstm.ForwardPass(weights, char_ids[batch_idx].T, training=True)
            emissions = forward.scores.transpose(2, 0, 1).reshape(-1, num_labels)
            emission_grad, transition_grad = likelihood_gradients(
                emissions, transitions, offsets, labels[batch_idx].ravel()
            )
            gradients = forward.gradients(
                emission_grad.reshape(len(batch_idx), -1, num_labels).transpose(1, 2, 0)
            )
            optimizer.step(
                _normalize_gradients({**gradients, "transitions": transition_grad}),
                0.04 * (1 - step / steps),
            )
            np.clip(transitions, -_TRANSITION_LIMIT, _TRANSITION_LIMIT, out=transitions)
        return cls(kinds, weights)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by position."""
        spans = [[] for _ in range(len(texts))]
        if not self.kinds:
            return spans
        text_idx, positions, emissions = self._open_characters(texts)
        transitions = self.weights["transitions"]
        segment_offsets = run_offsets(text_idx, positions - np.arange(len(positions)))
        emissions[segment_offsets[:-1]] += transitions[0]
        emissions[segment_offsets[1:] - 1] += transitions[:, 0]
        labels = viterbi(emissions, transitions, segment_offsets)

        kind_idx = (labels - 1) // 2
        runs = run_offsets(
            offsets_to_parent_indices(segment_offsets), kind_idx, np.cumsum(labels % 2)
        )
        is_span = kind_idx[runs[:-1]] >= 0
        for start, stop in zip(runs[:-1][is_span], runs[1:][is_span], strict=True):
            spans[text_idx[start]].append(
                Span(
                    self.kinds[kind_idx[start]],
                    int(positions[start]),
                    int(positions[stop - 1]) + 1,
                )
            )
        return spans

    def _open_characters(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and emission scores of each character that needs Viterbi decoding.

        If label 0 leads by more than any other label could gain from its two transitions, every optimal path uses
        label 0 there. This prunes nearly all characters and leaves only short segments to decode.
        """
        transitions = self.weights["transitions"]
        max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        codes, offsets = code_points(texts)
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // _CORE))
        window_to_text = offsets_to_parent_indices(window_offsets)
        core_starts = (
            np.arange(len(window_to_text)) - window_offsets[window_to_text]
        ) * _CORE

        # Insert a full window of padding between texts so that no window spans two of them.
        window_size = _CORE + 2 * _MARGIN
        char_ids = np.insert(
            _alphabet().take(codes), offsets.repeat(window_size), ord(_PADDING)
        )
        windows = np.lib.stride_tricks.sliding_window_view(char_ids, window_size)
        starts = (
            offsets[window_to_text]
            + (window_to_text + 1) * window_size
            + core_starts
            - _MARGIN
        )

        parts = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty((0, len(max_gains)), np.float32),
            )
        ]
        for batch_idx in np.array_split(
            np.arange(len(window_to_text)),
            len(window_to_text) // _WINDOWS_PER_BATCH + 1,
        ):
            scores = lstm.ForwardPass(
                self.weights, np.ascontiguousarray(windows[starts[batch_idx]].T)
            ).scores[_MARGIN:-_MARGIN]
            is_candidate = np.stack(
                [
                    (step[1:] + max_gains[1:, None]).max(axis=0) >= step[0]
                    for step in scores
                ]
            )
            window_idx, timesteps = np.nonzero(is_candidate.T)
            text_idx = window_to_text[batch_idx[window_idx]]
            positions = core_starts[batch_idx[window_idx]] + timesteps
            in_bounds = positions < np.diff(offsets)[text_idx]
            parts.append(
                (
                    text_idx[in_bounds],
                    positions[in_bounds],
                    scores[timesteps[in_bounds], :, window_idx[in_bounds]],
                )
            )
        return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _normalize_gradients(gradients: Weights) -> Weights:
    """Scale gradients to unit global norm so that exploding gradients do not destabilize LSTM training."""
    norm = sum(float(np.square(grad).sum()) for grad in gradients.values()) ** 0.5
    return {name: grad / (norm + 1e-6) for name, grad in gradients.items()}


@cache
def _alphabet() -> np.ndarray:
    """Map each code point to an input symbol. ASCII digits share one symbol to avoid memorizing specific numbers."""
    symbols = np.select(
        [character_class_mask(pattern) for pattern in _CLASSES],
        128 + np.arange(len(_CLASSES)),
    ).astype(np.uint8)
    symbols[:128] = np.arange(128)
    symbols[ord("0") : ord("9") + 1] = ord("0")
    return symbols
