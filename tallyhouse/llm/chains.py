"""Batched inference for linear-chain conditional random fields (CRFs) over variable-length sequences.

``emissions`` has one row of label scores per position, ``offsets`` delimits the sequences, and
``transitions[a, b]`` scores label ``b`` after label ``a``. Each time step is vectorized across all sequences.
"""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior label marginals at each position and the expected transition counts."""
    indices, steps = _step_order(offsets)
    weights = emissions[indices].astype(np.float64)
    weights -= weights.max(axis=1, keepdims=True)
    np.exp(weights, out=weights)
    transition_weights = np.exp(transitions.astype(np.float64) - transitions.max())
    ones = np.ones((len(transition_weights), 1))

    forward, scales = weights.copy(), weights @ ones
    forward /= scales
    for prev, curr in steps:
        alpha = np.dot(forward[prev], transition_weights) * weights[curr]
        scales[curr] = scale = np.dot(alpha, ones)
        forward[curr] = alpha / scale

    # Multiply each backward message into both arrays in place to avoid storing the messages.
    weights /= scales
    pairwise_sums = np.zeros_like(transition_weights)
    for prev, curr in reversed(steps):
        alpha = forward[prev]
        curr_weights = weights[curr]
        prev_weights = weights[prev]
        pairwise_sums += np.dot(alpha.T, curr_weights)
        backward = np.dot(curr_weights, transition_weights.T)
        alpha *= backward
        prev_weights *= backward

    marginals = np.empty_like(emissions)
    marginals[indices] = forward
    return marginals, transition_weights * pairwise_sums


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path. Ties resolve to the lower label."""
    indices, steps = _step_order(offsets)
    scores = emissions[indices]
    for prev, curr in steps:
        scores[curr] += (scores[prev, :, None] + transitions).max(axis=1)
    path = scores.argmax(axis=1)
    for prev, curr in reversed(steps):
        path[prev] = (scores[prev] + transitions.T[path[curr]]).argmax(axis=1)
    labels = np.empty_like(path)
    labels[indices] = path
    return labels


def likelihood_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihood gradients w.r.t. emissions and transitions (expected minus observed counts)."""
    emission_grad, transition_grad = forward_backward(emissions, transitions, offsets)
    emission_grad[np.arange(len(labels)), labels] -= 1
    prev_indices = np.flatnonzero(np.diff(offsets_to_parent_indices(offsets)) == 0)
    np.subtract.at(transition_grad, (labels[prev_indices], labels[prev_indices + 1]), 1)
    return emission_grad, transition_grad


def _step_order(offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return time-major indices, longest sequence first, and (previous, current) slices for steps after the first."""
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    indices = starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + offsets_to_parent_indices(step_offsets)
    slices = [slice(*pair) for pair in pairwise(step_offsets.tolist())]
    return indices, [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(slices)
    ]
