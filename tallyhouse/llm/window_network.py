"""A feed-forward network that predicts a masked token from its surrounding context window.

The context embeddings pass through one ReLU hidden layer and a hierarchical softmax (Morin and Bengio, 2005). Tokens
are the leaves of a tree, and each branch on the path from the root is predicted using its parent node's gates and
biases. This yields a normalized distribution over the vocabulary at the cost of a few small softmaxes.
"""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, run_offsets, sort_with_indices
from tallyhouse.llm.learning import Weights, random_weights

# Depth of the softmax tree, which has ``branches ** LEVELS`` leaves.
LEVELS = 3

# Tokens per forward pass, sized so that intermediate arrays fit in the CPU cache.
_TOKENS_PER_BATCH = 1030


def initial_weights(
    frequencies: np.ndarray, radius: int, embedding_dim: int, hidden_dim: int
) -> Weights:
    """Initialize weights to approximate the token ``frequencies``, which must have one entry per leaf of a full tree."""
    rng = np.random.default_rng(0)
    branches = round(len(frequencies) ** (1 / LEVELS))
    input_dim = 2 * radius * embedding_dim
    weights = {
        # The last embedding is the padding token, used past either end of a text.
        "embeddings": random_weights(rng, 0.1, len(frequencies) + 1, embedding_dim),
        "hidden": random_weights(rng, input_dim**-0.5, hidden_dim, input_dim),
        "hidden_bias": np.zeros((hidden_dim, 1), np.float32),
    }
    for level in range(LEVELS):
        subtree_freqs = frequencies.reshape(branches**level, branches, -1).sum(axis=2).T
        weights[f"output{level}"] = random_weights(rng, 0.1, branches, hidden_dim)
        # Each column holds one node's branch biases followed by its gates. The root has no gates.
        gates = 1 + random_weights(
            rng, 0.5, hidden_dim if level else 0, branches**level
        )
        weights[f"nodes{level}"] = np.vstack(
            [np.log(subtree_freqs / subtree_freqs.sum(axis=0)), gates]
        ).astype(np.float32, "C")
    return weights


def neighbours(tokens: np.ndarray, offsets: np.ndarray, weights: Weights) -> np.ndarray:
    """Return one context window per token, excluding the token itself and padded at text boundaries."""
    pad_id = len(weights["embeddings"]) - 1
    embedding_dim = weights["embeddings"].shape[1]
    radius = weights["hidden"].shape[1] // embedding_dim // 2
    context = np.empty((len(tokens), 2 * radius), np.min_scalar_type(pad_id))
    for distance in range(1, radius + 1):
        left = context[:, radius - distance]
        right = context[:, radius + distance - 1]
        left[distance:], right[:-distance] = tokens[:-distance], tokens[distance:]
        pad_lengths = np.minimum(np.diff(offsets), distance)
        left[concat_ranges(offsets[:-1], pad_lengths)] = right[
            concat_ranges(offsets[1:] - pad_lengths, pad_lengths)
        ] = pad_id
    return context


def log_probabilities(
    weights: Weights, context: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each token given its context.

    Tokens with the same parent share a path from the root, so one matrix product computes their logits at all levels.
    """
    branches, hidden_dim = weights["output0"].shape
    tokens, order = sort_with_indices(tokens)
    context = context.take(order, axis=0)
    path_weights = _path_weights(weights)
    log_probs = np.empty(len(tokens))
    branch_idx = _branch_indices(np.arange(branches**LEVELS), branches)
    for group_start, group_stop in pairwise(run_offsets(tokens // branches).tolist()):
        for start in range(group_start, group_stop, _TOKENS_PER_BATCH):
            batch_size = min(_TOKENS_PER_BATCH, group_stop - start)
            batch = slice(start, start + batch_size)
            state = np.empty((hidden_dim + 1, batch_size), path_weights.dtype)
            _hidden_state(
                weights, _embed_context(weights, context[batch]), out=state[:-1]
            )
            state[-1] = 1
            exp_logits = _relative_probabilities(
                (path_weights[tokens[group_start] // branches] @ state).reshape(
                    LEVELS, branches, batch_size
                )
            )
            probs = exp_logits.take(
                branch_idx.take(tokens[batch], axis=1) * batch_size
                + np.arange(batch_size)
            ) / exp_logits.sum(axis=1)
            log_probs[order[batch]] = np.log(
                np.maximum(probs.prod(axis=0, dtype=float), 1e-60)
            )
    return log_probs


def gradients(
    weights: Weights,
    context: np.ndarray,
    tokens: np.ndarray,
    grads: Weights | None = None,
) -> Weights:
    """Compute the gradients of the summed negative log-likelihood, accumulating into ``grads`` if provided."""
    grads = grads or {name: np.zeros_like(values) for name, values in weights.items()}
    tokens, order = sort_with_indices(tokens)
    context = context.take(order, axis=0).astype(np.intp)
    for start in range(0, len(tokens), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        inputs = _embed_context(weights, context[batch])
        state = _hidden_state(weights, inputs)
        state_grad = _backprop_level(0, weights, grads, state, tokens[batch])
        for level in range(1, LEVELS):
            state_grad += _backprop_level(level, weights, grads, state, tokens[batch])
        state_grad *= state > 0
        grads["hidden"] += state_grad @ inputs
        grads["hidden_bias"] += _row_sums(state_grad)
        _scatter_add(
            grads["embeddings"],
            context[batch].ravel(),
            state_grad.T @ weights["hidden"],
        )
    return grads


def _backprop_level(
    level: int, weights: Weights, grads: Weights, state: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Add one tree level's gradients to ``grads`` and return the hidden state gradient. Tokens must be ascending."""
    output_weights = weights[f"output{level}"]
    nodes = weights[f"nodes{level}"]
    batch_size = len(tokens)
    branches = len(output_weights)
    children = tokens // branches ** (LEVELS - 1 - level)
    node_params = nodes
    gated = state
    branch_idx = children
    if level:
        parents = children // branches
        node_counts = np.bincount(parents)
        branch_idx = children - parents * branches
        (active_nodes,) = node_counts.nonzero()
        node_counts = node_counts[active_nodes]
        node_params = nodes.take(active_nodes, axis=1).repeat(node_counts, axis=1)
        gated = state * node_params[branches:]
    logits = output_weights @ gated
    logits += node_params[:branches]
    exp_logits = _relative_probabilities(logits)
    # Below the root, the per-token copies of the biases and gates are overwritten in place with their gradients.
    logit_grad = np.divide(
        exp_logits,
        exp_logits.sum(axis=0),
        out=node_params[:branches] if level else exp_logits,
    )
    logit_grad.ravel()[branch_idx * batch_size + np.arange(batch_size)] -= 1
    grads[f"output{level}"] += logit_grad @ gated.T
    gated_grad = output_weights.T.copy() @ logit_grad
    if not level:
        grads["nodes0"] += _row_sums(logit_grad)
        return gated_grad
    state_grad = np.multiply(gated_grad, node_params[branches:], out=gated)
    np.multiply(gated_grad, state, out=node_params[branches:])
    grads[f"nodes{level}"][:, active_nodes] += np.add.reduceat(
        node_params, node_counts.cumsum() - node_counts, axis=1
    )
    return state_grad


def _path_weights(weights: Weights) -> np.ndarray:
    """Return each leaf parent's output weights for all levels, with gates applied and a bias column appended."""
    branches, hidden_dim = weights["output0"].shape
    path_weights = np.empty(
        (branches ** (LEVELS - 1), LEVELS, branches, hidden_dim + 1),
        weights["output0"].dtype,
    )
    for level in range(LEVELS):
        nodes = weights[f"nodes{level}"].T.repeat(
            branches ** (LEVELS - 1 - level), axis=0
        )
        path_weights[:, level, :, :-1] = weights[f"output{level}"] * (
            nodes[:, None, branches:] if level else 1
        )
        path_weights[:, level, :, -1] = nodes[:, :branches]
    return path_weights.reshape(len(path_weights), -1, hidden_dim + 1)


def _branch_indices(tokens: np.ndarray, branches: int) -> np.ndarray:
    """Return each token's branch index at every level, offset by ``level * branches``."""
    levels = np.arange(LEVELS)[:, None]
    return levels * branches + tokens // branches ** levels[::-1] % branches


def _embed_context(weights: Weights, context: np.ndarray) -> np.ndarray:
    return weights["embeddings"].take(context, axis=0).reshape(len(context), -1)


def _hidden_state(
    weights: Weights, inputs: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute the hidden layer's ReLU activations, one column per token."""
    state = np.matmul(weights["hidden"], inputs.T, out=out)
    state += weights["hidden_bias"]
    return state.clip(0, np.inf, out=state)


def _scatter_add(table: np.ndarray, row_idx: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given rows in place. Where possible, a complex view updates two columns per pass."""
    values = values.reshape(len(row_idx), -1)
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        values = values.view(complex_dtype)
    for column, updates in zip(table.T, values.T, strict=True):
        np.add.at(column, row_idx, updates)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones((matrix.shape[1], 1), matrix.dtype)


def _relative_probabilities(logits: np.ndarray) -> np.ndarray:
    """Compute the unnormalized softmax in place, scaled so that the most likely branch is 1."""
    logits -= logits.max(axis=-2, keepdims=True)
    return np.exp(logits, out=logits)
