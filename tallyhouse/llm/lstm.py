"""Forward and backward passes of a bidirectional LSTM that computes per-character label scores.

Arrays are indexed by (time, direction, unit, window), so each time step is a single matrix product over both
directions and a whole batch of windows.
"""

import numpy as np

from tallyhouse.llm.learning import Weights, random_weights, scatter_add_rows


def initial_weights(
    vocab_size: int, num_labels: int, embed_dim: int, hidden_dim: int
) -> Weights:
    """Initialize random weights. The rows of ``gates`` are the input, forget and output gates and the candidate."""
    rng = np.random.default_rng(0)
    gates = random_weights(
        rng,
        0.6 * (hidden_dim + embed_dim) ** -0.5,
        2,
        4 * hidden_dim,
        hidden_dim + embed_dim + 1,
    )
    gates[:, hidden_dim : 2 * hidden_dim, -1] = 0.5
    return {
        "embeddings": random_weights(rng, 1.0, vocab_size, embed_dim),
        "gates": gates,
        "output": random_weights(rng, hidden_dim**-0.5, 2, num_labels, hidden_dim),
        "output_bias": np.zeros((num_labels, 1), np.float32),
    }


class ForwardPass:
    """A forward pass over ``characters`` of shape (time, window). ``scores`` has shape (time, label, window)."""

    def __init__(
        self, weights: Weights, characters: np.ndarray, *, training: bool = False
    ):
        self._weights = weights
        self._characters = characters
        self._trace = []
        (seq_len, batch_size), (_, num_labels, hidden_dim) = (
            characters.shape,
            weights["output"].shape,
        )
        embeddings = np.ascontiguousarray(weights["embeddings"].T)
        inputs = np.zeros((2, weights["gates"].shape[2], batch_size), embeddings.dtype)
        inputs[:, -1] = 1
        hidden_state = inputs[:, :hidden_dim]
        cell = np.zeros((2, hidden_dim, batch_size), embeddings.dtype)
        self.scores = np.broadcast_to(
            weights["output_bias"], (seq_len, num_labels, batch_size)
        ).copy()
        scaled_weights = -2 * weights["gates"]
        for t in range(seq_len):
            for direction, position in enumerate((t, -1 - t)):
                embeddings.take(
                    characters[position],
                    axis=1,
                    out=inputs[direction, hidden_dim:-1],
                    mode="clip",
                )
            gates = _logistic(scaled_weights @ inputs)
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, hidden_dim, batch_size
            ).swapaxes(0, 1)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * _tanh_from_logistic(candidate)
            tanh_cell = _tanh_from_logistic(_logistic(-2 * cell))
            if training:
                self._trace.append((inputs.copy(), gates, prev_cell, tanh_cell))
            np.multiply(output_gate, tanh_cell, out=hidden_state)
            forward, backward = weights["output"] @ hidden_state
            self.scores[t] += forward
            self.scores[-1 - t] += backward

    def gradients(self, grad_scores: np.ndarray) -> Weights:
        """Backpropagate through time, given the gradient of the loss with respect to ``scores``."""
        weights, (seq_len, batch_size), hidden_dim = (
            self._weights,
            self._characters.shape,
            self._weights["output"].shape[2],
        )
        grad_output = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        inputs, gates, prev_cell, tanh_cell = map(
            np.stack, zip(*self._trace, strict=True)
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)

        # Derivatives of the cell state (hidden state for the output gate) with respect to each pre-activation.
        derivatives = [
            2 * input_gate * (1 - input_gate) * candidate,
            2 * forget_gate * (1 - forget_gate) * prev_cell,
            2 * output_gate * (1 - output_gate) * tanh_cell,
            (1 - candidate * candidate) * input_gate,
        ]
        grad_preact = np.stack(derivatives, axis=2)
        dstate_dcell = output_gate * (1 - tanh_cell * tanh_cell)
        grad_states = weights["output"].swapaxes(1, 2) @ grad_output
        transposed_weights = weights["gates"].swapaxes(1, 2)
        grad_inputs = np.zeros((seq_len + 1, *inputs.shape[1:]), inputs.dtype)
        grad_cell = 0
        for t in reversed(range(seq_len)):
            grad_state = grad_states[t] + grad_inputs[t + 1, :, :hidden_dim]
            grad_cell = grad_cell + grad_state * dstate_dcell[t]
            for gate, grad_upstream in enumerate(
                (grad_cell, grad_cell, grad_state, grad_cell)
            ):
                grad_preact[t, :, gate] *= grad_upstream
            grad_inputs[t] = transposed_weights @ grad_preact[t].reshape(
                2, -1, batch_size
            )
            grad_cell = grad_cell * forget_gate[t]

        grad_embeddings = (
            grad_inputs[:seq_len, 0, hidden_dim:-1]
            + grad_inputs[:seq_len, 1, hidden_dim:-1][::-1]
        ).swapaxes(1, 2)
        return {
            "embeddings": scatter_add_rows(
                self._characters.ravel(),
                grad_embeddings.reshape(seq_len * batch_size, -1),
                len(weights["embeddings"]),
            ),
            "gates": (grad_preact.reshape(gates.shape) @ inputs.swapaxes(2, 3)).sum(
                axis=0
            ),
            "output": (grad_output @ (output_gate * tanh_cell).swapaxes(2, 3)).sum(
                axis=0
            ),
            "output_bias": grad_scores.sum(axis=(0, 2))[:, None],
        }


def _logistic(exponents: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(x))`` in place. Overflow correctly yields 0."""
    with np.errstate(over="ignore"):
        np.exp(exponents, out=exponents)
    exponents += 1
    return np.divide(1, exponents, out=exponents)


def _tanh_from_logistic(activations: np.ndarray) -> np.ndarray:
    """Convert ``_logistic(-2 * x)`` to ``tanh(x)`` in place. The two steps together are faster than ``np.tanh``."""
    activations *= 2
    activations -= 1
    return activations
