"""Shared training utilities for the small NumPy models: named weights and the Adam optimizer."""

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights."""
    return (scale * rng.standard_normal(shape)).astype(np.float32)


def scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> np.ndarray:
    """Sum the rows of ``values`` into a new table at ``row_indices``. This is the gradient of an embedding lookup."""
    columns = [np.bincount(row_indices, column, row_count) for column in values.T]
    return np.stack(columns, axis=1, dtype=values.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, damping: float = 1e-8):
        self._weights = weights
        self._damping = damping
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        """Apply one optimization step with learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            # The small offset keeps the moments of zero-gradient weights out of the slow subnormal range.
            update = np.add(gradient, 1e-12, dtype=first_moment.dtype)
            update *= 0.1
            first_moment *= 0.9
            first_moment += update
            update *= update
            second_moment *= 0.99
            second_moment += update
            np.sqrt(second_moment, out=update)
            update += self._damping
            np.divide(first_moment, update, out=update)
            update *= rate
            self._weights[name] -= update
