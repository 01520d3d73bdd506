"""Shared utilities for the small NumPy networks: sigmoid activation and minibatch training."""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

import numpy as np

Weights = dict[str, np.ndarray]

_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_layer(rng: np.random.Generator, n_inputs: int, n_outputs: int) -> np.ndarray:
    return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)).astype(np.float32)


def embedding_gradient(
    indices: np.ndarray, row_gradients: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Accumulate the gradients of the rows at ``indices`` into the embedding table's gradient."""
    columns = [np.bincount(indices, column, len(table)) for column in row_gradients.T]
    return np.stack(columns, axis=1).astype(table.dtype)


def train[Example](
    weights: Weights,
    gradient_fn: Callable[[Weights, list[Example]], Weights],
    examples: Sequence[Example],
    rng: np.random.Generator,
    *,
    steps: int,
    batch_size: int,
    rate: float = 0.01,
    decay: Mapping[str, float] = MappingProxyType({}),
) -> None:
    """Optimize ``weights`` in place with Adam (Kingma and Ba, 2015), annealing ``rate`` to zero.

    ``decay`` sets the weight decay per layer. A value of ``d`` keeps that layer's weights within
    ``1 / d`` of zero.
    """
    first_moments, second_moments = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = [examples[i] for i in rng.integers(len(examples), size=batch_size)]
        bias_correction = (1 - _ADAM_BETA2**step) ** 0.5 / (1 - _ADAM_BETA1**step)
        step_size = rate * bias_correction * min(1, 2 - 2 * (step - 1) / steps)
        for name, gradient in gradient_fn(weights, batch).items():
            first_moments[name] += (1 - _ADAM_BETA1) * (gradient - first_moments[name])
            second_moments[name] += (1 - _ADAM_BETA2) * (
                gradient**2 - second_moments[name]
            )
            weights[name] *= 1 - step_size * decay.get(name, 0)
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
