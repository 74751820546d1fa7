"""Shared training utilities for the NumPy models: the optimiser, sigmoid and sparse gradient accumulation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def scatter_add(indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum the vectors in ``values`` into a matrix of ``num_rows`` rows, at the rows given by ``indices``."""
    columns = values.reshape(indices.size, -1).T
    return np.stack(
        [np.bincount(indices.ravel(), column, num_rows) for column in columns], axis=1
    ).astype(values.dtype)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
