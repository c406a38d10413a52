"""A factorization machine with logistic loss (Rendle, 2010).

Each feature has a linear weight and a latent vector, and the interaction of two features is the dot
product of their vectors. The sum over all pairs is half the difference between the squared sum and
the sum of squares, so the cost per row is linear rather than quadratic in its number of features.

Parameters are stored in one array: linear weights in row 0, followed by one row per latent factor.
"""

from typing import NamedTuple

import numpy as np

from chronocite.llm.arrays import counts_to_offsets, concat_ranges

BATCH_ROWS = 32
_INIT_SCALE = 0.05
_LEARNING_RATE = 0.2
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-3
_WEIGHT_DECAY = 1e-4


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix in which row ``i`` has ``counts[i]`` features (at least one)."""

    counts: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        positions = concat_ranges(
            counts_to_offsets(self.counts)[rows], self.counts[rows]
        )
        return SparseRows(
            self.counts[rows], self.indices[positions], self.values[positions]
        )


def init_parameters(num_features: int, num_factors: int, seed: int) -> np.ndarray:
    """Initialize zero weights and small random factors; all-zero factors would get no gradient."""
    parameters = np.random.default_rng(seed).normal(
        0, _INIT_SCALE, (1 + num_factors, num_features)
    )
    parameters[0] = 0
    return parameters.astype(np.float32)


def predict(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _forward(parameters, rows)[0]


def train_adagrad(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray, steps: int, seed: int
) -> np.ndarray:
    """Return the parameters after ``steps`` AdaGrad mini-batch updates, shuffling every epoch."""
    rng = np.random.default_rng(seed)
    epochs = steps * BATCH_ROWS // len(labels) + 1
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    parameters, accumulator = parameters.copy(), np.full_like(
        parameters, _ADAGRAD_INITIAL_ACCUMULATOR
    )
    for batch in order[: steps * BATCH_ROWS].reshape(steps, BATCH_ROWS):
        gradient = (
            compute_gradient(parameters, rows.take(batch), labels[batch])
            + _WEIGHT_DECAY * parameters
        )
        accumulator += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return parameters


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    probabilities, terms, sums = _forward(parameters, rows)
    partials = np.repeat(sums, rows.counts, axis=1) - terms
    partials[0] = 1
    errors = (
        np.repeat((probabilities - labels) / len(labels), rows.counts) * rows.values
    )
    gradients = [
        np.bincount(rows.indices, errors * partial, parameters.shape[1])
        for partial in partials
    ]
    return np.array(gradients, parameters.dtype)


def _forward(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, ...]:
    starts = counts_to_offsets(rows.counts)[:-1]
    terms = parameters.take(rows.indices, axis=1) * rows.values
    sums = np.add.reduceat(terms, starts, axis=1)
    sum_squares = np.add.reduceat(terms[1:] ** 2, starts, axis=1)
    logits = (
        sums[0] + (sums[1:].astype(float) ** 2 - sum_squares).cumsum(axis=0)[-1] / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, terms, sums
