"""Logistic regression for training classifiers on bounded samples."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_NEWTON_ITERATIONS = 30
_MAX_CG_ITERATIONS = 40
_TOLERANCE = 1e-4
# Keeps the bias finite if a sample has only one class, and at zero if it is empty.
_BIAS_L2_PENALTY = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, supporting the products that `fit_logistic` needs."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def with_column(self, values: np.ndarray) -> "SparseRows":
        num_rows, num_cols = self.shape
        new_entries = np.arange(num_rows), np.full(num_rows, num_cols), values
        return SparseRows(
            *map(np.append, self[:3], new_entries), (num_rows, num_cols + 1)
        )


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray | SparseRows) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray | SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
) -> LinearModel:
    """Minimise the weighted log loss plus an L2 penalty by Newton's method. Rows with weight 0 are excluded."""
    penalty = np.append(np.full(features.shape[1], ridge), _BIAS_L2_PENALTY)

    def forward(parameters: np.ndarray) -> np.ndarray:
        return features @ parameters[:-1] + parameters[-1]

    def backward(output_grad: np.ndarray) -> np.ndarray:
        return np.append(
            features.T @ (sample_weights * output_grad), sample_weights @ output_grad
        )

    def compute_loss(parameters: np.ndarray) -> float:
        log_odds = forward(parameters)
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty @ parameters**2 / 2
        )

    def compute_newton_step(parameters: np.ndarray) -> np.ndarray:
        probs = sigmoid(forward(parameters))
        gradient = backward(probs - targets) + penalty * parameters
        curvature = probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda vector: backward(curvature * forward(vector)) + penalty * vector,
            -gradient,
        )

    coefficients = np.zeros(len(penalty))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        step = compute_newton_step(coefficients)
        prev_loss = compute_loss(coefficients)
        while (new_loss := compute_loss(coefficients + step)) > prev_loss:
            step /= 2
        coefficients += step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            break
    return LinearModel(coefficients[:-1], coefficients[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_CG_ITERATIONS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
