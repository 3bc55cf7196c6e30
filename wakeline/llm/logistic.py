"""Logistic regression for training the classifiers on small labelled samples."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseRows":
        """Convert a dense matrix to sparse format."""
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the coefficients, plus the intercept (the last entry of `weights`)."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])
            + weights[-1]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the column sums weighted by `row_weights`, with the sum for the intercept appended."""
        sums = np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )
        return np.append(sums, row_weights.sum())


def predict_proba(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability of label 1 for each row."""
    return 0.5 + 0.5 * np.tanh(features.log_odds(weights) / 2)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method, minimizing weighted log loss plus L2 `penalty`. Empty input gives all zeros."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features.log_odds(weights)
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1] + 1)
    while True:
        probabilities = predict_proba(features, weights)
        gradient = (
            features.column_sums(sample_weights * (probabilities - labels))
            + penalty * weights
        )
        curvature = sample_weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda vector: features.column_sums(curvature * features.log_odds(vector))
            + penalty * vector,
            gradient,
        )
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - new_loss <= 1e-8 * prev_loss:
            return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, max_iter: int = 50
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` by conjugate gradients. `matvec` must be a positive definite operator."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    for _ in range(max_iter):
        if (residual_norm_sq := residual @ residual) <= 1e-8 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
