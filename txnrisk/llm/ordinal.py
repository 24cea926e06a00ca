"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse sample.

All grades share one weight per feature: ``P(grade > k) = sigmoid(x . weights - thresholds[k])``, with increasing
thresholds.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-9


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold index ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 term of ``penalty / 2`` times the squared weights.

    ``labels`` must encode the grades as consecutive integers from 0. Thresholds are parameterized as the first
    threshold and the logarithms of the gaps, which keeps them ordered.
    """
    n_weights = features.shape[1]
    n_thresholds = int(labels.max(initial=0))

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [n_weights, n_weights + 1]
        )
        return weights, np.cumsum([*first_threshold, *np.exp(log_gaps.clip(-20, 20))])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(parameters)
        scores = features.times(weights)
        edges = np.array([-np.inf, *thresholds, np.inf])
        logit_below = edges[labels] - scores
        logit_above = scores - edges[labels + 1]
        # Factor sigmoid(-logit_below) - sigmoid(logit_above) into a product to avoid catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(edges))[labels]
        loss = (
            np.sum(
                np.logaddexp(0, logit_below)
                + np.logaddexp(0, logit_above)
                - np.log(gap_factor)
            )
            + penalty * weights @ weights / 2
        )

        grad_lower = _sigmoid(logit_below) + (1 / gap_factor - 1)
        grad_upper = -_sigmoid(logit_above) - (1 / gap_factor - 1)
        grad_edges = np.bincount(labels, grad_lower, len(edges)) + np.bincount(
            labels + 1, grad_upper, len(edges)
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.diff(
            thresholds, prepend=thresholds[:1] - 1
        )
        return loss, np.concatenate(
            [
                penalty * weights - features.transposed_times(grad_lower + grad_upper),
                grad_gaps,
            ]
        )

    return unpack(_minimize(loss_and_gradient, np.zeros(n_weights + n_thresholds)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        point, loss_decrease, (loss, gradient) = point + step, loss - trial[0], trial
        if loss_decrease <= TOLERANCE * loss:
            break
    return point


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
