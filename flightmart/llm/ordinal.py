"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each row, and ordered thresholds map the score to a grade:
``P(grade <= k) = sigmoid(thresholds[k] - score)``.
"""

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``row``, ``column`` and ``value`` of each entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * residuals[self.row], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)``, with one row per score and one column per threshold."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseRows, grades: np.ndarray, l2_penalty: float, iterations: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised likelihood using accelerated projected gradient descent.

    Weights are constrained to be non-negative, so one feature cannot cancel out another.

    Args:
        grades: the zero-based ordinal label of each row. Every value up to the maximum must occur.

    Returns:
        The weights and the ascending thresholds. There is one fewer threshold than there are grades.
    """
    cumulative_counts = np.cumsum(np.bincount(grades))[:-1]
    num_features = features.shape[1]
    params = np.concatenate(
        (
            np.zeros(num_features),
            np.log(cumulative_counts / (len(grades) - cumulative_counts)),
        )
    )
    # Scale each coordinate's step by its curvature; otherwise the weights of rare features would barely update.
    curvature = np.concatenate(
        (
            1
            + features._replace(value=features.value**2).transposed_times(
                np.ones(len(grades))
            ),
            cumulative_counts,
        )
    )
    lookahead, momentum, step_size = params, 1.0, 1.0
    for _ in range(iterations if len(cumulative_counts) else 0):
        loss, gradient = _loss_and_gradient(features, grades, lookahead, l2_penalty)
        while True:
            next_params = _project_to_feasible(
                lookahead - step_size * gradient / curvature, num_features
            )
            delta = next_params - lookahead
            loss_bound = (
                loss + gradient @ delta + curvature @ delta**2 / (2 * step_size)
            )
            if (
                _loss_and_gradient(features, grades, next_params, l2_penalty)[0]
                <= loss_bound + 1e-9
            ):
                break
            step_size /= 2
        prev_momentum = momentum
        momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        lookahead = _project_to_feasible(
            next_params + (prev_momentum - 1) / momentum * (next_params - params),
            num_features,
        )
        params, step_size = next_params, step_size * 1.05
    return params[:num_features], params[num_features:]


def _project_to_feasible(params: np.ndarray, num_features: int) -> np.ndarray:
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(params) - num_features)
    return np.concatenate(
        (
            np.maximum(params[:num_features], 0),
            np.maximum.accumulate(params[num_features:] - gaps) + gaps,
        )
    )


def _loss_and_gradient(
    features: SparseRows, grades: np.ndarray, params: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    weights, thresholds = np.split(params, [features.shape[1]])
    scores = features.times(weights)
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    # sigmoid(upper) - sigmoid(lower) is factored into a product so its logarithm is numerically stable in the tails.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_upper = _sigmoid(upper) - 1 / gap_factor
    grad_lower = _sigmoid(lower) - 1 + 1 / gap_factor
    grad_cutpoints = np.bincount(grades + 1, grad_upper, len(cutpoints)) + np.bincount(
        grades, grad_lower, len(cutpoints)
    )
    grad_weights = (
        features.transposed_times(-grad_upper - grad_lower) + l2_penalty * weights
    )
    return loss + l2_penalty * weights @ weights / 2, np.concatenate(
        (grad_weights, grad_cutpoints[1:-1])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
