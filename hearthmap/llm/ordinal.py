"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and P(grade > g) = sigmoid(score - threshold[g]) for increasing thresholds.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 600
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values[i]`` at ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > g) for each score and each g from -1 (probability 1) to the highest grade (probability 0)."""
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_ordinal(
    features: CooMatrix, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the log-likelihood minus ``penalty`` times the weights' L1 norm.

    ``grades`` must be consecutive integers starting at 0. Uses proximal gradient descent with Adam scaling, re-sorting
    the thresholds after each step.
    """
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
    n_weights = features.shape[1]
    row_indices = np.arange(len(grades))
    params = np.concatenate([np.zeros(n_weights), np.log(grade_cdf / (1 - grade_cdf))])
    weights = params[:n_weights]
    thresholds = params[n_weights:]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_ITERATIONS + 1 if len(thresholds) else 0):
        exceedance = exceedance_probabilities(features.times(weights), thresholds)
        p_at_least = exceedance[row_indices, grades]
        p_above = exceedance[row_indices, grades + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_grad = np.bincount(grades, p_at_least * (1 - p_at_least) / likelihood)[1:]
        upper_grad = np.bincount(grades, p_above * (1 - p_above) / likelihood)[:-1]
        gradient = np.concatenate(
            [
                features.transposed_times(p_at_least + p_above - 1),
                lower_grad - upper_grad,
            ]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * (1 - step / (_NUM_ITERATIONS + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params -= step_sizes * first_moment
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - penalty * step_sizes[:n_weights], 0
        )
        thresholds.sort()
    return weights, thresholds
