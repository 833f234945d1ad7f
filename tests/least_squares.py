"""Slow reference implementations of least squares (dense matrices) and Student's t (numerical integration)."""

import math
from functools import cache

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def two_sided_tail(t: float, df: int) -> float:
    """Return the two-sided p-value of a t statistic, using Gauss-Legendre quadrature.

    Substituting t = sqrt(df) * tan(angle) makes the density proportional to a power of cos(angle).
    """

    def integrate_tail(start: float) -> float:
        end = min(math.pi / 2, start + 12 / math.sqrt(df))
        angles = start + (end - start) * (_NODES + 1) / 2
        return (end - start) * float(
            _WEIGHTS @ np.exp(-(df - 1) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(df))) / integrate_tail(0.0)


@cache
def critical_value(df: int, confidence: float = 0.95) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if two_sided_tail(middle, df) > 1 - confidence
            else (low, middle)
        )
    return low


class LeastSquaresFit:
    """Minimum-norm least squares fit of ``y`` on the columns of ``x``, computed by singular value decomposition."""

    def __init__(self, x, y):
        x, y = np.asarray(x, float), np.asarray(y, float)
        pseudoinverse = np.linalg.pinv(x, rtol=1e-12)
        self.n = len(y)
        self.rank = int(np.linalg.matrix_rank(x, rtol=1e-12))
        self.df = self.n - self.rank
        self.coefficients = pseudoinverse @ y
        self.inverse = pseudoinverse
        is_constant = np.ptp(y) == 0
        self.residuals = np.zeros(self.n) if is_constant else y - x @ self.coefficients
        self.rss = float(self.residuals @ self.residuals)
        self.tss = 0.0 if is_constant else float(np.var(y) * self.n)

    def std_error(self, terms) -> float:
        return math.sqrt(self.rss / self.df) * float(
            np.linalg.norm(np.asarray(terms, float) @ self.inverse)
        )

    def intervals(self, terms, confidence: float = 0.95) -> dict[str, float]:
        fitted = float(np.asarray(terms, float) @ self.coefficients)
        mean_se = self.std_error(terms)
        t = critical_value(self.df, confidence)
        obs_se = math.sqrt(mean_se**2 + self.rss / self.df)
        log_values = [
            fitted,
            mean_se,
            fitted - t * mean_se,
            fitted + t * mean_se,
            fitted - t * obs_se,
            fitted + t * obs_se,
        ]
        names = [
            "mean",
            "mean_se",
            "mean_ci_lower",
            "mean_ci_upper",
            "obs_ci_lower",
            "obs_ci_upper",
        ]
        with np.errstate(over="ignore"):
            return dict(zip(names, np.exp(log_values).tolist()))
