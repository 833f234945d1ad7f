"""Student's t distribution on NumPy arrays, used on executors in the final steps of a regression."""

import math
from statistics import NormalDist

import numpy as np

from hearthmap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 500

# Trapezoidal rule weights for an even function, from 0 outward.
_QUADRATURE_WEIGHTS = np.append(1.0, np.full(287, 2.0))


def two_sided_p_value(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of ``t``, using a single method for all degrees of freedom ``dof >= 1``.

    By Craig's formula it is the integral of ``(1 + (t cosh u)**2 / dof) ** (-dof / 2) / (pi cosh u)`` over all u. The
    integrand is smooth and positive, so the trapezoidal rule reaches full precision with a step scaled to the peak.
    """
    step = 1 / (8 + 2 * np.abs(t) / np.sqrt(1 + t * t / dof))
    cosh = np.cosh(step[:, None] * np.arange(len(_QUADRATURE_WEIGHTS)))
    integrand = (
        np.exp(
            -dof[:, None] / 2 * np.log1p(np.square(t[:, None] * cosh) / dof[:, None])
        )
        / cosh
    )
    return np.minimum(integrand @ _QUADRATURE_WEIGHTS * step / math.pi, 1.0)


def critical_value(confidence: float, dof: np.ndarray) -> np.ndarray:
    """Return the two-sided critical value ``t``, such that ``P(-t <= T <= t)`` equals ``confidence``."""
    # The tail is convex, so Newton's method converges from the normal quantile to the root without overshooting.
    t = np.full(dof.shape, NormalDist().inv_cdf((1 + confidence) / 2))
    for _ in range(_MAX_ITERATIONS):
        density = np.exp(
            -(dof + 1) / 2 * np.log1p(t * t / dof) - _log_beta_half(dof / 2)
        ) / np.sqrt(dof)
        step = (two_sided_p_value(t, dof) - (1 - confidence)) / (2 * density)
        t = t + step
        if not (np.abs(step) > 1e-7 * t).any():
            break
    return t


def _log_beta_half(a: np.ndarray) -> np.ndarray:
    """Compute ln B(a, 1/2) from the asymptotic series at ``a + 32``, where it is accurate, and downward recurrence."""
    shifted = a + 32
    series = (
        math.lgamma(0.5)
        - np.log(shifted) / 2
        + 1 / (8 * shifted)
        - 1 / (192 * shifted**3)
    )
    return series + np.log1p(0.5 / (a[:, None] + np.arange(32))).sum(axis=1)
