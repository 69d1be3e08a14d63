"""Distribution functions on numpy arrays."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_TINY = 1e-300
_log_gamma = np.frompyfunc(math.lgamma, 1, 1)
_normal_quantile = np.frompyfunc(NormalDist().inv_cdf, 1, 1)


def gamma_cdf(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 that lies below each positive ``x``.

    Below the mean the power series is summed; above it, the rest is taken from
    the continued fraction. Both go on until no value changes any more.
    """
    x, shape = np.asarray(x, float), np.asarray(shape, float)
    front = np.exp(shape * np.log(x) - x - _log_gamma(shape).astype(float))
    low = x < shape + 1
    result = np.empty_like(x)
    result[low] = front[low] * _series(x[low], shape[low])
    result[~low] = 1 - front[~low] * _fraction(x[~low], shape[~low])
    return result


def _series(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    term = 1 / shape
    total, n = term.copy(), 0
    while (term > total * 1e-17).any():
        n += 1
        term = term * x / (shape + n)
        total += term
    return total


def _fraction(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    b = x + 1 - shape
    c, d = np.full_like(x, 1 / _TINY), 1 / np.where(b == 0, _TINY, b)
    value, n, change = d.copy(), 0, np.full_like(x, 2.0)
    while (np.abs(change - 1) > 1e-15).any():
        n += 1
        a, b = n * (shape - n), b + 2
        d, c = a * d + b, b + a / c
        d, c = 1 / np.where(d == 0, _TINY, d), np.where(c == 0, _TINY, c)
        change = c * d
        value *= change
    return value


def normal_quantile(share: np.ndarray, limit: float) -> np.ndarray:
    """The standard normal value below which each share lies, limited to both sides."""
    ends = NormalDist().cdf(-limit), NormalDist().cdf(limit)
    return np.clip(_normal_quantile(np.clip(share, *ends)).astype(float), -limit, limit)
