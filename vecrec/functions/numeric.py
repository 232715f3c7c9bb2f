"""Numeric building blocks of the dual-encoder towers, in NumPy float64.

NumPy has no ``erf``.  The one here is a piecewise polynomial fitted at
import time to a positive-term series near zero and a continued fraction in
the tail; it agrees with ``math.erf`` to about 1e-15, so GELU is the exact
erf form rather than the tanh approximation.
"""

from __future__ import annotations

import math

import numpy as np

# LayerNorm epsilon of the towers.
LN_EPS = 1e-5
_SERIES_LIMIT = 2.5
_SERIES_TERMS = 48
_FRACTION_DEPTH = 80
_TWO_OVER_SQRT_PI = 2.0 / math.sqrt(math.pi)
_INV_SQRT_PI = 1.0 / math.sqrt(math.pi)
_INV_SQRT2 = 1.0 / math.sqrt(2.0)


def _series_erf(z: np.ndarray) -> np.ndarray:
    """erf(z) for 0 <= z < 2.5 by a positive-term series (about 1e-16 relative)."""
    two_z2 = 2.0 * z * z
    term = z.copy()
    total = z.copy()
    for n in range(_SERIES_TERMS):
        term = term * two_z2 / (2 * n + 3)
        total += term
    return _TWO_OVER_SQRT_PI * np.exp(-z * z) * total


def _fraction_erf(z: np.ndarray) -> np.ndarray:
    """erf(z) for z >= 2.5 from the continued fraction of erfc."""
    t = z.copy()
    for k in range(_FRACTION_DEPTH, 0, -1):
        t = z + (k / 2.0) / t
    return 1.0 - np.exp(-z * z) * _INV_SQRT_PI / t


def reference_erf(x: np.ndarray) -> np.ndarray:
    """Error function by series and continued fraction; slow but accurate to ~1e-15."""
    x = np.asarray(x, dtype=np.float64)
    a = np.abs(x)
    out = np.empty_like(a)
    near = a < _SERIES_LIMIT
    if near.any():
        out[near] = _series_erf(a[near])
    if (~near).any():
        out[~near] = _fraction_erf(a[~near])
    return np.copysign(out, x)


# Piecewise polynomial erf on [0, _PIECE_END): pieces of width _PIECE_WIDTH,
# each a degree-_PIECE_DEGREE polynomial in a local variable on [-1, 1],
# fitted at import time to ``reference_erf`` on Chebyshev points.
_PIECE_WIDTH = 0.25
_PIECE_END = 6.0
_PIECE_DEGREE = 14


def _fit_pieces() -> np.ndarray:
    n = int(round(_PIECE_END / _PIECE_WIDTH))
    m = 4 * _PIECE_DEGREE
    t = np.cos(np.pi * (np.arange(m) + 0.5) / m)
    coefs = np.empty((n, _PIECE_DEGREE + 1))
    vander = np.vander(t, _PIECE_DEGREE + 1, increasing=True)
    for i in range(n):
        lo = i * _PIECE_WIDTH
        xs = lo + (t + 1.0) * (_PIECE_WIDTH / 2.0)
        coefs[i] = np.linalg.lstsq(vander, reference_erf(xs), rcond=None)[0]
    return coefs


_PIECES = _fit_pieces()
_COLUMNS = [np.ascontiguousarray(_PIECES[:, k]) for k in range(_PIECE_DEGREE + 1)]


def erf(x: np.ndarray) -> np.ndarray:
    """Error function of every element, agreeing with ``math.erf`` to about 1e-15.

    A piecewise polynomial fitted to an accurate series / continued-fraction
    evaluation; beyond 6 the value is 1 in double precision.
    """
    x = np.asarray(x, dtype=np.float64)
    a = np.abs(x)
    idx = np.minimum((a * (1.0 / _PIECE_WIDTH)).astype(np.intp), len(_PIECES) - 1)
    t = (a - idx * _PIECE_WIDTH) * (2.0 / _PIECE_WIDTH) - 1.0
    out = _COLUMNS[_PIECE_DEGREE].take(idx)
    for k in range(_PIECE_DEGREE - 1, -1, -1):
        out *= t
        out += _COLUMNS[k].take(idx)
    small = a < _PIECE_WIDTH
    if small.any():
        out[small] = _taylor_erf(a[small])
    out[a >= _PIECE_END] = 1.0
    return np.copysign(out, x)


def _taylor_erf(z: np.ndarray) -> np.ndarray:
    """erf(z) for small z by its Maclaurin series, exact in relative terms near 0."""
    z2 = z * z
    term = z.copy()
    total = z.copy()
    for n in range(1, 14):
        term = term * (-z2) / n
        total += term / (2 * n + 1)
    return _TWO_OVER_SQRT_PI * total


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF: (1 + erf(x / sqrt 2)) / 2."""
    return 0.5 * (1.0 + erf(x * _INV_SQRT2))


def normal_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * x * x) * (1.0 / math.sqrt(2.0 * math.pi))


# Abramowitz and Stegun 7.1.26: within 1.5e-7 of the error function.
_SHORT_ERF = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def normal_cdf_pdf(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standard normal CDF and density in the precision of ``x``."""
    if x.dtype != np.float32:
        return normal_cdf(x), normal_pdf(x)
    bell = np.square(x)
    bell *= -0.5
    np.exp(bell, out=bell)
    t = np.abs(x)
    t *= 0.3275911 * _INV_SQRT2
    t += 1.0
    np.reciprocal(t, out=t)
    tail = t * _SHORT_ERF[4]
    for c in _SHORT_ERF[3::-1]:
        tail += c
        tail *= t
    tail *= bell
    tail *= 0.5
    bell *= 1.0 / math.sqrt(2.0 * math.pi)
    return np.where(x < 0, tail, 1.0 - tail), bell


def gelu(x: np.ndarray) -> np.ndarray:
    """GELU in the exact erf form: x * (1 + erf(x / sqrt 2)) / 2."""
    return 0.5 * x * (1.0 + erf(x * _INV_SQRT2))


def gelu_grad(x: np.ndarray) -> np.ndarray:
    """Derivative of GELU: Phi(x) + x * phi(x)."""
    cdf = 0.5 * (1.0 + erf(x * _INV_SQRT2))
    pdf = np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)
    return cdf + x * pdf


def layer_norm(h: np.ndarray, gain: np.ndarray, shift: np.ndarray, eps: float = LN_EPS) -> np.ndarray:
    """Per-row LayerNorm with biased variance, then gain and shift."""
    mu = h.mean(axis=1, keepdims=True)
    var = ((h - mu) ** 2).mean(axis=1, keepdims=True)
    return (h - mu) / np.sqrt(var + eps) * gain + shift


def unit_rows(z: np.ndarray, floor: float = 1e-12) -> np.ndarray:
    """Rows divided by max(L2 norm, floor); an all-zero row stays zero."""
    n = np.sqrt((z * z).sum(axis=1, keepdims=True))
    return z / np.maximum(n, floor)


def tower_forward(x: np.ndarray, layers: list[dict]) -> np.ndarray:
    """Unit embeddings of the rows of ``x`` through one tower (no dropout).

    ``layers`` is a list of steps: ``{"kind": "linear", "w": (out, in), "b":
    (out,)}`` or ``{"kind": "norm_gelu", "g": (n,), "s": (n,)}``.
    """
    h = x
    for step in layers:
        if step["kind"] == "linear":
            h = h @ step["w"].T + step["b"]
        else:
            h = gelu(layer_norm(h, step["g"], step["s"]))
    return unit_rows(h)
