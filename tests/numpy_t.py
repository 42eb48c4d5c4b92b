"""Student's t distribution in NumPy (continued fraction for the regularised
incomplete beta, bisection for quantiles), as an independent check of the Spark
expressions."""

import math

import numpy as np

_TINY = 1e-300


def _lgamma(x):
    """log Gamma, element by element."""
    x = np.asarray(x, dtype=float)
    return np.array([math.lgamma(v) for v in x.ravel()], dtype=float).reshape(x.shape)


def _beta_continued_fraction(a, b, x, max_terms: int = 400, eps: float = 1e-16):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, max_terms + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < eps):
            break
    return h


def regularized_incomplete_beta(a, b, x):
    """I_x(a, b) for arrays of a, b > 0 and 0 <= x <= 1."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.where(x <= 0.0, 0.0, 1.0)
    inside = (x > 0.0) & (x < 1.0)
    if not np.any(inside):
        return out
    ai, bi, xi = a[inside], b[inside], x[inside]
    log_front = (
        _lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
    )
    front = np.exp(log_front)
    direct = xi < (ai + 1.0) / (ai + bi + 2.0)
    value = np.where(
        direct,
        front * _beta_continued_fraction(ai, bi, xi) / ai,
        1.0 - front * _beta_continued_fraction(bi, ai, 1.0 - xi) / bi,
    )
    out = out.astype(float)
    out[inside] = value
    return out


def t_two_sided_p_values(t, dof):
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom (NaN stays NaN)."""
    t = np.asarray(t, dtype=float)
    dof = np.asarray(dof, dtype=float)
    valid = np.isfinite(t) & np.isfinite(dof) & (dof > 0)
    out = np.full(np.broadcast(t, dof).shape, np.nan)
    if np.any(valid):
        tv, dv = np.broadcast_arrays(t, dof)
        tv, dv = tv[valid], dv[valid]
        out[valid] = regularized_incomplete_beta(dv / 2.0, 0.5, dv / (dv + tv * tv))
    return out


def t_quantiles(prob, dof, iterations: int = 200):
    """The prob-quantile of Student's t for 0.5 < prob < 1, by bisection on I_x."""
    prob = np.asarray(prob, dtype=float)
    dof = np.asarray(dof, dtype=float)
    prob, dof = np.broadcast_arrays(prob, dof)
    valid = np.isfinite(dof) & (dof > 0) & (prob > 0.5) & (prob < 1.0)
    out = np.full(prob.shape, np.nan)
    if not np.any(valid):
        return out
    p, v = prob[valid], dof[valid]
    target = 2.0 * (1.0 - p)  # I_x(v/2, 1/2) at x = v / (v + t^2)
    lo = np.zeros_like(p)
    hi = np.ones_like(p)
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        below = regularized_incomplete_beta(v / 2.0, 0.5, mid) < target
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    x = 0.5 * (lo + hi)
    out[valid] = np.sqrt(v * (1.0 - x) / x)
    return out
