"""Statistical helpers: the Student t tail probability of a Pearson correlation.

Spark SQL has no t distribution, so the p-value is computed from the regularized
incomplete beta function with NumPy inside an Arrow-batched pandas UDF.  It runs
on aggregated pairs only, never on raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.session import pickle_by_value

pickle_by_value(__name__)



def _lgamma(v) -> np.ndarray:
    return np.array([math.lgamma(t) for t in np.ravel(v)], dtype=float).reshape(np.shape(v))


def _betacf(a, b, x, iters: int = 300, eps: float = 1e-15):
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros_like(x, dtype=bool)
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done = done | (np.abs(delta - 1.0) < eps)
        if done.all():
            break
    return h


def regularized_beta(x, a, b):
    """I_x(a, b) for arrays, 0 <= x <= 1."""
    x = np.asarray(x, dtype=float)
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    out = np.full(x.shape, np.nan)
    inner = (x > 0) & (x < 1)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    if inner.any():
        xi, ai, bi = x[inner], a[inner], b[inner]
        lbt = (_lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi)).astype(float) \
            + ai * np.log(xi) + bi * np.log1p(-xi)
        bt = np.exp(lbt)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = bt[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - bt[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = res
    return out


def correlation_p_values(r: pd.Series, n: pd.Series) -> pd.Series:
    """Two-sided p-value of ``r`` under Student t with ``n - 2`` degrees of freedom.

    NULL when ``r`` is NULL or ``n < 3``; 0 when ``|r| = 1``.
    """
    rv = r.astype("float64").to_numpy()
    nv = n.astype("float64").to_numpy()
    ok = ~np.isnan(rv) & (nv >= 3)
    out = np.full(rv.shape, np.nan)
    if ok.any():
        df = nv[ok] - 2.0
        x = np.clip(1.0 - rv[ok] ** 2, 0.0, 1.0)
        out[ok] = regularized_beta(x, df / 2.0, np.full(df.shape, 0.5))
    return pd.Series(out).where(~np.isnan(out), None)


@F.pandas_udf(T.DoubleType())
def t_test_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    return correlation_p_values(r, n)
