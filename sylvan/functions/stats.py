"""Student-t tail probabilities, for the balance tests.

Spark has no t distribution.  The two-sided p-value of a t statistic with
(possibly fractional) ``df`` degrees of freedom is the regularised incomplete
beta function ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``, evaluated here by
its continued fraction (modified Lentz method).  It runs as a vectorised
pandas UDF on already aggregated rows (one per tested variable).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15


def _beta_cf(a: float, b: float, x: float, max_iter: int = 500) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided tail probability of Student's t."""
    if t is None or df is None or not np.isfinite(t) or not np.isfinite(df) or df <= 0:
        return None
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(DoubleType())
def t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    """Column function: two-sided Student-t p-value of (t, df)."""
    return pd.Series([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(t, df)],
                     dtype="float64")


def f_upper_p(f: float, d1: float, d2: float) -> float | None:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or not np.isfinite(f) or f < 0 or d1 <= 0 or d2 <= 0:
        return None
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
