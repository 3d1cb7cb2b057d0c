"""Logistic regression with one intercept per period, fitted over all executors.

Newton's method: in every round each task adds up the log-likelihood, gradient
and information of its own rows, and the driver solves one small system.  What
reaches it is a few hundred numbers a task, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.session import cut_lineage

ROUNDS = 60
FLAT = 1e-11  # curvature, against that at the start, below which there is no unique maximum


def _sums(rows: DataFrame, y: str, xs: list[str], period: str, periods: list, centre, scale, b):
    """Log-likelihood, gradient and information at the coefficients ``b``."""
    k = len(xs) + len(periods)

    def add_up(parts):
        value, slope, curve = 0.0, np.zeros(k), np.zeros((k, k))
        for part in parts:
            own = part[period].to_numpy()[:, None] == np.array(periods)[None, :]
            x = np.hstack([(part[xs].to_numpy(float) - centre) / scale, own])
            planted, eta = part[y].to_numpy(float), x @ b
            p = 0.5 * (1 + np.tanh(eta / 2))
            value += float(planted @ eta - np.logaddexp(0, eta).sum())
            slope += x.T @ (planted - p)
            curve += (x * (p * (1 - p))[:, None]).T @ x
        yield pd.DataFrame({"sums": [np.concatenate([[value], slope, curve.ravel()])]})

    total = np.sum([r.sums for r in rows.mapInPandas(add_up, "sums array<double>").collect()], axis=0)
    return total[0], total[1 : k + 1], total[k + 1 :].reshape(k, k)


def _maximum(sums, start: np.ndarray):
    """Coefficients of the highest likelihood and the information there, or
    None without a unique finite maximum."""
    b, (value, slope, curve) = start, sums(start)
    size = np.sqrt(np.diag(curve))
    if not (size > 0).all():
        return None
    for _ in range(ROUNDS):
        # If the outcome can be told without error, coefficients grow for ever and the curvature vanishes.
        if np.linalg.eigvalsh(curve / np.outer(size, size))[0] < FLAT:
            return None
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            return b, curve
        while True:
            found = sums(b + step)
            if found[0] >= value - 1e-9 * abs(value) or np.abs(step).max() < 1e-10:
                break
            step = step / 2
        b, (value, slope, curve) = b + step, found
    return None


def logistic_by_period(rows: DataFrame, y: str, xs: Sequence[str], period: str = "year") -> DataFrame:
    """(term, coef, se) of the probability that ``y`` is 1, one row for each of
    ``xs``, measured in its own standard deviations.

    Periods in which ``y`` is the same in all rows say nothing and are left
    out.  Without a unique finite maximum, as when a variable is constant or
    tells the outcome without error, every coefficient and error is null.
    ``rows`` holds no nulls.
    """
    xs = list(xs)
    rows = cut_lineage(rows.select(y, period, *xs))  # read once a round
    rates = rows.groupBy(period).agg(F.avg(y).alias("rate")).filter("rate > 0 and rate < 1").orderBy(period).collect()
    periods = [r[period] for r in rates]
    rows = rows.filter(F.col(period).isin(periods)) if periods else rows.limit(0)
    moments = rows.agg(*[f(x) for f in (F.avg, F.stddev_samp) for x in xs]).first()
    centre, scale = moments[: len(xs)], moments[len(xs) :]
    fit = None
    if periods and all(s is not None and s > 1e-12 * abs(m) for m, s in zip(centre, scale)):
        start = np.concatenate([np.zeros(len(xs)), [np.log(r.rate / (1 - r.rate)) for r in rates]])
        fit = _maximum(lambda b: _sums(rows, y, xs, period, periods, np.array(centre), np.array(scale), b), start)
    found = [(None, None)] * len(xs)
    if fit:
        found = list(zip(fit[0].tolist(), np.sqrt(np.diag(np.linalg.inv(fit[1]))).tolist()))
    return rows.sparkSession.createDataFrame([(x, *f) for x, f in zip(xs, found)], "term string, coef double, se double")
