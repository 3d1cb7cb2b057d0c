"""Least squares with any regressors, per group, and unit-clustered errors.

The event study's closed form relies on mutually exclusive dummies.  These
operators make no such assumption: they fit ``y = X b`` (no intercept) per
group with the Moore-Penrose pseudo-inverse and give the sandwich variance
clustered by unit,

    V = c * P [sum_g s_g s_g'] P,   P = pinv(X'X),   s_g = X_g' e_g,
    c = G/(G-1) * (n-1)/(n-k),

with n rows, G clusters and k regressors that are not identically zero in
the group.  The rows are read once: they are reduced to X_g'X_g and X_g'y_g on
one row per cluster.  These add up to the sums that give b, and the scores
follow from them without residuals, s_g = X_g'y_g - X_g'X_g b.  The k x k
algebra runs in a pandas function on one aggregated row per group, so its cost
depends on the number of groups and regressors, never on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.session import cut_lineage, maybe_broadcast


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _sym(row, prefix: str, k: int) -> np.ndarray:
    m = np.zeros((k, k))
    for i, j in _pairs(k):
        m[i, j] = m[j, i] = float(row[f"{prefix}{i}_{j}"])
    return m


def normal_sums(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: rows ``_n``, X'X as ``_xx{i}_{j}`` (i <= j) and X'y as ``_xy{i}``."""
    k = len(xs)
    x = [F.col(c).cast("double") for c in xs]
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(x[i] * x[j]).alias(f"_xx{i}_{j}") for i, j in _pairs(k)],
        *[F.sum(x[i] * F.col(y).cast("double")).alias(f"_xy{i}") for i in range(k)],
    )


def _key_fields(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [T.StructField(c, types[c]) for c in by]


def _solved(sums: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """``sums`` (one row per group) with the coefficients ``_b0``..``_b{k-1}``."""
    schema = T.StructType([*sums.schema.fields, *[T.StructField(f"_b{i}", T.DoubleType()) for i in range(k)]])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.copy()
        bs = []
        for _, row in pdf.iterrows():
            xty = np.array([float(row[f"_xy{i}"]) for i in range(k)])
            bs.append(np.linalg.pinv(_sym(row, "_xx", k)) @ xty)
        for i in range(k):
            out[f"_b{i}"] = [float(b[i]) for b in bs]
        return out

    return sums.groupBy(*by).applyInPandas(solve, schema)


def grouped_ols(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Coefficients per group in wide form: ``by``..., ``_b0``..``_b{k-1}``,
    plus the normal sums they came from."""
    return _solved(normal_sums(df, y, xs, by), by, len(xs))


def _sandwich_sums(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], cluster: str) -> DataFrame:
    """One row per group with the fit (``_b*``), X'X (``_xx*``), rows
    ``_n``, clusters ``_g`` and the score products ``_ss*``."""
    by, xs = list(by), list(xs)
    k = len(xs)
    # One row per cluster, read twice: for the totals and for the scores.
    clusters = cut_lineage(normal_sums(df, y, xs, [*by, cluster]))
    names = ["_n", *[f"_xx{i}_{j}" for i, j in _pairs(k)], *[f"_xy{i}" for i in range(k)]]
    fit = cut_lineage(_solved(clusters.groupBy(*by).agg(*[F.sum(c).alias(c) for c in names]), by, k))

    # A group's key repeats over all its clusters, so its coefficients are sent to them.
    own = maybe_broadcast(fit.select(*by, *[f"_b{i}" for i in range(k)]), fit.count() * (64 + 8 * k))
    fitted = lambda i: sum((F.col(f"_xx{min(i, j)}_{max(i, j)}") * F.col(f"_b{j}") for j in range(k)), F.lit(0.0))
    scores = clusters.join(own, by).select(*by, *[(F.col(f"_xy{i}") - fitted(i)).alias(f"_s{i}") for i in range(k)])
    meat = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_g"),
        *[F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"_ss{i}_{j}") for i, j in _pairs(k)],
    )
    return fit.join(meat, by)


def _covariance(row, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, the clustered covariance and the observed-regressor mask of one group row."""
    xx = _sym(row, "_xx", k)
    p = np.linalg.pinv(xx)
    observed = np.diag(xx) != 0
    n, g, kk = float(row["_n"]), float(row["_g"]), int(observed.sum())
    c = g / (g - 1) * (n - 1) / (n - kk) if g > 1 and n > kk else np.nan
    b = np.array([float(row[f"_b{i}"]) for i in range(k)])
    return b, c * p @ _sym(row, "_ss", k) @ p, observed


def clustered_ols(
    df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], cluster: str, terms: Sequence | None = None
) -> DataFrame:
    """Long-form estimates per group and regressor: ``by``..., ``term``,
    ``coef``, ``se``, ``observed`` (the regressor is not all zero in the
    group).  ``terms`` names the regressors in the output (default: ``xs``)."""
    by, xs = list(by), list(xs)
    terms = list(terms) if terms is not None else xs
    k = len(xs)
    joined = _sandwich_sums(df, y, xs, by, cluster)
    term_type = T.IntegerType() if all(isinstance(t, int) for t in terms) else T.StringType()
    schema = T.StructType(
        [*_key_fields(df, by), T.StructField("term", term_type), T.StructField("coef", T.DoubleType()),
         T.StructField("se", T.DoubleType()), T.StructField("observed", T.BooleanType())]
    )

    def sandwich(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, row in pdf.iterrows():
            b, v, observed = _covariance(row, k)
            for i in range(k):
                rows.append({**{c: row[c] for c in by}, "term": terms[i], "coef": float(b[i]),
                             "se": float(np.sqrt(v[i, i])) if v[i, i] >= 0 else np.nan,
                             "observed": bool(observed[i])})
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return joined.groupBy(*by).applyInPandas(sandwich, schema)


def clustered_wald(
    df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], cluster: str, tested: Sequence[int]
) -> DataFrame:
    """Joint test, per group, that the coefficients of the regressors at
    positions ``tested`` are all zero, with the clustered covariance.

    Regressors all zero in a group are left out of its test.  Columns:
    ``by``..., ``terms`` (regressors tested), ``wald`` (b' V^-1 b),
    ``f_stat`` (wald / terms), ``df_num``, ``df_den`` (clusters - 1) and
    ``p_value`` (upper F tail).
    """
    from sylvan.functions.stats import f_upper_p

    by, xs, tested = list(by), list(xs), list(tested)
    k = len(xs)
    joined = _sandwich_sums(df, y, xs, by, cluster)
    schema = T.StructType(
        [*_key_fields(df, by), T.StructField("terms", T.IntegerType()), T.StructField("wald", T.DoubleType()),
         T.StructField("f_stat", T.DoubleType()), T.StructField("df_num", T.IntegerType()),
         T.StructField("df_den", T.IntegerType()), T.StructField("p_value", T.DoubleType())]
    )

    def wald(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, row in pdf.iterrows():
            b, v, observed = _covariance(row, k)
            idx = [i for i in tested if observed[i]]
            q, g = len(idx), int(row["_g"])
            w = f = p = None
            if q and np.all(np.isfinite(v[np.ix_(idx, idx)])):
                w = float(b[idx] @ np.linalg.pinv(v[np.ix_(idx, idx)]) @ b[idx])
                f = w / q
                p = f_upper_p(f, q, g - 1) if g > 1 else None
            rows.append({**{c: row[c] for c in by}, "terms": q, "wald": w, "f_stat": f, "df_num": q,
                         "df_den": g - 1, "p_value": p})
        return pd.DataFrame(rows, columns=[fl.name for fl in schema.fields])

    return joined.groupBy(*by).applyInPandas(wald, schema)
