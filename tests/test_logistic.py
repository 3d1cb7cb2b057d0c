"""The distributed logistic fit against a dense one."""

import numpy as np
import pytest

from sylvan.operators.logistic import logistic_by_period


def made_up_rows(n=600):
    random = np.random.default_rng(5)
    x = random.normal(size=(n, 2)) * [3.0, 20_000.0] + [1.0, 50_000.0]
    year = random.integers(2007, 2012, n)
    chance = 1 / (1 + np.exp(-(0.4 * x[:, 0] - 0.00003 * x[:, 1] + 0.3 * (year - 2009))))
    y = (random.random(n) < chance).astype(int)
    y[year == 2011] = 1  # a year without a choice
    return x, year, y


def as_table(spark, x, year, y):
    rows = [(int(a), int(t), *map(float, v)) for a, t, v in zip(y, year, x)]
    return spark.createDataFrame(rows, "y int, year int, a double, b double").repartition(3)


def test_equals_dense_newton(spark):
    x, year, y = made_up_rows()
    found = {r.term: (r.coef, r.se) for r in logistic_by_period(as_table(spark, x, year, y), "y", ["a", "b"]).collect()}
    keep = year != 2011
    x, year, y = x[keep], year[keep], y[keep]
    x = np.hstack([(x - x.mean(0)) / x.std(0, ddof=1), year[:, None] == np.unique(year)[None, :]])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (p * (1 - p))[:, None])
        b += np.linalg.solve(information, x.T @ (y - p))
    se = np.sqrt(np.diag(np.linalg.inv(information)))
    assert found == {t: (pytest.approx(b[i], rel=1e-7), pytest.approx(se[i], rel=1e-7)) for i, t in enumerate("ab")}


def test_without_a_maximum(spark):
    x, year, y = made_up_rows(80)
    told = np.column_stack([np.where(y == 1, 5.0, 1.0) + x[:, 0] / 1000, x[:, 1]])
    twice = np.column_stack([x[:, 0], 7 * x[:, 0]])
    constant = np.column_stack([x[:, 0], np.full(len(x), 0.1)])
    for odd in (told, twice, constant):
        assert {r[1:] for r in logistic_by_period(as_table(spark, odd, year, y), "y", ["a", "b"]).collect()} == {(None, None)}
    empty = as_table(spark, x, year, y).limit(0)
    assert [tuple(r) for r in logistic_by_period(empty, "y", ["a", "b"]).collect()] == [("a", None, None), ("b", None, None)]
