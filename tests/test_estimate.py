"""Event-study estimator against hand-worked and brute-force answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.operators import estimate as E

# Five units, 2006-2009; A and B first treated in 2008, C in 2009, D and E never.
GOLDEN = {
    "A": (2008, [1, 0, 1, 1]),
    "B": (2008, [0, 0, 0, 1]),
    "C": (2009, [1, 1, 0, 0]),
    "D": (None, [0, 1, 1, 0]),
    "E": (None, [1, 1, 0, 1]),
}
YEARS = [2006, 2007, 2008, 2009]


def golden_panel(spark, units=GOLDEN, years=YEARS, cat="ROBBERY"):
    rows = []
    for u, (first, ys) in units.items():
        for yr, y in zip(years, ys):
            rel = None if first is None else yr - first
            rows.append((u, yr, cat, int(y), first, 0 if first is None else 1, rel,
                         None if rel is None else max(-4, min(8, rel))))
    return spark.createDataFrame(
        rows,
        "GEOID string, year int, OFNS_DESC string, crime_count bigint, first_planting_year int, "
        "ever_treated int, rel_year int, rel_year_binned int",
    ).withColumn("log_crime", F.log1p(F.col("crime_count").cast("double")))


def test_golden_event_study(spark):
    est = E.event_study(golden_panel(spark)).orderBy("rel_year").collect()
    got = {r["rel_year"]: (r["coef"], r["se"]) for r in est}
    want = {
        -3: (0.2666666667, 0.0),
        -2: (0.2111111111, 0.1723565784),
        -1: (0.0, 0.0),
        0: (0.0888888889, 0.4560126433),
        1: (0.7833333333, 0.2538762001),
    }
    assert set(got) == set(want)
    for k, (c, s) in want.items():
        assert got[k][0] == pytest.approx(c, abs=1e-9)
        assert got[k][1] == pytest.approx(s, abs=1e-9)


def _matrix_event_study(units, years, two_way=False):
    """Brute force: dense dummies, pseudo-inverse and a per-cluster loop."""
    rows = []
    for u, (first, ys) in units.items():
        for yr, y in zip(years, ys):
            rel = None if first is None else yr - first
            rows.append((u, yr, float(y > 0), first is not None, rel, None if rel is None else max(-4, min(8, rel))))
    untreated = [r for r in rows if (not r[3]) or r[4] is None or r[4] < 0]
    if two_way:
        us = sorted({r[0] for r in untreated})
        ts = sorted({r[1] for r in untreated})
        X = np.zeros((len(untreated), 1 + len(us) + len(ts)))
        for i, r in enumerate(untreated):
            X[i, 0] = 1
            X[i, 1 + us.index(r[0])] = 1
            X[i, 1 + len(us) + ts.index(r[1])] = 1
        yv = np.array([r[2] for r in untreated])
        fit = X @ np.linalg.pinv(X) @ yv
        # decompose fitted values: re-fit with the weighted zero-sum constraints
        a = {u: 0.0 for u in us}
        b = {t: 0.0 for t in ts}
        for _ in range(5000):
            for u in us:
                rs = [(r, f) for r, f in zip(untreated, fit) if r[0] == u]
                a[u] = np.mean([f - b[r[1]] for r, f in rs])
            for t in ts:
                rs = [(r, f) for r, f in zip(untreated, fit) if r[1] == t]
                b[t] = np.mean([f - a[r[0]] for r, f in rs])
        abar = np.mean([a[r[0]] for r in untreated])
        bbar = np.mean([b[r[1]] for r in untreated])
        mu = abar + bbar
        a = {k: v - abar for k, v in a.items()}
        b = {k: v - bbar for k, v in b.items()}
    else:
        mu = np.mean([r[2] for r in untreated])
        a = {u: np.mean([r[2] for r in untreated if r[0] == u]) - mu for u in {r[0] for r in untreated}}
        b = {t: np.mean([r[2] for r in untreated if r[1] == t]) - mu for t in {r[1] for r in untreated}}
    treated = [r for r in rows if r[3]]
    yt = np.array([r[2] - a.get(r[0], 0) - b.get(r[1], 0) - mu for r in treated])
    bins = sorted({r[5] for r in treated if r[5] != -1})
    X = np.array([[1.0 if r[5] == k else 0.0 for k in bins] for r in treated])
    inv = np.linalg.pinv(X.T @ X)
    beta = inv @ X.T @ yt
    e = yt - X @ beta
    meat = np.zeros((len(bins), len(bins)))
    cl = np.array([r[0] for r in treated])
    for g in np.unique(cl):
        s = X[cl == g].T @ e[cl == g]
        meat += np.outer(s, s)
    n, k = X.shape
    G = len(np.unique(cl))
    V = G / (G - 1) * (n - 1) / (n - k) * inv @ meat @ inv
    return dict(zip(bins, zip(beta, np.sqrt(np.diag(V)))))


def random_units(seed, n_units=12, years=range(2006, 2014)):
    rng = np.random.default_rng(seed)
    years = list(years)
    units = {}
    for i in range(n_units):
        first = None if rng.random() < 0.35 else int(rng.integers(2005, 2015))
        units[f"U{i:02d}"] = (first, [int(v) for v in rng.integers(0, 3, len(years))])
    # at least two treated units with pre-periods
    units["T0"] = (2009, [int(v) for v in rng.integers(0, 2, len(years))])
    units["T1"] = (2010, [int(v) for v in rng.integers(0, 2, len(years))])
    units["N0"] = (None, [int(v) for v in rng.integers(0, 2, len(years))])
    return units, years


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_matrix_form(spark, seed):
    units, years = random_units(seed)
    want = _matrix_event_study(units, years)
    got = {r["rel_year"]: (r["coef"], r["se"]) for r in E.event_study(golden_panel(spark, units, years)).collect()}
    for k, (c, s) in want.items():
        assert got[k][0] == pytest.approx(c, abs=1e-9)
        assert got[k][1] == pytest.approx(s, abs=1e-9)


def test_two_way_first_stage_golden(spark):
    got = {r["rel_year"]: r["coef"] for r in E.event_study(golden_panel(spark), first_stage="two_way").collect()}
    assert got[0] == pytest.approx(1 / 3, abs=1e-9)


@pytest.mark.parametrize("seed", [4, 5])
def test_two_way_matches_least_squares(spark, seed):
    units, years = random_units(seed)
    want = _matrix_event_study(units, years, two_way=True)
    got = {r["rel_year"]: (r["coef"], r["se"]) for r in
           E.event_study(golden_panel(spark, units, years), first_stage="two_way").collect()}
    for k, (c, s) in want.items():
        assert got[k][0] == pytest.approx(c, abs=1e-6)
        assert got[k][1] == pytest.approx(s, abs=1e-6)


def test_no_python_in_plan(spark):
    plan = E.event_study(golden_panel(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_general_least_squares_matches_closed_form(spark):
    from test_resample import made_up_units, small_panel

    for panel in (golden_panel(spark), small_panel(spark, made_up_units())):
        closed = {r["rel_year"]: r for r in E.event_study(panel).collect()}
        ols = {r["rel_year"]: r for r in E.event_study_ols(panel).collect()}
        assert set(closed) == set(ols)
        for k, r in closed.items():
            assert ols[k]["coef"] == pytest.approx(r["coef"], abs=1e-10)
            assert ols[k]["se"] == pytest.approx(r["se"], abs=1e-10)


def test_least_squares_with_related_regressors(spark):
    """Overlapping and collinear regressors against dense matrices, per group."""
    from sylvan.operators.regression import clustered_ols

    rng = np.random.default_rng(4)
    rows = []
    for group, size in (("a", 300), ("b", 90)):
        for i in range(size):
            x = rng.normal(size=2)
            rows.append((group, f"u{i % 17}", float(x[0]), float(x[1]), float(x[0] - x[1]), float(2 * x[0] + rng.normal())))
    df = spark.createDataFrame(rows, "grp string, unit string, x0 double, x1 double, x2 double, y double")
    got = {(r.grp, r.term): (r.coef, r.se) for r in clustered_ols(df, "y", ["x0", "x1", "x2"], ["grp"], "unit").collect()}
    for group in "ab":
        own = [r for r in rows if r[0] == group]
        X, y = np.array([r[2:5] for r in own]), np.array([r[5] for r in own])
        p = np.linalg.pinv(X.T @ X)
        b = p @ X.T @ y
        e = y - X @ b
        units = sorted({r[1] for r in own})
        s = np.array([sum(X[i] * e[i] for i, r in enumerate(own) if r[1] == u) for u in units])
        n, g = len(own), len(units)
        v = g / (g - 1) * (n - 1) / (n - 3) * p @ s.T @ s @ p
        for i in range(3):
            assert got[group, f"x{i}"] == pytest.approx((b[i], v[i, i] ** 0.5), abs=1e-9)


def test_attach_group_means_brute_force(spark):
    panel = E.with_outcome(golden_panel(spark))
    got = {(r.GEOID, r.year): (r.unit_mean, r.period_mean, r.overall_mean)
           for r in E.attach_group_means(panel).collect()}
    rows = [(u, yr, float(y > 0)) for u, (first, ys) in GOLDEN.items() for yr, y in zip(YEARS, ys)
            if first is None or yr < first]
    assert set(got) == {(u, yr) for u, yr, _ in rows}
    overall = np.mean([y for *_, y in rows])
    for u, yr, _ in rows:
        um = np.mean([y for uu, _, y in rows if uu == u])
        pm = np.mean([y for _, yy, y in rows if yy == yr])
        assert got[(u, yr)] == (pytest.approx(um), pytest.approx(pm), pytest.approx(overall))


def test_f_tail_matches_t_tail():
    from sylvan.functions.stats import f_upper_p, t_two_sided_p

    for t, d in [(0.3, 4.0), (1.7, 11.0), (2.5, 30.5), (4.0, 2.0)]:
        assert f_upper_p(t * t, 1.0, d) == pytest.approx(t_two_sided_p(t, d), rel=1e-10)
    # P(F(2, 2) > f) = 1 / (1 + f)
    assert f_upper_p(3.0, 2.0, 2.0) == pytest.approx(0.25, rel=1e-10)


def test_pretrend_wald_brute_force(spark):
    from test_resample import made_up_units, small_panel

    from sylvan.functions.stats import f_upper_p

    panel = small_panel(spark, made_up_units())
    got = E.pretrend_test(panel).collect()
    assert len(got) == 1
    r = E.residualized_outcomes(panel).filter(F.col("ever_treated") == 1).collect()
    bins = sorted({x.rel_year_binned for x in r if x.rel_year_binned != -1})
    X = np.array([[1.0 if x.rel_year_binned == b else 0.0 for b in bins] for x in r])
    y = np.array([x.resid for x in r])
    units = [x.GEOID for x in r]
    p = np.linalg.pinv(X.T @ X)
    b = p @ X.T @ y
    e = y - X @ b
    meat = np.zeros((len(bins), len(bins)))
    for u in set(units):
        m = np.array([g == u for g in units])
        s = X[m].T @ e[m]
        meat += np.outer(s, s)
    n, g, k = len(y), len(set(units)), len(bins)
    v = g / (g - 1) * (n - 1) / (n - k) * p @ meat @ p
    idx = [i for i, bb in enumerate(bins) if bb < 0]
    w = b[idx] @ np.linalg.pinv(v[np.ix_(idx, idx)]) @ b[idx]
    row = got[0]
    assert row.terms == len(idx) and row.df_den == g - 1
    assert row.wald == pytest.approx(w, rel=1e-8)
    assert row.p_value == pytest.approx(f_upper_p(w / len(idx), len(idx), g - 1), rel=1e-8)
