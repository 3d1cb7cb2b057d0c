"""Placebo timings and the tract bootstrap against brute-force versions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.operators import estimate as E
from sylvan.operators import resample as R

YEARS = list(range(2006, 2012))


def small_panel(spark, units):
    """Panel rows for ``units``: id -> (first year or None, outcome per year)."""
    rows = []
    for u, (first, ys) in units.items():
        for yr, y in zip(YEARS, ys):
            rel = None if first is None else yr - first
            rows.append((u, yr, "ROBBERY", int(y), first, 0 if first is None else 1, rel,
                         None if rel is None else max(-4, min(8, rel))))
    return spark.createDataFrame(
        rows,
        "GEOID string, year int, OFNS_DESC string, crime_count bigint, first_planting_year int, "
        "ever_treated int, rel_year int, rel_year_binned int",
    ).withColumn("log_crime", F.log1p(F.col("crime_count").cast("double")))


def made_up_units(n=14, seed=3):
    """Invented units: outcomes drawn at random, a mix of cohorts, some never
    treated, one with no crime at all and one treated in the first year."""
    rng = np.random.default_rng(seed)
    firsts = [2008, 2008, 2009, 2010, 2006, None, None, None, 2011, 2009, None, 2007, None, 2010][:n]
    units = {}
    for i, f in enumerate(firsts):
        ys = rng.integers(0, 3, len(YEARS)).tolist()
        if i == 5:
            ys = [0] * len(YEARS)
        units[f"U{i:02d}"] = (f, ys)
    return units


def tract_table(spark, units):
    return spark.createDataFrame([(u, f) for u, (f, _) in units.items()], "GEOID string, first_planting_year int")


@pytest.mark.parametrize("per_bucket", [3, 1000])
def test_random_ranks_are_permutations(spark, per_bucket):
    items = R.with_replicates(spark.range(0, 40).selectExpr("cast(id as string) as k"), 1, 5)
    ranks = R.random_ranks(items, "k", seed=9, items_count=40, rows_per_bucket=per_bucket).collect()
    by_rep = {}
    for r in ranks:
        by_rep.setdefault(r["replicate"], []).append(r["_rank"])
    assert sorted(by_rep) == [1, 2, 3, 4, 5]
    for v in by_rep.values():
        assert sorted(v) == list(range(40))
    orders = {tuple(sorted((r["_rank"], r["k"]) for r in ranks if r["replicate"] == rep)) for rep in by_rep}
    assert len(orders) > 1


def test_permutation_keeps_cohort_sizes(spark):
    units = made_up_units()
    assigned = R.permuted_first_years(tract_table(spark, units), 20, seed=5, tracts_count=len(units)).collect()
    want = Counter(f for f, _ in units.values())
    per_rep = {}
    for r in assigned:
        per_rep.setdefault(r["replicate"], []).append((r["GEOID"], r["first_planting_year"]))
    assert sorted(per_rep) == list(range(1, 21))
    for rows in per_rep.values():
        assert sorted(g for g, _ in rows) == sorted(units)
        assert Counter(f for _, f in rows) == want
    assert len({tuple(sorted(rows)) for rows in per_rep.values()}) > 1


def test_placebo_equals_event_study_on_reassigned_panel(spark):
    units = made_up_units()
    panel = small_panel(spark, units)
    tracts = tract_table(spark, units)
    placebo = R.placebo_event_study(panel, tracts, replicates=3, seed=11).collect()
    assigned = R.permuted_first_years(tracts, 3, seed=11, tracts_count=len(units)).collect()
    for rep in (1, 2, 3):
        firsts = {r["GEOID"]: r["first_planting_year"] for r in assigned if r["replicate"] == rep}
        moved = {u: (firsts[u], ys) for u, (_, ys) in units.items()}
        want = {r["rel_year"]: r["coef"] for r in E.event_study(small_panel(spark, moved)).collect()
                if r["rel_year"] != -1}
        got = {r["rel_year"]: r["coef"] for r in placebo if r["replicate"] == rep}
        assert set(got) == set(want)
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_bootstrap_weights_draw_n_tracts(spark):
    units = made_up_units()
    w = R.bootstrap_weights(tract_table(spark, units).select("GEOID"), 30, seed=2, tracts_count=len(units)).collect()
    totals = Counter()
    for r in w:
        assert r["GEOID"] in units and r["w"] >= 1 and r["w"] == int(r["w"])
        totals[r["replicate"]] += r["w"]
    assert sorted(totals) == list(range(1, 31))
    assert set(totals.values()) == {len(units)}


def test_weighted_replicate_equals_duplicated_tracts(spark):
    """A tract drawn w times must count as w separate clusters."""
    units = made_up_units()
    panel = small_panel(spark, units)
    weights = R.bootstrap_weights(tract_table(spark, units).select("GEOID"), 4, seed=8, tracts_count=len(units))
    reps = R.bootstrap_replicates(panel, weights).collect()
    for rep in (1, 2, 3, 4):
        drawn = {r["GEOID"]: int(r["w"]) for r in weights.collect() if r["replicate"] == rep}
        copies = {f"{u}#{i}": units[u] for u, w in drawn.items() for i in range(w)}
        want = {r["rel_year"]: r["coef"] for r in E.event_study(small_panel(spark, copies)).collect()
                if r["rel_year"] != -1}
        got = {r["rel_year"]: r["coef"] for r in reps if r["replicate"] == rep}
        assert set(got) == set(want)
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_bootstrap_summary_shape(spark):
    units = made_up_units()
    out = R.cluster_bootstrap_event_study(small_panel(spark, units), tract_table(spark, units).select("GEOID"),
                                          replicates=25, seed=4).collect()
    full = {r["rel_year"]: r["coef"] for r in E.event_study(small_panel(spark, units)).collect()}
    assert {r["rel_year"] for r in out} == set(full)
    for r in out:
        assert r["coef"] == pytest.approx(full[r["rel_year"]], abs=1e-12)
        if r["rel_year"] == -1:
            assert (r["boot_se"], r["replicates"]) == (0.0, 25)
        else:
            assert 1 <= r["replicates"] <= 25
            assert r["ci_low"] <= r["coef"] <= r["ci_high"]
