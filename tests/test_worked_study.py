"""A study small enough to work out by hand, through every named job.

Five square land tracts, a tract of water, a few planted blocks and complaints,
all made up.  The expected rows follow from the rules in plain Python.
"""

import datetime
import math
import os
import statistics
import tempfile

import numpy as np
import pytest

from sylvan.config import DEFAULT_CONFIG as CONFIG
from sylvan.operators.targeting import tract_years_at_risk
from sylvan.plans import queries as Q
from sylvan.plans.study import Study
from sylvan.sources.tables import SCHEMAS, SURVEY_BATCH1_CODES, SURVEY_BATCH2_CODES

# Tract, its western edge and the year it was first planted in.
A, B, C, D, E = "36061000100", "36061000200", "36005000300", "36047000400", "36081000500"
WEST = {A: -73.95, B: -73.94, C: -73.93, D: -73.92, E: -73.91}
BOROUGH = {A: "Manhattan", B: "Manhattan", C: "Bronx", D: "Brooklyn", E: "Queens"}
FIRST = {A: 2007, C: 2010, E: 2012}
BLOCKS = {A: 2, B: 0, C: 1, D: 0, E: 1}
WATER = "36085000900"
# Complaints that count: (tract, year, category): rows.
ROBBERY, BURGLARY = "ROBBERY", "BURGLARY"
COUNTS = {
    (A, 2006, ROBBERY): 3, (A, 2008, ROBBERY): 1, (A, 2013, ROBBERY): 2, (B, 2006, ROBBERY): 1, (B, 2010, ROBBERY): 4,
    (C, 2007, ROBBERY): 2, (C, 2011, ROBBERY): 1, (C, 2012, ROBBERY): 1, (D, 2012, ROBBERY): 5, (E, 2013, ROBBERY): 1,
    (E, 2019, ROBBERY): 1, (A, 2010, BURGLARY): 1, (D, 2006, BURGLARY): 2,
}
PANEL = [(g, y, k) for g in WEST for y in CONFIG.years for k in CONFIG.categories]


PREMISES = [" Street ", "BAR", None, "\t", "STREET"]


def reported(i, date):
    """Same day, on the third of the next year, before the offence, or no date."""
    return [date, f"1/3/{int(date[-4:]) + 1}" if date else "1/3/2020", "1/1/2003", "2019-01-01"][i % 4]


def event_time(tract, year):
    return year - FIRST[tract] if tract in FIRST else None


def binned(tract, year):
    e = event_time(tract, year)
    return None if e is None else max(-4, min(8, e))


def square(west, south=40.70):
    ring = [(west, south), (west + 0.01, south), (west + 0.01, south + 0.01), (west, south + 0.01), (west, south)]
    return ("Polygon", [[ring]])


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="sylvan-worked-")

    def save(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(out, f"{name}.parquet"))

    save("tracts", [
        *[(g, g[2:5], None if g == E else 5000, None, square(w)) for g, w in WEST.items()],
        (WATER, "085", 0, 900, square(-73.90)), (WATER, "085", 70, 900, square(-73.90, 40.71)),
    ])
    middle = lambda g: (WEST[g] + 0.005, 40.705)
    point = lambda x, y: ("Point", [[[(x, y)]]])
    save("plantings", [
        (1, "08-09", "Manhattan", 4, point(*middle(A))), (2, "07-08", None, None, point(*middle(A))),
        (3, "FY10-11", "BRONX", 1, point(*middle(C))), (4, "05-06", "Brooklyn", 9, point(*middle(D))),
        (5, "12-13", "Queens", 2, point(-73.90 + 0.001, 40.705)),  # in the water, nearest to the last tract
        (6, "TBD", "Queens", 2, point(*middle(B))), (7, "09-10", "Queens", 2, None),
    ])
    rows = [("%02d/15/%d" % (1 + i % 12, y), k, *middle(g)) for (g, y, k), n in COUNTS.items() for i in range(n)]
    x, y = middle(B)
    rows += [
        ("06/01/2010", "robbery", x, y), ("06/01/2010", None, x, y), ("13/45/2010", ROBBERY, x, y), (None, ROBBERY, x, y),
        ("06/01/2005", ROBBERY, x, y), ("06/01/2010", ROBBERY, None, None), ("06/01/2010", ROBBERY, 0.0, 0.0),
        ("06/01/2010", ROBBERY, -73.899, 40.705), ("06/01/2010", ROBBERY, -73.5, 40.9), ("06/01/2010", "HARASSMENT", x, y),
    ]
    save("complaints", [
        (i, date, "12:00:00", reported(i, date), kind, "FELONY", "QUEENS", PREMISES[i % 5], None, lat, lon)
        for i, (date, kind, lon, lat) in enumerate(rows)
    ])
    shares = {"B19013_001E": "50000", "B17001_002E": "20", "B17001_001E": "100", "B02001_002E": "500", "B02001_003E": "250",
              "B03002_012E": "100", "B01001_001E": "1000", "B01003_001E": "1100", "B15002_001E": "400"}
    first = {g: dict.fromkeys(SURVEY_BATCH1_CODES, "10") | shares for g in (A, B, C, D, E, "36005999999")}
    jobless = {f"B23001_{first + 7 * j:03}E" for first in (8, 94) for j in range(10)}
    second = {g: {c: "1" if c in jobless else "10" for c in SURVEY_BATCH2_CODES} for g in (A, B, C, D)}
    first[B] |= {"B19013_001E": "-666666666", "B17001_001E": "0", "B15002_015E": None, "B02001_002E": "N/A"}
    first[C] |= {"B19013_001E": "70000", "B17001_002E": "50"}
    first[D] |= {"B19013_001E": "30000", "B17001_002E": "40"}
    first[E] |= {"B19013_001E": "90000"}
    second[C]["B23001_008E"] = None
    for name, batch, codes in (("acs_batch1", first, SURVEY_BATCH1_CODES), ("acs_batch2", second, SURVEY_BATCH2_CODES)):
        keys = {"state": lambda g: g[:2], "county": lambda g: g[2:5], "tract": lambda g: g[5:]}
        save(name, [tuple(keys[f](g) if f in keys else v[f] for f in SCHEMAS[name].names) for g, v in batch.items()])
    return out


@pytest.fixture(scope="module")
def ask(spark, folder):
    """Rows of a named job; all jobs share one study."""
    study, own = Study(spark, folder), Q._study
    Q._study = lambda *_: study
    yield lambda job: [tuple(r) for r in getattr(Q, job)(spark, folder).collect()]
    Q._study = own


def close(found, expected):
    """Whether rows agree in any order, floats within 1e-9."""
    key = lambda r: tuple((v is not None, str(v)) for v in r if not isinstance(v, float))
    found, expected = sorted(found, key=key), sorted(expected, key=key)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a == pytest.approx(b, abs=1e-9, nan_ok=True) if all(v is not None for v in (*a, *b)) else all(
            x == y or (isinstance(x, float) and isinstance(y, float) and x == pytest.approx(y, abs=1e-9)) for x, y in zip(a, b)), (a, b)


def test_rules_of_the_raw_tables(ask):
    assert {(r[0], r[2]) for r in ask("ingest_tracts")} == set(BOROUGH.items())
    kept = ask("ingest_complaints")
    assert len(kept) == sum(COUNTS.values()) + 2  # two lie in no land tract
    assert {r[2] for r in kept} == {ROBBERY, BURGLARY} and {r[1] for r in kept} <= set(CONFIG.years)
    assert ask("complaint_rejections") == [
        ("category", 3), ("date", 2), ("year", 1), ("coordinates", 2), ("no_tract", 2), ("kept", sum(COUNTS.values()))]
    assert {(r[0], r[2]): r[3] for r in ask("site_tract_assignment")} == {
        (1, 2008): "within", (2, 2007): "within", (3, 2010): "within", (5, 2012): "nearest"}
    assert dict(r[:2] for r in ask("crime_category_labels")) == {
        "ROBBERY": "Robbery", "BURGLARY": "Burglary", "robbery": "robbery", "HARASSMENT": "HARASSMENT"}


def test_treatment_timing(ask):
    assert set(ask("tract_first_planting")) == {(g, y, 1) for g, y in FIRST.items()}
    assert set(ask("event_time_columns")) == {
        (g, y, FIRST.get(g), event_time(g, y), binned(g, y), FIRST.get(g, 0)) for g in WEST for y in CONFIG.years}
    assert set(ask("rollout")) == set(ask("approx_rollout")) == {("Manhattan", 2007, 1), ("Bronx", 2010, 1), ("Queens", 2012, 1)}
    layer = {r[0]: r[2:] for r in ask("treatment_timing_layer")}
    assert layer == {g: (1, FIRST[g], str(FIRST[g])) if g in FIRST else (0, None, "Never treated") for g in WEST}
    close([(r[0], *r[2:]) for r in ask("intensity_layer")], [(g, n, math.log(1 + n) if n else None) for g, n in BLOCKS.items()])


def test_panel_tables(ask):
    panel = {r[:3]: r for r in ((r[0], r[1], r[2], *r[3:]) for r in ask("build_panel"))}
    assert set(panel) == set(PANEL)
    for g, y, k in PANEL:
        n = COUNTS.get((g, y, k), 0)
        assert panel[g, y, k][3:11] == (n, BOROUGH[g], FIRST.get(g), int(g in FIRST), event_time(g, y), binned(g, y), FIRST.get(g, 0), f"{BOROUGH[g]}_{y}")
        assert panel[g, y, k][11] == pytest.approx(math.log(1 + n))
    totals, sizes, trends, cohorts = {}, {}, {}, {}
    for g, y, k in PANEL:
        n = COUNTS.get((g, y, k), 0)
        totals[BOROUGH[g], y, k] = totals.get((BOROUGH[g], y, k), 0) + n
        trends.setdefault((k, y, int(g in FIRST)), []).append(n)
        if g in FIRST:
            sizes.setdefault((k, binned(g, y)), []).append((g, n))
            cohorts.setdefault((k, FIRST[g], event_time(g, y)), []).append(n)
    share = lambda ns: sum(n > 0 for n in ns) / len(ns)
    assert set(ask("borough_year_totals")) == {(f"{b}_{y}", b, y, k, n) for (b, y, k), n in totals.items()}
    assert set(ask("event_bin_sizes")) == {
        (*key, len(v), len({g for g, _ in v}), sum(n > 0 for _, n in v)) for key, v in sizes.items()}
    close(ask("treated_control_trends"), [
        (*key, len(v), share(v), sum(math.log(1 + n) for n in v) / len(v)) for key, v in trends.items()])
    close(ask("cohort_event_means"), [(*key, len(v), share(v)) for key, v in cohorts.items()])


def fitted(outcome, tracts=tuple(WEST)):
    """The two-stage study of each category with dense matrices.

    Returns {category: (bins, coefficients, errors, scores, residual rows)}.
    """
    out = {}
    for k in CONFIG.categories:
        y = {(g, t): outcome(COUNTS.get((g, t, k), 0)) for g in tracts for t in CONFIG.years}
        clean = [c for c in y if c[0] not in FIRST or event_time(*c) < 0]
        mean = lambda cells: sum(y[c] for c in cells) / len(cells) if cells else None
        overall = mean(clean)
        unit = {g: mean([c for c in clean if c[0] == g]) for g in tracts}
        year = {t: mean([c for c in clean if c[1] == t]) for t in CONFIG.years}
        effect = lambda m: 0.0 if m is None or overall is None else m - overall
        rest = {c: y[c] - effect(unit[c[0]]) - effect(year[c[1]]) - (overall or 0.0) for c in y}
        rows = [c for c in y if c[0] in FIRST]
        bins = sorted({binned(*c) for c in rows} - {-1})
        x = np.array([[float(binned(*c) == b) for b in bins] for c in rows])
        r = np.array([rest[c] for c in rows])
        inverse = np.linalg.pinv(x.T @ x)
        b = inverse @ x.T @ r
        e = r - x @ b
        units = sorted({c[0] for c in rows})
        scores = {g: sum(x[i] * e[i] for i, c in enumerate(rows) if c[0] == g) for g in units}
        n, g = len(rows), len(units)
        factor = g / (g - 1) * (n - 1) / (n - len(bins)) if g > 1 else math.nan
        v = factor * inverse @ sum(np.outer(s, s) for s in scores.values()) @ inverse
        out[k] = bins, b, np.sqrt(np.maximum(np.diag(v), 0)), scores, dict(zip(rows, zip(r, x @ b, e)))
    return out


def estimates(fit):
    for k, (bins, b, se, _, _) in fit.items():
        yield from ((k, int(t), c, s, c - 1.96 * s, c + 1.96 * s) for t, c, s in zip(bins, b.tolist(), se.tolist()))
        yield k, -1, 0.0, 0.0, 0.0, 0.0


def test_event_studies(ask):
    fit = fitted(lambda n: float(n > 0))
    want = list(estimates(fit))
    close(ask("event_study"), want)
    close(ask("event_study_ols"), want)
    close(ask("event_study_log_counts"), list(estimates(fitted(lambda n: math.log(1 + n)))))
    labels = {"FELONY ASSAULT": "Felony Assault", "ROBBERY": "Robbery", "BURGLARY": "Burglary", "PETIT LARCENY": "Petit Larceny",
              "GRAND LARCENY": "Grand Larceny", "GRAND LARCENY OF MOTOR VEHICLE": "Grand Larceny\nof Motor Vehicle"}
    close(ask("event_study_series"), [(k, labels[k], t, c, low, high, -4.5, -0.5) for k, t, c, _, low, high in want])
    report = {r[:2]: r[2:] for r in ask("post_treatment_report")}
    assert set(report) == {r[:2] for r in want if r[1] >= 0}
    for k, t, *values in want:
        if t >= 0:
            *texts, mark = report[k, t]
            assert all(abs(float(a) - v) <= 0.00005001 and len(a.split(".")[1]) == 4 for a, v in zip(texts, values))
            assert mark == ("*" if values[2] > 1e-12 or values[3] < -1e-12 else "") or abs(values[2]) < 1e-9 or abs(values[3]) < 1e-9
    assert {r[-1] for r in report.values()} == {"", "*"}


def test_second_stage_rows(ask):
    fit = fitted(lambda n: float(n > 0))
    close(ask("event_study_residuals"), [
        (g, t, k, binned(g, t), float(r), float(p), float(e)) for k, f in fit.items() for (g, t), (r, p, e) in f[4].items()])
    scores = {(r[0], r[1], r[2]): r[5] for r in ask("cluster_scores")}
    for k, (bins, _, _, by_tract, _) in fit.items():
        for g, s in by_tract.items():
            for b, value in zip(bins, s.tolist()):
                assert scores.get((k, g, b), 0.0) == pytest.approx(value, abs=1e-9)
    dummies = ask("event_time_dummies")
    bins = [b for b in range(-4, 9) if b != -1]
    assert set(dummies) == {(g, y, k, binned(g, y), *[int(binned(g, y) == b) for b in bins]) for g, y, k in PANEL if g in FIRST}


def test_boroughs_are_fitted_apart(ask):
    found = {r[:3]: r[3] for r in ask("event_study_by_borough")}
    fit = fitted(lambda n: float(n > 0), (A, B))
    assert {(r[0], r[1]) for r in found} == {(b, k) for b in BOROUGH.values() for k in CONFIG.categories}
    assert {r[2] for r in found if r[0] == "Brooklyn"} == {-1}  # nothing was planted there
    for k, t, coef, *_ in estimates(fit):
        assert found["Manhattan", k, t] == pytest.approx(coef, abs=1e-9)


def test_cohort_effects(ask):
    want = []
    y = lambda g, t, k: int((g, t, k) in COUNTS)
    for k in CONFIG.categories:
        for c in sorted(set(FIRST.values())):
            for t in CONFIG.years:
                if t == c - 1:
                    continue
                change = lambda tracts: [y(g, t, k) - y(g, c - 1, k) for g in tracts]
                own = change([g for g in WEST if FIRST.get(g) == c])
                rest = change([g for g in WEST if FIRST.get(g, 9999) > max(t, c)])
                # Every cohort is a single tract, so no variance is known.
                want.append((k, c, t, t - c, len(own), len(rest), statistics.mean(own) - statistics.mean(rest), None, None, None))
    close(ask("group_time_effects"), want)


def slope(rows):
    """Coefficient and clustered error of x in rows (tract, year, x, y) with
    dense dummies for tracts and years; None if these explain x."""
    tracts, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    d = np.array([[float(r[0] == g) for g in tracts] + [float(r[1] == t) for t in years] for r in rows])
    x, y = (np.array([float(r[i]) for r in rows]) for i in (2, 3))
    rest = lambda v: v - d @ np.linalg.lstsq(d, v, rcond=None)[0]
    x, y = rest(x), rest(y)
    if x @ x < 1e-9:
        return None, None, None, None
    b = x @ y / (x @ x)
    scores = [sum(x[i] * (y[i] - b * x[i]) for i, r in enumerate(rows) if r[0] == g) for g in tracts]
    se = math.sqrt(len(tracts) / (len(tracts) - 1) * sum(s * s for s in scores)) / (x @ x)
    return float(b), se, float(b - 1.96 * se), float(b + 1.96 * se)


def test_spillover_and_intensity(ask):
    order = list(WEST)  # neighbours share an edge
    next_to = {g: [order[j] for j in (i - 1, i + 1) if 0 <= j < len(order)] for i, g in enumerate(order)}
    since = {g: min(FIRST.get(n, 9999) for n in next_to[g]) for g in WEST}
    blocks = {A: [2007, 2008], C: [2010], E: [2012]}
    spill, dose = [], []
    for k in CONFIG.categories:
        cells = [(g, t, int((g, t, k) in COUNTS)) for g in WEST for t in CONFIG.years]
        clean = [(g, t, int(since[g] <= t), y) for g, t, y in cells if t < FIRST.get(g, 9999)]
        spill.append((k, len(clean), sum(r[2] for r in clean), *slope(clean)))
        dose.append((k, *slope([(g, t, math.log(1 + sum(p <= t for p in blocks.get(g, []))), y) for g, t, y in cells])))
    close(ask("neighbour_spillover"), spill)
    close(ask("planting_intensity_effect"), dose)


def test_street_and_reporting_shares(ask):
    groups, i = {}, 0
    for (g, y, k), n in COUNTS.items():
        for j in range(n):
            day = datetime.date(y, 1 + j % 12, 15)
            delay = [0, (datetime.date(y + 1, 1, 3) - day).days, None, None][i % 4]
            phase = "never" if g not in FIRST else "before" if y < FIRST[g] else "after"
            groups.setdefault((k, y, phase), []).append((i % 5, delay))
            i += 1
    mean = lambda v: sum(v) / len(v) if v else None
    close(ask("street_and_reporting_shares"), [
        (*key, len(v), mean([float(p != 1) for p, _ in v if p in (0, 1, 4)]), mean([float(d == 0) for _, d in v if d is not None]),
         mean([float(d) for _, d in v if d is not None])) for key, v in groups.items()])


FEATURES = {  # income, poverty, population, white, black, Hispanic, degree, unemployment
    A: (50000.0, 0.2, 1100.0, 0.5, 0.25, 0.1, 0.2, 0.1), B: (None, None, 1100.0, None, 0.25, 0.1, None, 0.1),
    C: (70000.0, 0.5, 1100.0, 0.5, 0.25, 0.1, 0.2, 0.095), D: (30000.0, 0.4, 1100.0, 0.5, 0.25, 0.1, 0.2, 0.1),
    E: (90000.0, 0.2, 1100.0, 0.5, 0.25, 0.1, 0.2, None),
}


def test_balance(ask):
    other = "36005999999"
    close(ask("demographic_features"), [(g, *v) for g, v in FEATURES.items()] + [(other, *FEATURES[A][:7], None)])
    merged = {r[0]: r[1:] for r in ask("features_with_treatment")}
    assert {g: r[0] for g, r in merged.items()} == {g: int(g in FIRST) for g in WEST}
    names = ["median_hh_income", "poverty_rate", "total_population", "share_white", "share_black", "share_hispanic", "share_ba_plus", "unemp_rate"]
    moments = {r[:2]: r[2:] for r in ask("arm_moments")}
    for i, name in enumerate(names):
        for arm in (0, 1):
            v = [f[i] for g, f in FEATURES.items() if int(g in FIRST) == arm and f[i] is not None]
            n, mean, sd = moments[name, arm]
            assert (n, mean) == (len(v), pytest.approx(statistics.mean(v)))
            assert sd == (pytest.approx(statistics.stdev(v), abs=1e-12) if len(v) > 1 else None)
    table = ask("balance_table")
    assert len(table) == 8 and [r[5] for r in table][:2] == pytest.approx([70000 - 30000, 0.3 - 0.4])
    assert table[0][1:5] == (pytest.approx(70000), pytest.approx(20000), 30000.0, None) and table[0][6:] == ("", None)
    report = ask("balance_report")
    assert [r[0] for r in report] == [r[0] for r in table]
    assert report[0][1:] == ("70000 (20000)", "30000 ()", "40000") and report[1][1:] == ("0.300 (0.173)", "0.400 ()", "-0.100")


def test_audit_counts(spark, folder):
    found = {r.metric: r.value for r in Q.audit_counts(spark, folder).collect()}
    rows = sum(COUNTS.values())
    assert found == {
        "tract_rows": 7, "water_tracts": 1, "land_tracts": 5, "complaint_rows": rows + 10, "study_complaints": rows + 2,
        "complaint_tract_pairs": rows, "site_rows": 7, "sites_from_2007": 4, "sites_nearest": 1, "treated_tracts": 3,
        "never_treated_tracts": 2, "panel_rows": len(PANEL), "panel_years": 14, "panel_categories": 6,
    }


def test_targeting(ask, spark, folder):
    study = Q._study()
    rows = tract_years_at_risk(Q.features_with_treatment(spark, folder), study.summary, study.panel).collect()
    crime = lambda g, y: math.log(1 + sum(n for (h, t, _), n in COUNTS.items() if (h, t) == (g, y)))
    assert {(r.GEOID, r.year, r.planted, round(r.prior_crime, 9)) for r in rows} == {
        (g, y, int(FIRST.get(g) == y), round(crime(g, y - 1), 9)) for g in (A, C, D) for y in range(2007, min(FIRST.get(g, 2019), 2019) + 1)}
    # Three tracts with a feature that never differs have no unique maximum.
    assert {r[1:] for r in ask("planting_targeting")} == {(None, None)} and len(ask("planting_targeting")) == 9
