"""End-to-end properties of the study jobs on the smallest folder."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sylvan.plans import outputs as O
from sylvan.plans import queries as Q
from sylvan.plans.study import Study
from sylvan.sources.csv import read_csv
from sylvan.streaming import refresh as R


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def study(spark, folder):
    return Study(spark, folder)


def test_panel_is_balanced_and_counts_every_pair(study):
    panel = study.panel
    n_tracts = study.tract_ids.count()
    assert panel.count() == n_tracts * 14 * 6
    assert panel.select("GEOID", "year", "OFNS_DESC").distinct().count() == panel.count()
    total = panel.agg(F.sum("crime_count")).first()[0]
    assert total == study.pairs.count()
    never = panel.filter("ever_treated = 0")
    assert never.filter("rel_year is not null or rel_year_binned is not null or cohort <> 0").count() == 0


def test_summary_counts_every_assignment(study):
    s = study.summary
    assert s.count() == study.tract_ids.count()
    assert s.agg(F.sum("blocks_planted")).first()[0] == study.assignment.count()
    # every prepared site is assigned at least once, nearest ones exactly once
    a = study.assignment
    assert a.select("site_id").distinct().count() == study.sites.count()
    assert a.filter("matched_by = 'nearest'").groupBy("site_id").count().filter("count > 1").count() == 0


def test_event_study_shape(spark, folder):
    est = Q.event_study(spark, folder)
    rows = est.collect()
    assert {r.crime_type for r in rows} == set(Q.DEFAULT_CONFIG.categories)
    assert all(r.coef == 0.0 and r.se == 0.0 for r in rows if r.rel_year == -1)
    for r in rows:
        if r.se is not None:
            assert r.ci_low == pytest.approx(r.coef - 1.96 * r.se)


def test_stream_equals_batch(spark, folder, study):
    batch = {(r.GEOID, r.year, r.OFNS_DESC): r.crime_count for r in study.panel.collect()}
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        streamed = {(r.GEOID, r.year, r.OFNS_DESC): r.crime_count
                    for r in O.streaming_panel_counts(spark, folder).collect()}
        assert streamed == batch
    pairs = Counter(tuple(r) for r in study.pairs.collect())
    for _ in range(2):
        assert Counter(tuple(r) for r in O.streaming_complaint_tracts(spark, folder).collect()) == pairs


def test_refresh_batches_and_replays(spark, folder, study, scratch_dir):
    complaints = study.table("complaints")
    parts = [("a", complaints.filter("CMPLNT_NUM % 2 = 0")), ("b", complaints.filter("CMPLNT_NUM % 2 = 1")),
             ("c", complaints.filter("CMPLNT_NUM is null"))]
    store = os.path.join(scratch_dir, "store")
    first = O.refresh_panel_with_batches(spark, folder, parts[:1], store)
    assert first.count() == study.panel.count()
    # replay of a and the rest; a stop between batches is a plain re-call
    got = O.refresh_panel_with_batches(spark, folder, parts + parts[:2], store)
    want = {(r.GEOID, r.year, r.OFNS_DESC): r.crime_count for r in study.panel.collect()}
    assert {(r.GEOID, r.year, r.OFNS_DESC): r.crime_count for r in got.collect()} == want
    assert R.applied_batches(spark, store) == {"a", "b", "c"}


def test_opening_the_store_starts_no_job(spark, scratch_dir):
    version = os.path.join(scratch_dir, "v=00000001")
    counts = [("36061000100", 2010, "ROBBERY", 3), ("36061000100", 2011, "ROBBERY", 0)]
    spark.createDataFrame(counts, "GEOID string, year int, OFNS_DESC string, crime_count long").write.parquet(os.path.join(version, "panel"))
    spark.createDataFrame([("a",)], "batch_id string").write.parquet(os.path.join(version, "applied"))
    spark.sparkContext.setJobGroup("open-store", "")
    stored = R.stored_panel(spark, scratch_dir, None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("open-store")
    assert sorted(map(tuple, stored.collect())) == counts
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("open-store")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_csv_round_trip(spark, study, scratch_dir):
    out = O.export_csv({"panel": study.panel, "summary": study.summary}, scratch_dir)
    counts = {r.output: r.rows for r in out.collect()}
    assert counts == {"panel": study.panel.count(), "summary": study.summary.count()}
    back = read_csv(spark, os.path.join(scratch_dir, "summary"), study.summary.columns)
    want = Counter(tuple("" if v is None else str(v) for v in r) for r in study.summary.collect())
    got = Counter(tuple("" if v is None else v for v in r) for r in back.collect())
    assert got == want


def test_rerun_replaces_outputs(spark, folder):
    a = {r.output: r.rows for r in O.run_full_study(spark, folder).collect()}
    b = {r.output: r.rows for r in O.run_full_study(spark, folder).collect()}
    assert a == b and set(a) == {"panel", "tract_summary", "estimates", "balance"}


def test_pooled_panel_sums_categories(spark):
    from pyspark.sql import functions as F

    from sylvan.operators import estimate as E
    from sylvan.operators import panel as P

    # made-up two-category panel: tract A treated in 2008, B never; one odd all-zero tract C
    rows = []
    for g, first, counts in [("A", 2008, {"ROBBERY": [0, 1, 0, 2], "BURGLARY": [0, 0, 1, 0]}),
                             ("B", None, {"ROBBERY": [1, 0, 0, 0], "BURGLARY": [0, 0, 0, 3]}),
                             ("C", None, {"ROBBERY": [0, 0, 0, 0], "BURGLARY": [0, 0, 0, 0]})]:
        for cat, ys in counts.items():
            for yr, n in zip([2006, 2007, 2008, 2009], ys):
                rel = None if first is None else yr - first
                rows.append((g, yr, cat, n, "Queens", first, 0 if first is None else 1, rel,
                             None if rel is None else max(-4, min(8, rel)), first or 0, f"Queens_{yr}"))
    panel = spark.createDataFrame(
        rows, "GEOID string, year int, OFNS_DESC string, crime_count bigint, borough string, "
        "first_planting_year int, ever_treated int, rel_year int, rel_year_binned int, cohort int, borough_year string",
    ).withColumn("log_crime", F.log1p(F.col("crime_count").cast("double")))
    pooled = {(r.GEOID, r.year): r.crime_count for r in P.pool_categories(panel).collect()}
    assert pooled == {("A", 2006): 0, ("A", 2007): 1, ("A", 2008): 1, ("A", 2009): 2,
                      ("B", 2006): 1, ("B", 2007): 0, ("B", 2008): 0, ("B", 2009): 3,
                      ("C", 2006): 0, ("C", 2007): 0, ("C", 2008): 0, ("C", 2009): 0}
    est = E.event_study(P.pool_categories(panel)).collect()
    assert {r.OFNS_DESC for r in est} == {P.POOLED_LABEL}
