import os
from collections import Counter

from pyspark.sql import functions as F

from sylvan.operators import panel as P
from sylvan.operators.spatial import build_zone_index
from sylvan.plans import outputs as O
from sylvan.plans import queries as Q


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def square(x, y):
    """A tract of one unit, as a ring of five vertices."""
    ring = [(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]
    return ("Polygon", [[ring]])


TRACTS = "GEOID string, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def test_jobs_save_what_they_return(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    for job, name in [
        (Q.ingest_tracts, "land_tracts"), (Q.ingest_complaints, "study_complaints"),
        (Q.complaint_tract_pairs, "complaint_tract_pairs"), (Q.build_panel, "panel"), (Q.event_study, "estimates"),
    ]:
        for _ in range(2):  # a rerun replaces
            found = job(spark, folder, out_dir=scratch_dir).select(F.xxhash64(F.to_json(F.struct("*"))))
        saved = spark.read.parquet(os.path.join(scratch_dir, name))
        assert rows(found) == rows(saved.select(F.xxhash64(F.to_json(F.struct("*"))))), name
    summary = spark.read.parquet(os.path.join(scratch_dir, "tract_summary"))
    assert rows(summary) == rows(Q.unit_summary(spark, folder))


def test_streams_read_a_folder_of_part_files(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("tracts", "plantings", "complaints"):
        table = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    want = rows(Q.complaint_tract_pairs(spark, folder))
    assert want and rows(O.streaming_complaint_tracts(spark, scratch_dir)) == want
    counts = O.streaming_panel_counts(spark, scratch_dir)
    assert counts.agg(F.sum("crime_count")).first()[0] == sum(want.values())


def test_neighbours_share_a_vertex(spark):
    land = spark.createDataFrame(
        [("a", square(0.0, 0.0)), ("b", square(1.0, 0.0)), ("c", square(2.0, 1.0)), ("d", square(9.0, 9.0))], TRACTS
    )
    summary = spark.createDataFrame(
        [("a", 1, 2010), ("b", 0, None), ("c", 1, 2008), ("d", 0, None)],
        "GEOID string, ever_treated int, first_planting_year int",
    )
    assert rows(P.neighbour_exposure(land, summary)) == Counter([
        ("a", 1, 2010, 1, 0, None), ("b", 0, None, 2, 2, 2008), ("c", 1, 2008, 1, 0, None), ("d", 0, None, 0, 0, None),
    ])


def test_named_and_located_boroughs(spark):
    land = spark.createDataFrame([("a", square(0.0, 0.0)), ("b", square(1.0, 0.0)), ("c", square(1.0, 1.0))], TRACTS)
    ids = spark.createDataFrame([("a", "Bronx"), ("b", "Queens"), ("c", "Queens")], "GEOID string, borough string")
    complaints = spark.createDataFrame(
        [(" bronx ", 0.5, 0.5), ("BRONX", 0.5, 0.5), ("QUEENS", 1.0, 1.0), (None, 1.5, 0.5), ("QUEENS", 7.0, 7.0), ("BRONX", 1.5, 0.5)],
        "BORO_NM string, Longitude double, Latitude double",
    )
    found = P.borough_agreement(complaints, build_zone_index(land, "GEOID", "geometry"), ids)
    assert rows(found) == Counter([
        ("BRONX", "BRONX", 2, True), ("QUEENS", "BRONX", 1, False), ("QUEENS", "QUEENS", 1, True),
        ("", "QUEENS", 1, None), ("QUEENS", "", 1, None), ("BRONX", "QUEENS", 1, False),
    ])


def test_group_means_and_rollout_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = Q.attach_group_means(spark, folder).collect()
    by_year, by_tract = {}, {}
    for r in found:
        by_year.setdefault((r.OFNS_DESC, r.year), []).append(r.any_crime)
        by_tract.setdefault((r.OFNS_DESC, r.GEOID), []).append(r.any_crime)
    mean = lambda v: sum(v) / len(v)
    assert found and all(
        abs(r.year_mean - mean(by_year[r.OFNS_DESC, r.year])) < 1e-12
        and abs(r.tract_mean - mean(by_tract[r.OFNS_DESC, r.GEOID])) < 1e-12
        for r in found
    )
    long = {(r.year, r.borough): r.tracts_treated for r in Q.rollout(spark, folder).collect()}
    wide = {(r.year, b): v for r in Q.rollout_table(spark, folder).collect() for b, v in r.asDict().items() if b != "year" and v}
    assert long and wide == long
