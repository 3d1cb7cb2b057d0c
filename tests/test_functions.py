"""Column functions, geometry and statistics on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from sylvan.functions import columns as C
from sylvan.functions import geometry as G
from sylvan.functions.stats import t_two_sided_p
from sylvan.operators import balance as B
from sylvan.operators import describe as D
from sylvan.operators.spatial import build_zone_index, nearest_zones, points_in_zones


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_id(spark):
    assert one_col(spark, [" 123 ", "123456789012", "\t36005000100\t", None], "string", C.normalize_id) == [
        "00000000123", "123456789012", "36005000100", None]


def test_season_year(spark):
    got = one_col(spark, ["07-08", "FY09-10", "2007", "Fall 12", "Fall", "TBD", "", None], "string", C.season_year)
    assert got == [2007, 2009, 4007, 2012, None, None, None, None]


def test_parse_mdy_year(spark):
    got = one_col(spark, ["1/5/2010", "02/30/2010", "13/45/2012", "00/00/0000", "2011-07-04", "", None,
                          "05/12/1015", "7/4/11"], "string", C.parse_mdy_year)
    assert got == [2010, None, None, None, None, None, None, 1015, None]


def test_survey_number(spark):
    got = one_col(spark, ["-666666666", "-1", "N/A", "NaN", "1d", "", None, " 42 ", "-222222222", "3.5"],
                  "string", C.survey_number)
    assert got == [None, -1.0, None, None, None, None, None, 42.0, None, 3.5]


def test_row_sums_and_ratio(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (None, None, None)], "a double, b double, c double")
    rows = df.select(C.row_sum_strict(["a", "b", "c"]).alias("s"), C.row_sum_skipnull(["a", "b", "c"]).alias("k"),
                     C.safe_ratio("a", F.lit(0.0)).alias("r")).collect()
    assert [(r.s, r.k, r.r) for r in rows] == [(None, 3.0, None), (None, 0.0, None)]


def test_bin_event_time(spark):
    assert one_col(spark, [-9, -4, 0, 8, 12, None], "int", C.bin_event_time) == [-4, -4, 0, 8, 8, None]


def test_significance_stars(spark):
    assert one_col(spark, [0.009, 0.01, 0.05, 0.10, None], "double", C.significance_stars) == [
        "***", "**", "*", "", ""]


def test_fixed_decimals_half_away_from_zero(spark):
    assert one_col(spark, [0.03125, -0.03125, -0.0, 1.0, None], "double", lambda c: C.fixed_decimals(c, 4)) == [
        "0.0313", "-0.0313", "0.0000", "1.0000", None]


def test_welch_golden():
    assert t_two_sided_p(-2.3763541031, 6.9722557298) == pytest.approx(0.0492843382, abs=1e-9)


def test_welch_from_moments(spark):
    # treated 1..5 against never-treated 2, 4, ..., 12
    rows = [(i, 1, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])] + \
           [(10 + i, 0, float(v)) for i, v in enumerate([2, 4, 6, 8, 10, 12])] + [(99, 0, None)]
    df = spark.createDataFrame(rows, "GEOID int, ever_treated int, x double")
    m = B.arm_moments(df, ["x"])
    t = B.welch_tests(m).collect()[0]
    assert t.t == pytest.approx(-2.3763541031, abs=1e-9)
    assert t.df == pytest.approx(6.9722557298, abs=1e-9)
    assert t.p_value == pytest.approx(0.0492843382, abs=1e-9)
    counts = {(r.variable, r.ever_treated): r.n for r in m.collect()}
    assert counts == {("x", 1): 5, ("x", 0): 6}


def test_box_stats_golden(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 4, 100]], "g string, v double")
    r = D.box_stats(df, ["g"], "v").collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n) == (1.75, 3.0, 28.0, 1.0, 28.0, 4)


def _square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def zones_df(spark, zones):
    rows = [(zid, kind, parts) for zid, kind, parts in zones]
    schema = "GEOID string, kind string, parts array<array<array<struct<x:double,y:double>>>>"
    return spark.createDataFrame(rows, schema).select("GEOID", F.struct("kind", "parts").alias("geometry"))


def test_point_in_polygon_edges_corners_holes(spark):
    zones = zones_df(spark, [
        ("A", "Polygon", [[_square(0.0, 0.0, 1.0, 1.0)]]),
        ("B", "Polygon", [[_square(1.0, 0.0, 2.0, 1.0)]]),
        ("C", "Polygon", [[_square(0.0, 1.0, 1.0, 2.0)]]),
        ("D", "Polygon", [[_square(1.0, 1.0, 2.0, 2.0)]]),
        # a square with a hole, and the enclave filling the hole
        ("E", "Polygon", [[_square(3.0, 0.0, 6.0, 3.0), _square(4.0, 1.0, 5.0, 2.0)]]),
        ("F", "Polygon", [[_square(4.0, 1.0, 5.0, 2.0)]]),
        # two parts
        ("G", "MultiPolygon", [[_square(7.0, 0.0, 8.0, 1.0)], [_square(9.0, 0.0, 10.0, 1.0)]]),
    ])
    pts = spark.createDataFrame([
        ("inside", 0.5, 0.5), ("shared_edge", 1.0, 0.5), ("four_corner", 1.0, 1.0), ("in_hole", 4.5, 1.5),
        ("hole_edge", 4.0, 1.5), ("ring", 3.5, 0.5), ("second_part", 9.5, 0.5), ("gap", 8.5, 0.5),
        ("outside", -1.0, -1.0),
    ], "name string, x double, y double")
    for cell in [0.3, 1.0, 2.5]:
        idx = build_zone_index(zones, cell=cell)
        got = {}
        for r in points_in_zones(pts, idx, "x", "y", "inner").collect():
            got.setdefault(r.name, set()).add(r.GEOID)
        assert got == {
            "inside": {"A"}, "shared_edge": {"A", "B"}, "four_corner": {"A", "B", "C", "D"},
            "in_hole": {"F"}, "hole_edge": {"E", "F"}, "ring": {"E"}, "second_part": {"G"},
        }, cell
        left = points_in_zones(pts, idx, "x", "y", "left").filter(F.col("GEOID").isNull())
        assert sorted(r.name for r in left.collect()) == ["gap", "outside"]


def test_nearest_is_by_boundary_distance(spark):
    zones = zones_df(spark, [
        ("big", "Polygon", [[_square(0.0, 0.0, 10.0, 10.0)]]),
        ("small", "Polygon", [[_square(13.0, 4.0, 14.0, 5.0)]]),
    ])
    idx = build_zone_index(zones, cell=1.0)
    pts = spark.createDataFrame([(1, 11.0, 5.0), (2, 500.0, 4.5), (3, -40.0, -40.0)], "k int, x double, y double")
    got = {r.k: (r.GEOID, r.distance) for r in nearest_zones(pts, idx, "k", "x", "y").collect()}
    assert got[1] == ("big", pytest.approx(1.0))
    assert got[2] == ("small", pytest.approx(486.0))
    assert got[3][0] == "big" and got[3][1] == pytest.approx((2 * 40.0 ** 2) ** 0.5)


def test_centroids(spark):
    df = spark.createDataFrame([
        ("LineString", [[[(0.0, 0.0), (4.0, 0.0), (4.0, 2.0)]]]),
        ("Polygon", [[_square(0.0, 0.0, 4.0, 4.0), [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]]]),
        ("Point", [[[(3.0, 5.0)]]]),
    ], "kind string, parts array<array<array<struct<x:double,y:double>>>>").select(F.struct("kind", "parts").alias("g"))
    got = [(r.c.x, r.c.y) for r in df.select(G.centroid("g").alias("c")).collect()]
    assert got[0] == (pytest.approx(8 / 3), pytest.approx(1 / 3))
    assert got[1] == (pytest.approx(61 / 30), pytest.approx(61 / 30))
    assert got[2] == (3.0, 5.0)


def test_utm_golden(spark):
    df = spark.createDataFrame([(-75.0, 40.0), (-74.0, 40.5), (-73.0, 41.0)], "lon double, lat double")
    got = [(r.p.x, r.p.y) for r in df.select(G.utm_point(G.make_point("lon", "lat")).alias("p")).collect()]
    want = [(500000.000, 4427757.219), (584734.539, 4483734.992), (668207.885, 4540683.529)]
    for (x, y), (wx, wy) in zip(got, want):
        assert x == pytest.approx(wx, abs=1e-3) and y == pytest.approx(wy, abs=1e-3)


def test_dense_ids(spark):
    df = spark.createDataFrame([(f"k{i % 37}",) for i in range(200)] + [(None,)], "k string")
    ids = sorted(r.tract_id for r in D.dense_ids(df, "k", buckets=5).collect())
    assert ids == list(range(37))


def test_centroid_fallbacks(spark):
    df = spark.createDataFrame([
        ("Polygon", [[[(0.0, 0.0), (2.0, 0.0), (4.0, 0.0), (0.0, 0.0)]]]),
        ("LineString", [[[(1.0, 1.0), (1.0, 1.0)]]]),
        ("MultiPolygon", [[_square(0.0, 0.0, 2.0, 2.0)], [_square(4.0, 0.0, 5.0, 1.0)]]),
        (None, None),
    ], "kind string, parts array<array<array<struct<x:double,y:double>>>>").select(
        F.when(F.col("kind").isNotNull(), F.struct("kind", "parts")).alias("g"))
    got = [r.c for r in df.select(G.centroid("g").alias("c")).collect()]
    assert (got[0].x, got[0].y) == (pytest.approx(2.0), pytest.approx(0.0))
    assert (got[1].x, got[1].y) == (1.0, 1.0)
    assert (got[2].x, got[2].y) == (pytest.approx(1.7), pytest.approx(0.9))
    assert got[3] is None
