"""Hand-worked rows for matched controls, complaints near sites and the nearest search."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG as C
from sylvan.functions.geometry import utm_xy_numpy
from sylvan.operators.matching import matched_controls
from sylvan.operators.proximity import crime_near_sites, near_counts
from sylvan.operators.spatial import build_zone_index, nearest_cells, nearest_zones, points_in_zones


def test_matched_controls(spark):
    units = [
        ("t1", 1, 1.0, 5.0), ("t2", 1, 9.0, 5.0), ("t3", 1, None, 5.0),
        ("c2", 0, 2.0, 5.0), ("c1", 0, 2.0, 5.0), ("c3", 0, 8.5, 5.0), ("c4", 0, 9.0, None),
    ]
    df = spark.createDataFrame(units, "GEOID string, ever_treated int, a double, b double")
    values = [1.0, 9.0, 2.0, 2.0, 8.5]
    mean = sum(values) / 5
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / 4)
    for block in (1, 4096):
        for scale in (1.0, 1000.0):  # a variable's unit does not matter
            found = {r.GEOID: r for r in matched_controls(df.withColumn("a", F.col("a") * scale), ["a", "b"], block).collect()}
            assert {k: r.control_GEOID for k, r in found.items()} == {"t1": "c1", "t2": "c3"}
            assert abs(found["t1"].distance - 1 / sd) < 1e-12 and abs(found["t2"].distance - 0.5 / sd) < 1e-12
    assert matched_controls(df.filter("ever_treated = 1"), ["a", "b"]).count() == 0


def test_crime_near_sites(spark):
    x, y = (float(v) for v in utm_xy_numpy(-74.0, 40.7))
    sites = spark.createDataFrame(
        [(1, 2010, x + 60.0, y), (2, 2010, x, y - 99.0), (3, 2018, x + 101.0, y), (4, 2008, x + 5e4, y)],
        "site_id long, planting_year int, x double, y double",
    )
    kind, other = C.categories[:2]
    complaints = spark.createDataFrame(
        [(kind, 2010, 40.7, -74.0), (kind, 2010, 40.7, -74.0), (other, 2019, 40.7, -74.0), (kind, 2006, 40.9, -74.0)],
        "OFNS_DESC string, year int, Latitude double, Longitude double",
    )
    found = {(r.OFNS_DESC, r.rel_year): r for r in crime_near_sites(sites, complaints).collect()}
    years = {}
    for planted in (2010, 2010, 2018, 2008):
        for year in range(2006, 2020):
            rel = max(-4, min(8, year - planted))
            years[rel] = years.get(rel, 0) + 1
    assert {k: r.site_years for k, r in found.items()} == {(c, rel): n for c in C.categories for rel, n in years.items()}
    assert {k: r.crime_count for k, r in found.items() if r.crime_count} == {(kind, 0): 4, (other, 8): 2}
    assert found[kind, 0].crimes_per_site_year == 4 / years[0]


def test_crowded_places_are_counted_not_listed(spark):
    """40,000 complaints around 10,000 sites make over 50 million near pairs."""
    rng = np.random.default_rng(3)
    x0, y0 = (float(v) for v in utm_xy_numpy(-74.0, 40.7))
    sx, sy = x0 + rng.uniform(-150, 150, 10_000), y0 + rng.uniform(-150, 150, 10_000)
    lon, lat = -74.0 + rng.uniform(-0.002, 0.002, 40_000), 40.7 + rng.uniform(-0.002, 0.002, 40_000)
    px, py = utm_xy_numpy(lon, lat)
    want = sum(int((np.hypot(px[i : i + 1000, None] - sx, py[i : i + 1000, None] - sy) <= 100).sum()) for i in range(0, 40_000, 1000))
    sites = spark.createDataFrame([(2010, float(a), float(b)) for a, b in zip(sx, sy)], "planting_year int, x double, y double")
    rows = [(C.categories[0], 2012, float(a), float(b)) for a, b in zip(lat, lon)]
    counts = near_counts(sites, spark.createDataFrame(rows, "OFNS_DESC string, year int, Latitude double, Longitude double"))
    assert "Join" not in counts._jdf.queryExecution().executedPlan().toString()
    found = counts.collect()
    assert want > 50_000_000 and [(r.OFNS_DESC, r.rel_year) for r in found] == [(C.categories[0], 2)]
    assert abs(found[0].crime_count - want) <= 5  # pairs at the very limit


def test_nearest_zone_of_far_and_near_points(spark):
    rng = random.Random(5)
    boxes = [(f"z{i:03d}", rng.uniform(-50, 50), rng.uniform(-50, 50), rng.uniform(0.5, 3)) for i in range(80)]
    ring = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
    zones = spark.createDataFrame(
        [(name, ("Polygon", [[ring(x, y, s)]])) for name, x, y, s in boxes],
        "GEOID string, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>",
    )
    points = [(i, rng.uniform(-r, r), rng.uniform(-r, r)) for i, r in enumerate([60.0] * 60 + [5e4] * 20)]

    def distance(px, py, x, y, s):
        dx, dy = max(x - px, px - x - s, 0), max(y - py, py - y - s, 0)
        return math.hypot(dx, dy) or min(px - x, x + s - px, py - y, y + s - py)

    table = spark.createDataFrame([*points, (999, float("nan"), 0.0)], "k long, x double, y double")
    found = {r.k: (r.distance, r.GEOID) for r in nearest_zones(table, build_zone_index(zones), "k", "x", "y").collect()}
    assert set(found) == {p[0] for p in points}
    for k, px, py in points:
        want = min((distance(px, py, *box), name) for name, *box in boxes)
        assert found[k][1] == want[1] and abs(found[k][0] - want[0]) < 1e-6


def test_far_points_visit_few_cells(spark):
    """The search must not look at more cells as the zones cover more ground."""
    square = lambda x, y: ("Polygon", [[[(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]]])
    kind = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
    visited = {}
    for side in (4, 32):
        zones = [(f"z{i:02}{j:02}", square(float(i), float(j))) for i in range(side) for j in range(side)]
        index = build_zone_index(spark.createDataFrame(zones, f"GEOID string, geometry {kind}"))
        far = [(1, side + 5000.0, 2.4), (2, -0.5, 1.3), (3, 2.2, -90000.0), (4, -700.0, -700.0)]
        points = spark.createDataFrame(far, "k int, x double, y double")
        visited[side] = {r.k: r["count"] for r in nearest_cells(points, index, "k", "x", "y").groupBy("k").count().collect()}
        found = {r.k: (r.GEOID, round(r.distance, 6)) for r in nearest_zones(points, index, "k", "x", "y").collect()}
        assert found == {1: (f"z{side - 1:02}02", 5000.0), 2: ("z0001", 0.5), 3: ("z0200", 90000.0), 4: ("z0000", round(700 * 2**0.5, 6))}
    assert all(visited[32][k] <= visited[4][k] + 2 and visited[32][k] <= 12 for k in visited[4])


def test_huge_zone_among_small_ones(spark):
    """A ring of 4,000 corners around small squares keeps short edge lists."""
    kind = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
    turn = lambda i: 2 * math.pi * i / 4000
    ring = [(50 * math.cos(turn(i)), 50 * math.sin(turn(i))) for i in range(4000)]
    box = lambda x, y: [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    corners = [(float(x), float(y)) for x in range(-20, 20, 4) for y in range(-20, 20, 4)]
    zones = [("huge", ("Polygon", [[[*ring, ring[0]]]])), *[(f"s{i:03}", ("Polygon", [[box(*c)]])) for i, c in enumerate(corners)]]
    index = build_zone_index(spark.createDataFrame(zones, f"GEOID string, geometry {kind}"))
    cells = index.cells.selectExpr("full", "size(edges) n").collect()
    assert max(r.n for r in cells) < 400 and sum(r.full for r in cells) > len(cells) / 2
    rng = random.Random(8)
    points = [(i, rng.uniform(-52, 52), rng.uniform(-52, 52)) for i in range(400)]
    found = points_in_zones(spark.createDataFrame(points, "k int, x double, y double"), index, "x", "y")
    want = {(k, "huge") for k, x, y in points if math.hypot(x, y) < 50}
    want |= {(k, f"s{i:03}") for k, x, y in points for i, (a, b) in enumerate(corners) if a <= x <= a + 1 and b <= y <= b + 1}
    assert {(r.k, r.GEOID) for r in found.collect()} == want
