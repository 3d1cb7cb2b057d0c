"""Geometry as Column expressions over a plain struct type.

A geometry is ``struct<kind:string, parts:array<array<array<struct<x,y>>>>>``
(part, ring, vertex).  For polygons the first ring of a part is its outline
and further rings are holes; a line string is one part with one ring; a point
is one part, one ring, one vertex.

All work is done with Spark's built-in higher-order functions (``transform``,
``aggregate``, ``exists``, ``filter``), so no Python runs per row:

* ``utm_point`` / ``project_geometry``: WGS84 longitude/latitude to transverse
  Mercator (UTM) metres by the fourth-order Krueger series (Karney 2011,
  "Transverse Mercator with an accuracy of a few nanometers"); millimetre
  accurate within a zone.
* ``centroid``: area-weighted for polygons (holes subtracted), length-weighted
  for lines, the mean for points; sums are taken about the first vertex so
  the products of large projected coordinates keep their digits.
* ``canonical_edges`` / ``contains_point`` / ``distance_to_edges``: the
  polygon tests used by the spatial joins.  Edges are stored with a canonical
  direction, so two polygons sharing an edge evaluate exactly the same
  arithmetic and a point on that edge is found on it by both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))),
    ]
)
EDGE_TYPE = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("ax", "ay", "bx", "by")]
)

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _krueger_constants():
    f = 1.0 / WGS84_INV_F
    n = f / (2.0 - f)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    big_a = WGS84_A / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0)
    alpha = (
        n / 2.0 - 2.0 * n2 / 3.0 + 5.0 * n3 / 16.0 + 41.0 * n4 / 180.0,
        13.0 * n2 / 48.0 - 3.0 * n3 / 5.0 + 557.0 * n4 / 1440.0,
        61.0 * n3 / 240.0 - 103.0 * n4 / 140.0,
        49561.0 * n4 / 161280.0,
    )
    ecc = 2.0 * math.sqrt(n) / (1.0 + n)
    return big_a, alpha, ecc


_KA, _KALPHA, _KECC = _krueger_constants()


def utm_xy_numpy(lon, lat, central_meridian=-75.0, false_northing=0.0):
    """The same series in NumPy, for checking and for small driver-side tables."""
    import numpy as np

    lam = np.radians(np.asarray(lon, dtype=float) - central_meridian)
    phi = np.radians(np.asarray(lat, dtype=float))
    s = np.sin(phi)
    t = np.sinh(np.arctanh(s) - _KECC * np.arctanh(_KECC * s))
    xi = np.arctan2(t, np.cos(lam))
    eta = np.arctanh(np.sin(lam) / np.sqrt(1.0 + t * t))
    e = eta.copy()
    nn = xi.copy()
    for j, a in enumerate(_KALPHA, start=1):
        e = e + a * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
        nn = nn + a * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
    return UTM_FALSE_EASTING + UTM_SCALE * _KA * e, false_northing + UTM_SCALE * _KA * nn


def _utm_stage1(v: Column, central_meridian: float) -> Column:
    lam = F.radians(v["x"] - F.lit(central_meridian))
    s = F.sin(F.radians(v["y"]))
    t = F.sinh(F.atanh(s) - F.lit(_KECC) * F.atanh(F.lit(_KECC) * s))
    return F.struct(lam.alias("lam"), t.alias("t"))


def _utm_stage2(w: Column) -> Column:
    xi = F.atan2(w["t"], F.cos(w["lam"]))
    eta = F.atanh(F.sin(w["lam"]) / F.sqrt(F.lit(1.0) + w["t"] * w["t"]))
    return F.struct(xi.alias("xi"), eta.alias("eta"))


def _utm_stage3(w: Column, false_northing: float) -> Column:
    xi, eta = w["xi"], w["eta"]
    e = eta
    n = xi
    for j, a in enumerate(_KALPHA, start=1):
        e = e + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        n = n + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_SCALE * _KA
    return F.struct(
        (F.lit(UTM_FALSE_EASTING) + F.lit(k) * e).alias("x"),
        (F.lit(false_northing) + F.lit(k) * n).alias("y"),
    )


def utm_point(p: Column | str, central_meridian: float = -75.0, false_northing: float = 0.0) -> Column:
    """Project one ``struct<x=lon, y=lat>`` to UTM metres."""
    p = _col(p)
    return _utm_stage3(_utm_stage2(_utm_stage1(p, central_meridian)), false_northing)


def utm_ring(ring: Column, central_meridian: float = -75.0, false_northing: float = 0.0) -> Column:
    """Project every vertex of an array of points, in three staged passes so
    each intermediate is computed once per vertex."""
    s1 = F.transform(ring, lambda v: _utm_stage1(v, central_meridian))
    s2 = F.transform(s1, _utm_stage2)
    return F.transform(s2, lambda w: _utm_stage3(w, false_northing))


def project_geometry(g: Column | str, central_meridian: float = -75.0, false_northing: float = 0.0) -> Column:
    """Geometry with every vertex moved from WGS84 to UTM; null stays null."""
    g = _col(g)
    parts = F.transform(
        g["parts"],
        lambda part: F.transform(part, lambda ring: utm_ring(ring, central_meridian, false_northing)),
    )
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), parts.alias("parts")))


def all_vertices(g: Column | str) -> Column:
    return F.flatten(F.flatten(_col(g)["parts"]))


def bbox(g: Column | str) -> Column:
    """struct(minx, miny, maxx, maxy) of all vertices."""
    vs = all_vertices(g)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )


def _ring_segments(ring: Column, closed: bool) -> Column:
    """Consecutive vertex pairs of a ring as struct(a, b); a closed ring also
    gets the edge from its last vertex back to the first."""
    n = F.size(ring)
    if closed:
        nxt = F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), F.slice(ring, 1, 1))
        return F.zip_with(ring, nxt, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.zip_with(
        F.slice(ring, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(ring, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )


def canonical_edges(g: Column | str) -> Column:
    """All ring edges of a polygonal geometry, each oriented so that its start
    is the lower (then left) endpoint: ``array<struct<ax, ay, bx, by>>``.

    Degenerate edges (both ends equal, as closing edges of closed rings are)
    are dropped; they change neither containment nor distance.
    """
    g = _col(g)
    rings = F.flatten(g["parts"])
    segs = F.flatten(F.transform(rings, lambda r: _ring_segments(r, closed=True)))

    def orient(s):
        a, b = s["a"], s["b"]
        swap = (a["y"] > b["y"]) | ((a["y"] == b["y"]) & (a["x"] > b["x"]))
        return F.struct(
            F.when(swap, b["x"]).otherwise(a["x"]).alias("ax"),
            F.when(swap, b["y"]).otherwise(a["y"]).alias("ay"),
            F.when(swap, a["x"]).otherwise(b["x"]).alias("bx"),
            F.when(swap, a["y"]).otherwise(b["y"]).alias("by"),
        )

    oriented = F.transform(segs, orient)
    return F.filter(oriented, lambda e: (e["ax"] != e["bx"]) | (e["ay"] != e["by"]))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    return (
        (_cross(e, px, py) == 0)
        & (py >= e["ay"]) & (py <= e["by"])
        & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
    )


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Half-open rule: the edge spans py (lower end included) and the point is
    strictly left of it, i.e. a ray to +x crosses it."""
    return (e["ay"] <= py) & (py < e["by"]) & (_cross(e, px, py) > 0)


def contains_point(edges: Column, px: Column, py: Column) -> Column:
    """Point in polygon, boundary included, holes excluded (even-odd over all
    rings of all parts)."""
    on_boundary = F.exists(edges, lambda e: on_edge(e, px, py))
    crossings = F.size(F.filter(edges, lambda e: crosses_ray(e, px, py)))
    return on_boundary | (crossings % 2 == 1)


def distance_to_edges(edges: Column, px: Column, py: Column) -> Column:
    """Least planar distance from the point to any edge."""

    def sq(e):
        dx = e["bx"] - e["ax"]
        dy = e["by"] - e["ay"]
        len2 = dx * dx + dy * dy
        t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / len2))
        qx = e["ax"] + t * dx - px
        qy = e["ay"] + t * dy - py
        return qx * qx + qy * qy

    best = F.aggregate(edges, F.lit(float("inf")), lambda acc, e: F.least(acc, sq(e)))
    return F.sqrt(best)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Spark does not share a subexpression between the elements of a
    higher-order function, so a value used inside a per-element lambda is
    recomputed for every element.  Binding it as the lambda variable of a
    one-element ``transform`` computes it once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def centroid(g: Column | str) -> Column:
    """Centroid struct(x, y) of a geometry in its own planar coordinates.

    Polygons: area-weighted over parts, holes subtracted (a ring's sign is
    taken from its position, not its winding).  Lines: segment midpoints
    weighted by length.  Points: the mean vertex.  A polygon of zero area
    falls back to its outline as a line, a line of zero length to its
    vertices' mean, as geometry libraries do.

    The first vertex (the origin the sums are taken about) and the moment
    sums are each bound once per row, so the cost is linear in the vertices.
    """
    g = _col(g)
    verts = all_vertices(g)
    kind = F.lower(g["kind"])
    zero3 = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def about(origin):
        ox, oy = origin["x"], origin["y"]

        def shifted_segments(ring, closed):
            return F.transform(
                _ring_segments(ring, closed),
                lambda s: F.struct(
                    (s["a"]["x"] - ox).alias("x1"), (s["a"]["y"] - oy).alias("y1"),
                    (s["b"]["x"] - ox).alias("x2"), (s["b"]["y"] - oy).alias("y2"),
                ),
            )

        def ring_moments(ring):
            def step(acc, s):
                cross = s["x1"] * s["y2"] - s["x2"] * s["y1"]
                return F.struct(
                    (acc["a"] + cross).alias("a"),
                    (acc["mx"] + (s["x1"] + s["x2"]) * cross).alias("mx"),
                    (acc["my"] + (s["y1"] + s["y2"]) * cross).alias("my"),
                )

            return F.aggregate(shifted_segments(ring, True), zero3, step)

        def part_moments(part):
            # outline counts positively, holes negatively, whatever their winding
            per_ring = F.transform(
                part,
                lambda ring, i: F.struct(
                    F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("role"),
                    ring_moments(ring).alias("m"),
                ),
            )
            return F.aggregate(
                per_ring,
                zero3,
                lambda acc, r: F.struct(
                    (acc["a"] + r["role"] * F.signum(r["m"]["a"]) * r["m"]["a"]).alias("a"),
                    (acc["mx"] + r["role"] * F.signum(r["m"]["a"]) * r["m"]["mx"]).alias("mx"),
                    (acc["my"] + r["role"] * F.signum(r["m"]["a"]) * r["m"]["my"]).alias("my"),
                ),
            )

        poly = F.aggregate(
            F.transform(g["parts"], part_moments),
            zero3,
            lambda acc, m: F.struct(
                (acc["a"] + m["a"]).alias("a"), (acc["mx"] + m["mx"]).alias("mx"), (acc["my"] + m["my"]).alias("my"),
            ),
        )

        def line_moments(closed):
            segs = F.flatten(F.transform(F.flatten(g["parts"]), lambda r: shifted_segments(r, closed)))

            def step(acc, s):
                length = F.hypot(s["x2"] - s["x1"], s["y2"] - s["y1"])
                return F.struct(
                    (acc["l"] + length).alias("l"),
                    (acc["mx"] + length * (s["x1"] + s["x2"]) / 2.0).alias("mx"),
                    (acc["my"] + length * (s["y1"] + s["y2"]) / 2.0).alias("my"),
                )

            return F.aggregate(segs, F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")), step)

        n = F.size(verts)
        mean = F.struct(
            (F.aggregate(verts, F.lit(0.0), lambda acc, v: acc + (v["x"] - ox)) / n).alias("x"),
            (F.aggregate(verts, F.lit(0.0), lambda acc, v: acc + (v["y"] - oy)) / n).alias("y"),
        )
        is_poly = kind.contains("polygon")
        is_line = kind.contains("line")
        def combine(p):
            def line_centroid(lm):
                return _let(lm, lambda m: F.when(
                    m["l"] > 0, F.struct((m["mx"] / m["l"]).alias("x"), (m["my"] / m["l"]).alias("y"))
                ).otherwise(mean))

            # the outline-as-line and mean fallbacks are evaluated only where taken
            poly_c = F.when(
                p["a"] != 0,
                F.struct((p["mx"] / (F.lit(3.0) * p["a"])).alias("x"), (p["my"] / (F.lit(3.0) * p["a"])).alias("y")),
            ).otherwise(line_centroid(line_moments(True)))
            local = F.when(is_poly, poly_c).when(is_line, line_centroid(line_moments(False))).otherwise(mean)
            return _let(local, lambda c: F.struct((c["x"] + ox).alias("x"), (c["y"] + oy).alias("y")))

        return _let(F.when(is_poly, poly), combine)

    return F.when(g.isNotNull() & (F.size(verts) > 0), _let(F.element_at(verts, 1), about))


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """Point struct with x = longitude, y = latitude."""
    return F.struct(_col(lon).cast("double").alias("x"), _col(lat).cast("double").alias("y"))
