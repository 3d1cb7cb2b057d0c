"""Grid-indexed spatial joins: point in polygon and nearest polygon.

Spark has no spatial index, and a join on a geometric predicate alone is a
nested loop.  ``ZoneIndex`` turns the predicate into an equi-join:

* The plane is cut into square cells of side ``cell``.  Each zone is listed
  once per cell its bounding box touches (``floor(min)..floor(max)``), so a
  point, which lies in exactly one cell, meets every zone that can contain it
  exactly once and no pair appears twice.
* Each (zone, cell) row keeps only the zone edges that can matter inside the
  cell: those spanning the cell's rows to the right of its left side.  A cell
  that no edge reaches is wholly inside or wholly outside the zone; outside
  rows are dropped and inside rows are marked ``full`` so their points need
  no test at all.  Most points therefore join on the key alone; the rest run
  the exact boundary-inclusive even-odd test over a handful of edges.
* The cell table grows with the zones, not with the points.  Its size is
  measured, and it is broadcast only below a limit; above it the join
  shuffles on the cell key and AQE splits skewed cells (one cell may hold a
  large share of all points).

The nearest-zone search descends a pyramid over the cells that zone boundaries
touch.  A cell of each level covers sixteen of the level below and holds the box
of the boundary inside it and the boundary's outermost points.  The box bounds
the distance to anything in the cell from below, the points bound the distance
to the nearest zone from above, so each level keeps only the few cells that can
still hold the answer, however far away a point lies.  Distances to edges are
taken in the last cells alone.  All levels are one plan without rounds on the
driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions import geometry as G
from sylvan.session import DEFAULT_BROADCAST_LIMIT, cut_lineage, maybe_broadcast

# Bytes assumed per cell-table row and per stored edge, for the size check.
_ROW_BYTES = 96
_EDGE_BYTES = 40

# Zones up to 2**DIRECT cells wide are cut into cells at once.
DIRECT = 5


@dataclass
class ZoneIndex:
    cell: float
    cells: DataFrame          # id, cx, cy, full, edges
    zones: DataFrame          # id, edges (all), minx, miny, maxx, maxy
    extent: tuple[float, float, float, float]
    estimated_bytes: float
    id_col: str
    broadcast_limit: float = DEFAULT_BROADCAST_LIMIT

    @property
    def extent_cells(self) -> tuple[int, int, int, int]:
        x0, y0, x1, y1 = self.extent
        return (
            math.floor(x0 / self.cell), math.floor(y0 / self.cell),
            math.floor(x1 / self.cell), math.floor(y1 / self.cell),
        )

    def cell_side(self) -> DataFrame:
        return maybe_broadcast(self.cells, self.estimated_bytes, self.broadcast_limit)


def build_zone_index(
    zones: DataFrame,
    id_col: str = "GEOID",
    geom_col: str = "geometry",
    cell: float | None = None,
    cells_per_zone: float = 3.0,
    broadcast_limit: float = DEFAULT_BROADCAST_LIMIT,
) -> ZoneIndex:
    """Index polygon zones (one or more rows per id) for the joins below.

    ``cell`` defaults to the median zone bounding-box side divided by
    ``cells_per_zone``, measured with one small aggregate over the zones.
    """
    z = zones.select(
        F.col(id_col).alias("id"),
        G.canonical_edges(geom_col).alias("edges"),
        G.bbox(geom_col).alias("b"),
    ).select("id", "edges", "b.*")
    # Bounded by the zones.  Written once to the shared folder, so the
    # geometry expressions are evaluated once and stay out of later plans,
    # and a lost executor does not recompute them.
    z = cut_lineage(z)

    stats = z.agg(
        F.percentile_approx(F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")), 0.5).alias("side"),
        F.min("minx").alias("x0"), F.min("miny").alias("y0"),
        F.max("maxx").alias("x1"), F.max("maxy").alias("y1"),
        F.max(F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))).alias("widest"),
        F.sum(F.size("edges")).alias("zone_edges"), F.count(F.lit(1)).alias("zone_rows"),
    ).first()
    if stats is None or stats["x0"] is None:
        raise ValueError("no zones to index")
    if cell is None:
        side = stats["side"] or 1.0
        cell = side / cells_per_zone if side > 0 else 1.0
    s = float(cell)
    cells = cut_lineage(_quartered(z, s, stats["widest"]).select("id", "cx", "cy", "full", "edges"))
    size = cells.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("edges")).alias("edges")).first()
    est = (size["rows"] or 0) * _ROW_BYTES + (size["edges"] or 0) * _EDGE_BYTES
    est += (stats["zone_rows"] or 0) * _ROW_BYTES + (stats["zone_edges"] or 0) * _EDGE_BYTES
    return ZoneIndex(
        cell=s,
        cells=cells,
        zones=z,
        extent=(stats["x0"], stats["y0"], stats["x1"], stats["y1"]),
        estimated_bytes=float(est),
        id_col=id_col,
        broadcast_limit=broadcast_limit,
    )


def _quartered(zones: DataFrame, s: float, widest: float) -> DataFrame:
    """Cells (id, cx, cy, full, edges) of side ``s`` that each zone reaches.

    A zone starts as at most 33 x 33 blocks that cover it, which are cells for
    zones of ordinary size, and blocks are cut into quarters until they are cells.  A quarter takes only the edges that matter in it, and
    from a block that no edge touches on, none are carried at all, so a huge
    zone never hands its whole outline to every cell.
    """
    no_edges = F.array().cast("array<struct<ax:double,ay:double,bx:double,by:double>>")
    span = F.greatest(*[F.floor(F.col(f"max{c}") / s) - F.floor(F.col(f"min{c}") / s) + 1 for c in "xy"])
    level = F.greatest(F.ceil(F.log2(span.cast("double"))).cast("int") - DIRECT, F.lit(0))
    corner = lambda bound: F.expr(f"shiftright({bound}, start)")
    blocks = (
        zones.withColumn("start", level)
        .withColumns({f"{end}{c}": F.floor(F.col(f"{end}{c}") / s).cast("long") for end in ("min", "max") for c in "xy"})
        .select("id", "edges", "start", "miny", "maxy", F.explode(F.sequence(corner("minx"), corner("maxx"))).alias("cx"))
        .select("id", "edges", "start", "cx", F.explode(F.sequence(corner("miny"), corner("maxy"))).alias("cy"))
        .withColumn("full", F.lit(False))
    )
    eps = s * 1e-9
    for depth in range(max(math.ceil(math.log2(widest / s + 2)) - DIRECT, 0), -1, -1):
        side = s * 2**depth
        if depth:  # blocks of this size or larger, before they are cut
            now = F.col("start") == depth
        else:
            now = F.lit(True)
        x0, x1 = F.col("cx") * side - eps, (F.col("cx") + 1) * side + eps
        y0, y1 = F.col("cy") * side - eps, (F.col("cy") + 1) * side + eps
        # Edges that a point of the block can cross with a ray to +x or lie on.
        strip = F.filter("edges", lambda e: (e["by"] >= y0) & (e["ay"] <= y1) & (F.greatest(e["ax"], e["bx"]) >= x0))
        touched = F.exists("edges", lambda e: F.least(e["ax"], e["bx"]) <= x1)
        inside = G.contains_point(F.col("edges"), (F.col("cx") + 0.5) * side, (F.col("cy") + 0.5) * side)
        open_now = now & ~F.col("full")
        blocks = (
            blocks.withColumn("edges", F.when(open_now, strip).otherwise(F.col("edges")))
            .withColumn("touched", ~open_now | touched)
            .withColumn("full", F.col("full") | (~F.col("touched") & inside))
            .filter("touched or full")
            .withColumn("edges", F.when(F.col("full"), no_edges).otherwise(F.col("edges")))
            .drop("touched")
        )
        if depth:
            quarters = F.array(*[F.struct((F.col("cx") * 2 + i).alias("cx"), (F.col("cy") * 2 + j).alias("cy")) for i in (0, 1) for j in (0, 1)])
            blocks = (
                blocks.withColumn("quarter", F.explode(F.when(now, quarters).otherwise(F.array(F.struct("cx", "cy")))))
                .withColumns({"cx": F.col("quarter.cx"), "cy": F.col("quarter.cy"), "start": F.when(now, depth - 1).otherwise(F.col("start"))})
                .drop("quarter")
            )
    return blocks


def points_in_zones(points: DataFrame, index: ZoneIndex, x: str, y: str, how: str = "inner") -> DataFrame:
    """Join points to every zone containing them, boundary included and holes
    excluded; a point on a shared edge or corner matches each zone touching
    it.  ``how='left'`` keeps unmatched points with a null zone id.

    The exact test sits in the join condition, so a left join needs no row id
    and no second pass.
    """
    s = index.cell
    p = points.withColumn("_cx", F.floor(F.col(x) / s).cast("long")).withColumn(
        "_cy", F.floor(F.col(y) / s).cast("long")
    )
    c = index.cell_side().select(
        F.col("id").alias(index.id_col), F.col("cx").alias("_zcx"), F.col("cy").alias("_zcy"),
        F.col("full").alias("_full"), F.col("edges").alias("_edges"),
    )
    cond = (
        (p["_cx"] == c["_zcx"]) & (p["_cy"] == c["_zcy"])
        & (c["_full"] | G.contains_point(c["_edges"], p[x], p[y]))
    )
    out = p.join(c, cond, how)
    return out.drop("_cx", "_cy", "_zcx", "_zcy", "_full", "_edges")


def boundary_pyramid(index: ZoneIndex) -> tuple[DataFrame, int]:
    """Cells touched by zone boundaries, at every level from the index's own
    cells (0) up to the first that covers all zones with at most 8 x 8 cells.

    Columns: level, cx, cy, the boundary's box in the cell (minx, miny, maxx,
    maxy) and its outermost points (west, east: x and y; south, north: y and
    x).  Also returns the highest level.
    """
    s = index.cell
    x0, y0, x1, y1 = index.extent_cells
    top = 0
    while (x1 >> 2 * top) - (x0 >> 2 * top) > 7 or (y1 >> 2 * top) - (y0 >> 2 * top) > 7:
        top += 1
    left, low = F.col("cx") * s, F.col("cy") * s
    touching = F.filter("edges", lambda e: (
        (F.greatest(e["ax"], e["bx"]) >= left - s * 1e-9) & (F.least(e["ax"], e["bx"]) <= left + s * (1 + 1e-9))
        & (e["by"] >= low - s * 1e-9) & (e["ay"] <= low + s * (1 + 1e-9))
    ))
    ends = lambda first, second: F.flatten(F.transform("touching", lambda e: F.array(
        F.struct(e["a" + first].alias(first), e["a" + second].alias(second)),
        F.struct(e["b" + first].alias(first), e["b" + second].alias(second)),
    )))
    bounds = (
        index.cells.filter(~F.col("full")).select("cx", "cy", touching.alias("touching"))
        .select("cx", "cy", ends("x", "y").alias("xy"), ends("y", "x").alias("yx"))
        .select("cx", "cy", F.array_min("xy").alias("west"), F.array_max("xy").alias("east"),
                F.array_min("yx").alias("south"), F.array_max("yx").alias("north"))
        .withColumns({
            "minx": F.greatest(left, "west.x"), "maxx": F.least(left + s, "east.x"),
            "miny": F.greatest(low, "south.y"), "maxy": F.least(low + s, "north.y"),
        })
    )
    up = lambda c: F.expr(f"shiftright({c}, 2 * level)").alias(c)
    pyramid = (
        bounds.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .groupBy("level", up("cx"), up("cy"))
        .agg(*[F.min(c).alias(c) for c in ("minx", "miny", "west", "south")],
             *[F.max(c).alias(c) for c in ("maxx", "maxy", "east", "north")])
    )
    return cut_lineage(pyramid), top


def nearest_cells(points: DataFrame, index: ZoneIndex, key: str, x: str, y: str) -> DataFrame:
    """For each point, the index cells that may hold the nearest boundary:
    key, _px, _py, _qx and _qy (the cell).  Nearly always a handful."""
    finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))  # false for NaN, which Spark orders last
    near = points.filter(finite).select(F.col(key), F.col(x).alias("_px"), F.col(y).alias("_py"))
    pyramid, top = boundary_pyramid(index)
    x0, y0, x1, y1 = (c >> 2 * top for c in index.extent_cells)
    corners = [F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in range(x0, x1 + 1) for j in range(y0, y1 + 1)]
    below = [F.struct((F.col("_qx") * 4 + i).alias("x"), (F.col("_qy") * 4 + j).alias("y")) for i in range(4) for j in range(4)]
    away = lambda low, high, at: F.greatest(F.col(low) - F.col(at), F.col(at) - F.col(high), F.lit(0.0))
    to = lambda point: F.hypot(F.col(f"{point}.x") - F.col("_px"), F.col(f"{point}.y") - F.col("_py"))
    for level in range(top, -1, -1):
        # No level has more rows than the index, and a row is at most twice as wide.
        cells = maybe_broadcast(pyramid.filter(F.col("level") == level), 2 * index.estimated_bytes, index.broadcast_limit)
        near = (
            near.withColumn("_q", F.explode(F.array(*(corners if level == top else below))))
            .withColumns({"_qx": F.col("_q.x").cast("long"), "_qy": F.col("_q.y").cast("long")})
            .join(cells, (F.col("_qx") == F.col("cx")) & (F.col("_qy") == F.col("cy")))
            .withColumns({
                "_least": F.hypot(away("minx", "maxx", "_px"), away("miny", "maxy", "_py")),
                "_most": F.least(*map(to, ("west", "east", "south", "north"))),
            })
            .withColumn("_most", F.min("_most").over(Window.partitionBy(key)))
            .filter(F.col("_least") <= F.col("_most") * (1 + 1e-14) + index.cell * 1e-9)
            .select(key, "_px", "_py", "_qx", "_qy")
        )
    return near


def nearest_zones(points: DataFrame, index: ZoneIndex, key: str, x: str, y: str) -> DataFrame:
    """For each point (one row per ``key``), the zone at least planar distance
    to its boundary, with that distance; ties go to the least zone id.

    There is no distance cap.  Points without finite coordinates have no
    nearest zone and no row.
    """
    near = nearest_cells(points, index, key, x, y)
    # Every edge that touches a cell is in the cell's list.
    cells = index.cell_side().filter(~F.col("full")).select("id", "cx", "cy", "edges")
    return (
        near.join(cells, (F.col("_qx") == F.col("cx")) & (F.col("_qy") == F.col("cy")))
        .withColumn("distance", G.distance_to_edges(F.col("edges"), F.col("_px"), F.col("_py")))
        .groupBy(key).agg(F.min(F.struct("distance", "id")).alias("best"))
        .select(key, F.col("best.id").alias(index.id_col), "best.distance")
    )
