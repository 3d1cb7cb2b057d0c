"""Readers for saved web-service responses: GeoJSON boundary collections and
survey responses shaped as a JSON array whose first row names the columns.

A survey response is one JSON document per call and bounded in size, so each is
read by one task.  A boundary collection may cover a whole country, so it is cut
into its features first (see ``sylvan.sources.json_objects``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG
from sylvan.sources.json_objects import inner_objects

# Coordinates are kept as raw JSON text: their nesting depends on the type.
_FEATURE = """type string, properties struct<GEOID: string, AREALAND: bigint, AREAWATER: bigint>,
    geometry struct<type: string, coordinates: string>"""

_RING = "array<array<double>>"


def _to_points(ring):
    return F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))


def geojson_geometry(kind, coordinates):
    """GeoJSON geometry (type, raw coordinates text) to the geometry struct."""
    polygon = F.from_json(coordinates, f"array<{_RING}>")
    multi = F.from_json(coordinates, f"array<array<{_RING}>>")
    line = F.from_json(coordinates, _RING)
    point = F.from_json(coordinates, "array<double>")
    parts = (
        F.when(kind == "Polygon", F.array(F.transform(polygon, _to_points)))
        .when(kind == "MultiPolygon", F.transform(multi, lambda p: F.transform(p, _to_points)))
        .when(kind == "LineString", F.array(F.array(_to_points(line))))
        .when(kind == "MultiLineString", F.transform(polygon, lambda r: F.array(_to_points(r))))
        .when(kind == "Point", F.array(F.array(F.array(F.struct(point[0].alias("x"), point[1].alias("y"))))))
    )
    return F.when(kind.isNotNull(), F.struct(kind.alias("kind"), parts.alias("parts")))


def read_geojson(
    spark: SparkSession,
    paths: str | Sequence[str],
    regions: Mapping[str, str] = dict(DEFAULT_CONFIG.county_borough),
    region_pattern: str = r"([0-9]{3})[^/]*$",
) -> DataFrame:
    """One row per feature of saved GeoJSON FeatureCollections, tagged with
    the region of its file: ``region_pattern`` extracts a county code from the
    file path and ``regions`` names it.  One large file is read by many tasks."""
    code = F.regexp_extract("path", region_pattern, 1)
    lookup = F.create_map(*[x for k, v in regions.items() for x in (F.lit(k), F.lit(v))])
    feats = inner_objects(spark, paths).select(F.from_json("record", _FEATURE).alias("f"), code.alias("county")).filter("f.type = 'Feature'")
    return feats.select(
        F.col("f.properties.GEOID").alias("GEOID"),
        F.col("f.properties.AREALAND").alias("AREALAND"),
        F.col("f.properties.AREAWATER").alias("AREAWATER"),
        geojson_geometry(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geometry"),
        F.col("county").alias("COUNTY"),
        F.try_element_at(lookup, F.col("county")).alias("borough"),
    )


def read_header_json(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of saved responses that are JSON arrays of arrays of text whose
    first inner array names the columns; ``columns`` selects by name (a name
    missing from a response gives null)."""
    docs = spark.read.option("wholetext", True).text(paths)
    arr = F.from_json("value", "array<array<string>>")
    parsed = docs.select(arr.alias("a")).select(
        F.element_at("a", 1).alias("header"),
        F.explode(F.slice("a", 2, F.greatest(F.size("a") - 1, F.lit(0)))).alias("row"),
    )
    m = parsed.select(F.map_from_arrays("header", "row").alias("m"))
    if columns is None:
        first = parsed.select("header").first()
        columns = list(first.header) if first else []
    return m.select(*[F.try_element_at("m", F.lit(c)).alias(c) for c in columns])
