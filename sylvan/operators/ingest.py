"""Study rules applied to the raw tables: land tracts, study complaints,
planted sites and planting seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C
from sylvan.functions import geometry as G


def land_tracts(tracts: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracts with standardised ids and boroughs, water tracts removed.

    A GEOID is water if any of its rows has AREALAND exactly 0 (a null area is
    not water); every row of a water GEOID goes.  The water list is a
    distinct-id aggregate of the tracts, so the anti join stays small.
    """
    t = tracts.withColumn("GEOID", C.normalize_id("GEOID", config.geoid_width))
    water = t.filter(F.col("AREALAND") == 0).select("GEOID").distinct()
    return t.join(water, "GEOID", "left_anti").select(
        "GEOID",
        "COUNTY",
        C.borough_of("COUNTY", config).alias("borough"),
        "AREALAND",
        "AREAWATER",
        "geometry",
    )


def water_tract_ids(tracts: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    t = tracts.withColumn("GEOID", C.normalize_id("GEOID", config.geoid_width))
    return t.filter(F.col("AREALAND") == 0).select("GEOID").distinct()


def land_tract_ids(land: DataFrame) -> DataFrame:
    """One row per land GEOID with its borough (the least, should a padded id
    repeat)."""
    return land.groupBy("GEOID").agg(F.min("borough").alias("borough"))


def category_ok(config: StudyConfig = DEFAULT_CONFIG) -> Column:
    return F.col("OFNS_DESC").isin(list(config.categories))


def coordinates_ok(config: StudyConfig = DEFAULT_CONFIG) -> Column:
    return (
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
        & F.col("Latitude").between(config.lat_min, config.lat_max)
        & F.col("Longitude").between(config.lon_min, config.lon_max)
    )


def study_complaints(
    complaints: DataFrame, config: StudyConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Complaints of the study categories, years and coordinate box, with
    their offence year and the columns in ``keep``.  Copies stay copies.

    The category and coordinate rules are plain comparisons, so they reach
    the Parquet scan as pushed filters; the date rule runs after.
    """
    year = C.parse_mdy_year("CMPLNT_FR_DT")
    return (
        complaints.filter(category_ok(config) & coordinates_ok(config))
        .select("CMPLNT_NUM", year.alias("year"), "OFNS_DESC", "Latitude", "Longitude", *keep)
        .filter(F.col("year").between(config.year_start, config.year_end))
    )


def rejection_reason(config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """The first study rule a raw complaint fails, or null if it passes them."""
    year = C.parse_mdy_year("CMPLNT_FR_DT")
    return (
        F.when(~category_ok(config) | F.col("OFNS_DESC").isNull(), "category")
        .when(year.isNull(), "date")
        .when(~year.between(config.year_start, config.year_end), "year")
        .when(~coordinates_ok(config), "coordinates")
    )


def planting_season_years(plantings: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Planting year of every planted block, and whether it falls in the
    programme (year at least the programme start)."""
    y = C.season_year("plnt_seas", config.season_base)
    return plantings.select(
        "site_id",
        "plnt_seas",
        y.alias("planting_year"),
        F.when(y.isNotNull(), y >= config.programme_start).alias("in_programme"),
    )


def prepare_sites(plantings: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Programme sites with planting year and projected centroid (UTM metres).

    The centroid is taken after projecting every vertex, as the distances
    and areas it weighs by are only meaningful in metres.
    """
    y = C.season_year("plnt_seas", config.season_base)
    projected = G.project_geometry("geometry", config.central_meridian)
    return (
        plantings.select("site_id", y.alias("planting_year"), "geometry")
        .filter(F.col("planting_year").isNotNull() & (F.col("planting_year") >= config.programme_start)
                & F.col("geometry").isNotNull())
        .select("site_id", "planting_year", projected.alias("g"))
        .select("site_id", "planting_year", G.centroid("g").alias("c"))
        .select("site_id", "planting_year", F.col("c.x").alias("x"), F.col("c.y").alias("y"))
    )


def projected_tracts(land: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Land tracts with every vertex in UTM metres."""
    return land.select("GEOID", G.project_geometry("geometry", config.central_meridian).alias("geometry"))


def tract_vertices(land: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per boundary vertex with zero-based part, ring and vertex
    positions, projected to UTM metres."""
    v = (
        land.select("GEOID", F.posexplode("geometry.parts").alias("part", "rings"))
        .select("GEOID", "part", F.posexplode("rings").alias("ring", "verts"))
        .select("GEOID", "part", "ring", F.posexplode("verts").alias("vertex", "p"))
    )
    proj = G.utm_point(F.col("p"), config.central_meridian)
    return v.select(
        "GEOID",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        proj.alias("q"),
    ).select("GEOID", "part", "ring", "vertex", F.col("q.x").alias("x"), F.col("q.y").alias("y"))
