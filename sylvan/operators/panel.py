"""Geocoding, treatment timing and the balanced tract x year x category panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.functions import columns as C
from sylvan.operators.spatial import ZoneIndex, nearest_zones, points_in_zones
from sylvan.session import cut_lineage


def complaint_tract_pairs(complaints: DataFrame, index: ZoneIndex) -> DataFrame:
    """Each study complaint with every land tract containing its point
    (x = longitude, y = latitude); complaints in no tract give no row."""
    return points_in_zones(complaints, index, "Longitude", "Latitude", "inner").select(
        "CMPLNT_NUM", "year", "OFNS_DESC", index.id_col
    )


def complaint_counts(pairs: DataFrame) -> DataFrame:
    """Pairs per tract, year and category.  The aggregate is partial on the
    map side, so only per-key counts cross the shuffle."""
    return pairs.groupBy("GEOID", "year", "OFNS_DESC").agg(F.count(F.lit(1)).alias("crime_count"))


def counts_of_places(places: DataFrame, index: ZoneIndex) -> DataFrame:
    """Complaint counts per tract, year and category from complaints that were
    already counted (``n``) by place, year and category."""
    found = points_in_zones(places, index, "Longitude", "Latitude", "inner")
    return found.groupBy(index.id_col, "year", "OFNS_DESC").agg(F.sum("n").alias("crime_count"))


def site_tract_assignment(sites: DataFrame, index: ZoneIndex) -> DataFrame:
    """Each site with the tracts containing its centroid ('within'); a site in
    none gets its single nearest tract ('nearest')."""
    # read twice below (matched and open sites): keep the one join result
    joined = cut_lineage(points_in_zones(sites, index, "x", "y", "left"))
    within = joined.filter(F.col(index.id_col).isNotNull()).select(
        "site_id", index.id_col, "planting_year", F.lit("within").alias("matched_by")
    )
    open_sites = joined.filter(F.col(index.id_col).isNull()).select("site_id", "planting_year", "x", "y")
    near = nearest_zones(open_sites, index, "site_id", "x", "y")
    nearest = near.join(open_sites.select("site_id", "planting_year"), "site_id").select(
        "site_id", index.id_col, "planting_year", F.lit("nearest").alias("matched_by")
    )
    return within.unionByName(nearest)


def nearest_land_tract(sites: DataFrame, index: ZoneIndex) -> DataFrame:
    """Nearest tract and its distance (metres) for sites inside no tract."""
    joined = points_in_zones(sites, index, "x", "y", "left")
    open_sites = joined.filter(F.col(index.id_col).isNull()).select("site_id", "x", "y")
    return nearest_zones(open_sites, index, "site_id", "x", "y").select(
        "site_id", index.id_col, F.col("distance").alias("distance_m")
    )


def first_planting(assignment: DataFrame) -> DataFrame:
    """Earliest planting year per tract; every listed tract is treated."""
    return (
        assignment.filter(F.col("GEOID").isNotNull())
        .groupBy("GEOID")
        .agg(F.min("planting_year").cast("int").alias("first_planting_year"))
        .withColumn("ever_treated", F.lit(1))
    )


def tract_years(tract_ids: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every tract for every study year, from the parameters (no cross join)."""
    return tract_ids.withColumn("year", F.explode(F.sequence(F.lit(config.year_start), F.lit(config.year_end))))


def tract_year_category_grid(tract_ids: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every tract x study year x study category."""
    cats = F.array(*[F.lit(c) for c in config.categories])
    return tract_years(tract_ids, config).withColumn("OFNS_DESC", F.explode(cats))


def timing_columns(df: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event time, binned event time and cohort from year and first year."""
    return (
        df.withColumn("rel_year", C.event_time("year", "first_planting_year"))
        .withColumn("rel_year_binned", C.bin_event_time("rel_year", config.rel_year_min, config.rel_year_max))
        .withColumn("cohort", F.coalesce(F.col("first_planting_year"), F.lit(0)).cast("int"))
    )


def event_time_columns(tract_ids: DataFrame, first: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    t = tract_years(tract_ids.select("GEOID"), config).join(
        first.select("GEOID", "first_planting_year"), "GEOID", "left"
    )
    return timing_columns(t, config).select(
        "GEOID", F.col("year").cast("int"), "first_planting_year", "rel_year", "rel_year_binned", "cohort"
    )


def complaint_grid(tract_ids: DataFrame, counts: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every land tract x year x category with its borough and complaint
    count (0 if none).  The grid is generated from parameters and joined to
    the already aggregated counts, so its size depends on the tracts only."""
    grid = tract_year_category_grid(tract_ids.select("GEOID", "borough"), config)
    return (
        grid.join(counts.filter(F.col("GEOID").isNotNull()), ["GEOID", "year", "OFNS_DESC"], "left")
        .withColumn("crime_count", F.coalesce(F.col("crime_count"), F.lit(0)).cast("long"))
        .withColumn("year", F.col("year").cast("int"))
        .withColumn("borough_year", C.interaction_key("borough", "year"))
    )


PANEL_COLUMNS = [
    "GEOID", "year", "OFNS_DESC", "crime_count", "borough", "first_planting_year", "ever_treated",
    "rel_year", "rel_year_binned", "cohort", "borough_year", "log_crime",
]


def build_panel(
    tract_ids: DataFrame,
    counts: DataFrame,
    first: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The balanced panel: every land tract x year x category with its
    complaint count (0 if none) and treatment timing columns.

    ``tract_ids`` holds one row per land GEOID with its borough.
    """
    p = (
        complaint_grid(tract_ids, counts, config)
        .join(first.select("GEOID", "first_planting_year"), "GEOID", "left")
        .withColumn("ever_treated", F.when(F.col("first_planting_year").isNotNull(), 1).otherwise(0).cast("int"))
    )
    return timing_columns(p, config).withColumn("log_crime", C.log_count("crime_count")).select(*PANEL_COLUMNS)


def unit_summary(tract_ids: DataFrame, first: DataFrame, assignment: DataFrame) -> DataFrame:
    """One row per land tract: status, first year, borough, sites assigned."""
    blocks = assignment.filter(F.col("GEOID").isNotNull()).groupBy("GEOID").agg(
        F.count(F.lit(1)).alias("blocks_planted")
    )
    return (
        tract_ids.select("GEOID", "borough")
        .join(first.select("GEOID", "first_planting_year"), "GEOID", "left")
        .join(blocks, "GEOID", "left")
        .select(
            "GEOID",
            F.when(F.col("first_planting_year").isNotNull(), 1).otherwise(0).cast("int").alias("ever_treated"),
            "first_planting_year",
            "borough",
            F.coalesce(F.col("blocks_planted"), F.lit(0)).cast("long").alias("blocks_planted"),
        )
    )


def tract_crime_totals(tract_ids: DataFrame, pairs: DataFrame) -> DataFrame:
    totals = pairs.groupBy("GEOID").agg(F.count(F.lit(1)).alias("complaints"))
    return tract_ids.select("GEOID").join(totals, "GEOID", "left").select(
        "GEOID", F.coalesce(F.col("complaints"), F.lit(0)).cast("long").alias("complaints")
    )


POOLED_LABEL = "ALL STUDY CATEGORIES"


def pool_categories(panel: DataFrame, label: str = POOLED_LABEL) -> DataFrame:
    """The panel summed over categories: one row per tract and year whose
    count is every study complaint there, under the category ``label``.
    Timing columns are constant within a tract-year and are carried; the
    aggregate is partial on the map side and bounded by tracts x years."""
    keys = ["GEOID", "year", "borough", "first_planting_year", "ever_treated", "rel_year", "rel_year_binned",
            "cohort", "borough_year"]
    return (
        panel.groupBy(*keys)
        .agg(F.sum("crime_count").cast("long").alias("crime_count"))
        .withColumn("OFNS_DESC", F.lit(label))
        .withColumn("log_crime", C.log_count("crime_count"))
        .select(*PANEL_COLUMNS)
    )


def neighbour_exposure(land: DataFrame, summary: DataFrame) -> DataFrame:
    """Neighbours of every tract of ``summary``: tracts of ``land`` whose
    shapes share a vertex exactly.  A vertex belongs to the few tracts that
    meet there, so the self-join on vertices stays in proportion to them."""
    vertices = land.select("GEOID", F.explode(F.flatten(F.flatten("geometry.parts"))).alias("v")).distinct()
    other = vertices.select(F.col("GEOID").alias("neighbour"), "v")
    pairs = vertices.join(other, "v").filter("GEOID <> neighbour").select("GEOID", "neighbour").distinct()
    status = summary.select(F.col("GEOID").alias("neighbour"), F.col("ever_treated").alias("t"), F.col("first_planting_year").alias("y"))
    near = pairs.join(status, "neighbour").groupBy("GEOID").agg(
        F.count("*").alias("neighbours"), F.sum("t").alias("treated_neighbours"), F.min("y").alias("first_neighbour_year")
    )
    zero = F.lit(0).cast("long")
    return summary.join(near, "GEOID", "left").select(
        "GEOID", "ever_treated", "first_planting_year", F.coalesce("neighbours", zero).alias("neighbours"),
        F.coalesce("treated_neighbours", zero).alias("treated_neighbours"), "first_neighbour_year",
    )


def borough_agreement(complaints: DataFrame, index: ZoneIndex, tract_ids: DataFrame) -> DataFrame:
    """Complaint rows by the borough they name (BORO_NM) and the borough whose
    land tract contains their point; '' stands for none.  A point on a border
    counts once for each different borough it touches."""
    name = F.upper(F.trim(F.coalesce(F.col("BORO_NM"), F.lit(""))))
    points = complaints.groupBy(name.alias("named"), "Longitude", "Latitude").agg(F.count("*").alias("n"))
    boroughs = tract_ids.select("GEOID", F.upper("borough").alias("borough"))
    located = (
        points_in_zones(points, index, "Longitude", "Latitude", "left").join(boroughs, "GEOID", "left")
        .select("named", "Longitude", "Latitude", "n", F.coalesce("borough", F.lit("")).alias("located")).distinct()
    )
    both = (F.col("named") != "") & (F.col("located") != "")
    return located.groupBy("named", "located").agg(F.sum("n").alias("rows")).withColumn(
        "agrees", F.when(both, F.col("named") == F.col("located"))
    )
