"""The study's tables read from the files a user downloads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import save_table
from sylvan.sources.csv import read_csv
from sylvan.sources.responses import read_geojson, read_header_json
from sylvan.sources.shapefile import read_shapefile
from sylvan.sources.tables import SCHEMAS


@dataclass(frozen=True)
class RawFiles:
    """Where the downloaded files lie."""

    complaints: str  # CSV with a header: a file or a folder of them
    plantings: str  # folder of shapefiles
    tracts: str | Sequence[str]  # GeoJSON responses, one county in each
    acs_batch1: str | Sequence[str]  # survey responses: JSON arrays whose first row names the columns
    acs_batch2: str | Sequence[str]
    county_in_path: str = r"([0-9]{3})[^/]*$"  # finds the county code in a boundary file's path


def raw_tables(spark: SparkSession, files: RawFiles) -> dict[str, DataFrame]:
    """The raw tables by name, with the columns and types of ``SCHEMAS``."""
    blocks = read_shapefile(spark, files.plantings)
    if "trees_plan" in blocks.columns:  # field names of the format end after ten letters
        blocks = blocks.withColumnRenamed("trees_plan", "trees_planted")
    found = {
        "complaints": read_csv(spark, files.complaints, schema=SCHEMAS["complaints"]),
        "plantings": blocks,
        "tracts": read_geojson(spark, files.tracts, region_pattern=files.county_in_path),
        "acs_batch1": read_header_json(spark, files.acs_batch1, SCHEMAS["acs_batch1"].names),
        "acs_batch2": read_header_json(spark, files.acs_batch2, SCHEMAS["acs_batch2"].names),
    }
    tables = {
        name: df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]) for name, df in found.items()
    }
    # A study reads the boundaries for several indexes and twice for each, so they are parsed once.
    return tables | {"tracts": save_table(tables["tracts"], "tracts")}
