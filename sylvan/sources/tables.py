"""Fixed schemas for the study's raw tables and a reader that applies them.

Columns are bound by name, never by position, and the reader selects only the
declared columns, so a Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sylvan.functions.geometry import GEOMETRY_TYPE

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

TRACTS_SCHEMA = T.StructType(
    [
        T.StructField("GEOID", S),
        T.StructField("COUNTY", S),
        T.StructField("AREALAND", L),
        T.StructField("AREAWATER", L),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
)

COMPLAINTS_SCHEMA = T.StructType(
    [
        T.StructField("CMPLNT_NUM", L),
        T.StructField("CMPLNT_FR_DT", S),
        T.StructField("CMPLNT_FR_TM", S),
        T.StructField("RPT_DT", S),
        T.StructField("OFNS_DESC", S),
        T.StructField("LAW_CAT_CD", S),
        T.StructField("BORO_NM", S),
        T.StructField("PREM_TYP_DESC", S),
        T.StructField("PD_DESC", S),
        T.StructField("Latitude", D),
        T.StructField("Longitude", D),
    ]
)

PLANTINGS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", L),
        T.StructField("plnt_seas", S),
        T.StructField("boro", S),
        T.StructField("trees_planted", L),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
)

# Coded survey estimates of the first batch: income, poverty, race and
# ethnicity, population and degree holders by sex.
SURVEY_BATCH1_CODES = (
    "B19013_001E",
    "B17001_002E", "B17001_001E",
    "B02001_002E", "B02001_003E",
    "B03002_012E",
    "B01001_001E",
    "B01003_001E",
    "B15002_001E",
    "B15002_015E", "B15002_016E", "B15002_017E", "B15002_018E",
    "B15002_032E", "B15002_033E", "B15002_034E", "B15002_035E",
)

# Unemployed persons by sex and age group (items 8+7j and 94+7j, j = 0..9).
UNEMPLOYED_CODES = tuple(f"B23001_{c:03d}E" for c in [8, 15, 22, 29, 36, 43, 50, 57, 64, 71]) + tuple(
    f"B23001_{c:03d}E" for c in [94, 101, 108, 115, 122, 129, 136, 143, 150, 157]
)
# Labour force by sex and age group (items 6+7j and 92+7j, j = 0..9).
LABOUR_FORCE_CODES = tuple(f"B23001_{c:03d}E" for c in [6, 13, 20, 27, 34, 41, 48, 55, 62, 69]) + tuple(
    f"B23001_{c:03d}E" for c in [92, 99, 106, 113, 120, 127, 134, 141, 148, 155]
)
SURVEY_BATCH2_CODES = UNEMPLOYED_CODES + LABOUR_FORCE_CODES
SURVEY_KEYS = ("state", "county", "tract")


def _survey_schema(codes) -> T.StructType:
    return T.StructType([T.StructField(c, S) for c in codes] + [T.StructField(k, S) for k in SURVEY_KEYS])


SURVEY_BATCH1_SCHEMA = _survey_schema(SURVEY_BATCH1_CODES)
SURVEY_BATCH2_SCHEMA = _survey_schema(SURVEY_BATCH2_CODES)

SCHEMAS = {
    "tracts": TRACTS_SCHEMA,
    "complaints": COMPLAINTS_SCHEMA,
    "plantings": PLANTINGS_SCHEMA,
    "acs_batch1": SURVEY_BATCH1_SCHEMA,
    "acs_batch2": SURVEY_BATCH2_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())
