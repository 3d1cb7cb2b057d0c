"""Stored panel counts refreshed batch by batch, restartable after a stop.

The store is a folder of versions.  Version ``n`` holds the full panel
counts after ``n`` batches (``panel``) and the ids of the batches applied so
far (``applied``); a version counts only once its ``applied`` table is
committed.  Applying a batch:

1. finds the latest committed version and skips the batch if its id is
   already recorded there (a replayed batch is never counted twice);
2. counts the batch's study complaints per tract, year and category (a
   spatial join and a map-side partial aggregate);
3. adds them to the previous version's counts by key (an upsert: a full
   outer join of two tables bounded by the number of keys) and writes the
   next version, then records the applied ids.

A run stopped part-way leaves at most an uncommitted version folder, which
the next attempt overwrites.  Repeated rows inside the data still count each
time: batches are counted, not de-duplicated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.operators import ingest
from sylvan.operators.panel import complaint_counts, complaint_tract_pairs, tract_year_category_grid
from sylvan.operators.spatial import ZoneIndex
from sylvan.session import list_dir, path_exists

KEYS = ["GEOID", "year", "OFNS_DESC"]
# Named for every read of the store, as Spark else starts a job to find them.
PANEL_SCHEMA = "GEOID string, year int, OFNS_DESC string, crime_count long"
APPLIED_SCHEMA = "batch_id string"


def _version_dir(store: str, n: int) -> str:
    return os.path.join(store, f"v={n:08d}")


def latest_version(spark: SparkSession, store: str) -> int:
    """Highest committed version number, 0 if none."""
    best = 0
    for name in list_dir(spark, store):
        if name.startswith("v="):
            n = int(name[2:])
            if n > best and path_exists(spark, os.path.join(_version_dir(store, n), "applied", "_SUCCESS")):
                best = n
    return best


def applied_batches(spark: SparkSession, store: str) -> set[str]:
    """Ids of the batches recorded in the latest committed version (one row
    per batch, so this is as small as the number of batches)."""
    v = latest_version(spark, store)
    if v == 0:
        return set()
    rows = spark.read.schema(APPLIED_SCHEMA).parquet(os.path.join(_version_dir(store, v), "applied")).collect()
    return {r.batch_id for r in rows}


def stored_panel(
    spark: SparkSession, store: str, tract_ids: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The current stored counts, every key present (0 before any batch)."""
    v = latest_version(spark, store)
    if v == 0:
        grid = tract_year_category_grid(tract_ids.select("GEOID"), config)
        return grid.select(*KEYS, F.lit(0).cast("long").alias("crime_count"))
    return spark.read.schema(PANEL_SCHEMA).parquet(os.path.join(_version_dir(store, v), "panel"))


def apply_batch(
    spark: SparkSession,
    store: str,
    batch_id: str,
    complaints: DataFrame,
    index: ZoneIndex,
    tract_ids: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> bool:
    """Fold one batch of raw complaint rows into the store; False if the
    batch was applied before."""
    v = latest_version(spark, store)
    done = applied_batches(spark, store)
    if batch_id in done:
        return False
    previous = stored_panel(spark, store, tract_ids, config)
    add = complaint_counts(complaint_tract_pairs(ingest.study_complaints(complaints, config), index))
    merged = previous.join(add.withColumnRenamed("crime_count", "_add"), KEYS, "left").select(
        *[F.col(k) for k in KEYS],
        (F.col("crime_count") + F.coalesce(F.col("_add"), F.lit(0))).cast("long").alias("crime_count"),
    )
    target = _version_dir(store, v + 1)
    merged.write.mode("overwrite").parquet(os.path.join(target, "panel"))
    ids = sorted(done | {batch_id})
    spark.createDataFrame([(i,) for i in ids], APPLIED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(target, "applied")
    )
    return True
