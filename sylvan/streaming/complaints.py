"""Complaint counts and tract assignments kept current as complaints arrive.

Both jobs read the complaints table as a file stream with its fixed schema,
apply the study rules, and join each arriving complaint to the static land
tract index (a broadcast stream-static join; the index is bounded by the
tracts).  Progress is checkpointed, so a stopped run resumes where it left
off without losing or repeating rows:

* ``stream_panel_counts`` keeps a running count per tract, year and category
  in streaming state.  There is no watermark: a report of any age still
  counts in its offence year, and the state is bounded by the number of keys
  (tracts x years x categories), not by time.  Each micro-batch writes the
  keys it changed into its own batch folder, replaced whole if the batch is
  replayed, so the sink is idempotent; the current count of a key is its
  value in the latest batch that touched it.
* ``stream_complaint_tracts`` appends the complaint-tract pairs to a Parquet
  table through the file sink, whose commit log makes the output exactly
  once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.operators import ingest
from sylvan.operators.panel import complaint_tract_pairs, tract_year_category_grid
from sylvan.operators.spatial import ZoneIndex
from sylvan.session import path_exists
from sylvan.sources.tables import COMPLAINTS_SCHEMA


def complaint_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``complaints`` table of a folder, one file or a folder of part
    files, read as a file stream."""
    reader = spark.readStream.schema(COMPLAINTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain stream path must be a folder; a pattern matches a file as well.
    return reader.parquet(os.path.join(data_dir, "complaints.parque[t]"))


def stream_panel_counts(
    stream: DataFrame,
    index: ZoneIndex,
    out_dir: str,
    checkpoint_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Start the running-count query; returns the ``StreamingQuery``."""
    pairs = complaint_tract_pairs(ingest.study_complaints(stream, config), index)
    counts = pairs.groupBy("GEOID", "year", "OFNS_DESC").agg(F.count(F.lit(1)).alias("crime_count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running count per key from the batch folders."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], "GEOID string, year int, OFNS_DESC string, crime_count long")
    updates = spark.read.parquet(out_dir)
    return updates.groupBy("GEOID", "year", "OFNS_DESC").agg(
        F.max_by("crime_count", "batch_id").cast("long").alias("crime_count")
    )


def panel_counts_from_stream(
    spark: SparkSession, tract_ids: DataFrame, out_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every land tract x year x category with its current count (0 if none)."""
    grid = tract_year_category_grid(tract_ids.select("GEOID"), config)
    counts = current_counts(spark, out_dir)
    return grid.join(counts, ["GEOID", "year", "OFNS_DESC"], "left").select(
        "GEOID", F.col("year").cast("int"), "OFNS_DESC",
        F.coalesce(F.col("crime_count"), F.lit(0)).cast("long").alias("crime_count"),
    )


def stream_complaint_tracts(
    stream: DataFrame,
    index: ZoneIndex,
    out_dir: str,
    checkpoint_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Start the pair-appending query; returns the ``StreamingQuery``."""
    pairs = complaint_tract_pairs(ingest.study_complaints(stream, config), index)
    writer = pairs.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_dir)
