"""Jobs that save results or keep them current: CSV export, the full study
run, the streaming counts and the batch-by-batch panel refresh.

Exports go to a folder under the session's shared folder named after the job
and the input folder, so a rerun replaces them.  The jobs that keep state (the
streams and the batch refresh) resume from the ``work_dir`` or ``store`` that
the caller names; without one they start anew, so a table that was replaced
under its old name is read again in full.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.config import DEFAULT_CONFIG, StudyConfig
from sylvan.operators import balance as B
from sylvan.plans import queries as Q
from sylvan.plans.study import Study
from sylvan.session import new_run_dir, save_table, shared_dir
from sylvan.sources.csv import read_csv, write_csv
from sylvan.sources.raw import RawFiles, raw_tables
from sylvan.streaming import complaints as S
from sylvan.streaming import refresh as R


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for one job over one input folder."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), job, digest)


def study_outputs(st: Study) -> dict[str, DataFrame]:
    """The four saved tables of a study run, sharing one set of stages."""
    estimates = Q._estimates(Q.E.event_study(st.panel, "any_crime", config=st.config))
    features = B.demographic_features(st.table("acs_batch1"), st.table("acs_batch2"), st.config)
    moments = B.arm_moments(B.features_with_treatment(features, st.summary))
    balance = B.balance_table(moments, B.welch_tests(moments))
    return {"panel": st.panel, "tract_summary": st.summary, "estimates": estimates, "balance": balance}


def export_csv(outputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV (header, RFC 4180 quoting, nulls empty),
    replacing earlier files; one row per output with the records written,
    counted by reading the files back."""
    spark = next(iter(outputs.values())).sparkSession
    rows = []
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path)
        rows.append((name, read_csv(spark, path, df.columns).count()))
    return spark.createDataFrame(rows, "output string, rows long")


def export_results_csv(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Save panel, tract summary, estimates and balance table as CSV."""
    return export_csv(study_outputs(Study(spark, data_dir, config)), job_dir(spark, "export_results_csv", data_dir))


def run_full_study(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw tables to saved panel, tract summary, estimates and balance table
    (Parquet, replaced on rerun); one row per output with its row count."""
    out_dir = job_dir(spark, "run_full_study", data_dir)
    rows = []
    for name, df in study_outputs(Study(spark, data_dir, config)).items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "output string, rows long")


def study_from_files(
    spark: SparkSession, files: RawFiles, out_dir: str | None = None, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Downloaded files to saved panel, tract summary, estimates and balance
    table (Parquet under ``out_dir``, replaced on rerun); returns the panel."""
    outputs = study_outputs(Study(spark, config=config, tables=raw_tables(spark, files)))
    return {name: save_table(df, name, out_dir) for name, df in outputs.items()}["panel"]


def streaming_panel_counts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG, work_dir: str | None = None
) -> DataFrame:
    """Panel counts maintained by a streaming aggregation over the
    complaints table read as a stream; resumes from its checkpoint."""
    st = Study(spark, data_dir, config)
    base = work_dir or new_run_dir(spark, "streaming_panel_counts")
    out_dir = os.path.join(base, "updates")
    q = S.stream_panel_counts(S.complaint_stream(spark, data_dir), st.tract_index, out_dir,
                              os.path.join(base, "checkpoint"), config)
    q.awaitTermination()
    return S.panel_counts_from_stream(spark, st.tract_ids, out_dir, config)


def streaming_complaint_tracts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG, work_dir: str | None = None
) -> DataFrame:
    """Complaint-tract pairs appended by a streaming query; exactly once."""
    st = Study(spark, data_dir, config)
    base = work_dir or new_run_dir(spark, "streaming_complaint_tracts")
    out_dir = os.path.join(base, "pairs")
    q = S.stream_complaint_tracts(S.complaint_stream(spark, data_dir), st.tract_index, out_dir,
                                  os.path.join(base, "checkpoint"), config)
    q.awaitTermination()
    pairs = spark.read.schema("CMPLNT_NUM long, year int, OFNS_DESC string, GEOID string").parquet(out_dir)
    return pairs.select("CMPLNT_NUM", F.col("year").cast("int"), "OFNS_DESC", "GEOID")


def refresh_panel_with_batches(
    spark: SparkSession,
    data_dir: str,
    batches: list[tuple[str, DataFrame]],
    store: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Apply complaint batches, in order, to the stored panel counts of the
    tracts and plantings in ``data_dir``; returns the stored counts."""
    st = Study(spark, data_dir, config)
    store = store or new_run_dir(spark, "incremental_panel_refresh")
    for batch_id, rows in batches:
        R.apply_batch(spark, store, batch_id, rows, st.tract_index, st.tract_ids, config)
    return R.stored_panel(spark, store, st.tract_ids, config)
