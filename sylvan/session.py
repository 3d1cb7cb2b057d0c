"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a side that is hinted for broadcast.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own; on a cluster a
    machine-local folder would be lost with its executor, so the setting is
    required there.
    """
    conf = spark.sparkContext.getConf()
    d = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="sylvan-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def maybe_broadcast(df: DataFrame, estimated_bytes: float, limit: float = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast only when the measured size estimate is within the
    limit; otherwise leave the join to a shuffle (and AQE's skew handling)."""
    return F.broadcast(df) if estimated_bytes <= limit else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for counting and again for writing; the cache is
    dropped afterwards, as later reads come from the checkpoint files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def save_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    It goes to ``out_dir/name``, replacing an earlier one, or without
    ``out_dir`` to a new folder under the shared folder, so that tables of
    earlier runs stay readable.
    """
    path = os.path.join(out_dir or new_run_dir(df.sparkSession, "saved"), name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
