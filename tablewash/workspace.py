"""Where jobs keep what they write: step tables, side outputs, lineage cuts.

The folder is the one the cluster names in ``spark.checkpoint.dir`` (shared,
reliable storage). Only when that setting is absent in a local session a fresh
folder is made for this session and registered as the checkpoint dir; on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "tablewash"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs write step tables and checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="tablewash-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{_SUBDIR}/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df):
    """Use every core for CPU-heavy per-row work when the scan yields fewer splits
    than the session has cores (a small table in one file and row group).
    Large inputs already have more splits than cores and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
