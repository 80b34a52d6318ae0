"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

The folder comes from the session (spark.checkpoint.dir), which a cluster points at shared storage;
jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder; DataFrame.checkpoint() is pointed at it too when the context has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/meteostar/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
