"""Shared folders for materialized intermediates and job outputs.

Intermediates that must not be recomputed (range-partitioned rankings, stream
state, stored tables written by a job) live under the cluster's reliable
checkpoint folder, ``spark.checkpoint.dir``. The folder is read from the
session. Only a local-mode session without one gets a private temporary folder,
so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplytics-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that materialized intermediates survive the loss of an executor"
        )
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result depends on a sampled plan choice (range partition bounds)
    and must not change between two uses; a lost executor then re-reads the
    checkpoint instead of recomputing with different bounds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
