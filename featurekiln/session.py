"""Session helpers: fresh working folders under the cluster's shared checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (never a machine-local default)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job that writes tables."""
    return f"{shared_dir(spark)}/featurekiln/{name}-{uuid.uuid4().hex[:12]}"
