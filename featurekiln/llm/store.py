"""Intermediate tables of multi-step jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurekiln.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: later steps neither recompute ``df`` nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
