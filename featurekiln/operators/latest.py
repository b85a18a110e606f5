"""Latest value per key: the online-store view of a feature history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str] = ("event_timestamp", "created_timestamp")) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order`` values.

    Expressed as ``max(struct(order..., other columns...))`` per key, so Spark
    pre-aggregates map-side: a hot key costs one row per input partition in
    the shuffle, never a whole group in one task.  Ties on ``order`` resolve to
    the greatest remaining values, which makes exact copies collapse and the
    choice independent of partitioning.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    return (df.where(cond).groupBy(*keys).agg(packed)
            .select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def upsert_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ("event_timestamp", "created_timestamp")) -> DataFrame:
    """Merge ``batch`` into a latest-value table; older event times never win."""
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_key(merged, keys, order)


def mask_expired(df: DataFrame, time_col: str, end, ttl_us: int, columns: Sequence[str]) -> DataFrame:
    """Null every feature of rows older than ``end - ttl`` (the rows themselves stay)."""
    from featurekiln.functions.scalar import micros_between

    fresh = micros_between(F.col(time_col), end) <= F.lit(ttl_us)
    return df.select(*[F.when(fresh, F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
