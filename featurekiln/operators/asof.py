"""Point-in-time (as-of) operators built from shuffles and windows.

The core question of a feature store is "what did we know about this key at
time t?".  Answering it row by row is a range join; answering it with one
window per key puts a hot key (one customer can hold a third of all events)
into a single task.  These operators instead split every key's timeline into
short buckets:

1. Within a bucket, probe rows and event rows are unioned and a running
   aggregate over ``(key, bucket)`` gives each probe everything earlier in its
   own bucket.  A hot key is spread over as many tasks as it has buckets.
2. Per ``(key, bucket)`` the rows are pre-aggregated into one summary row, and
   a window over these summaries carries each key's total from all earlier
   buckets.  A key has at most one summary per bucket of the time span,
   however many events it has.
3. The carried value is joined back on ``(key, bucket)``; the big side is
   already partitioned that way, so only the summary moves.

Any aggregate that combines associatively works: sums, counts, and max/min of
a struct (which is how "the newest row" is expressed).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.scalar import micros_between, ntz, to_micros

BUCKET = dt.timedelta(minutes=10)
_EPOCH = "1970-01-01 00:00:00"
_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
# Rows without a key or time match nothing.  They get buckets before all time, many of them, to spread over tasks.
_NEVER = -(1 << 62)
_SPREAD = 1024


def _bucket(ts: Column, keys: Sequence[str], width_us: int, row: Column) -> Column:
    usable = reduce(and_, [F.col(k).isNotNull() for k in keys], ts.isNotNull())
    at = F.floor(micros_between(ntz(_EPOCH), ts) / F.lit(width_us)).cast("long")
    return F.when(usable, at).otherwise(F.lit(_NEVER) + F.pmod(F.xxhash64(row), F.lit(_SPREAD)))


def _combine(kind: str, inner: Column, carried: Column) -> Column:
    if kind == "max":
        return F.greatest(inner, carried)
    if kind == "min":
        return F.least(inner, carried)
    if kind == "count":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))
    both_null = inner.isNull() & carried.isNull()
    total = F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))
    return F.when(both_null, F.lit(None)).otherwise(total)


def _carried(rows: DataFrame, keys: Sequence[str], kinds: Sequence[str]) -> DataFrame:
    """``_c0``, ``_c1``, ...: each ``(key, bucket)``'s aggregates of ``_a0``, ``_a1``, ... over all earlier buckets."""
    summary = rows.groupBy(*keys, "_b").agg(*[_PARTIAL[k](f"_a{i}").alias(f"_s{i}") for i, k in enumerate(kinds)])
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*keys, "_b", *[_CARRY[k](f"_s{i}").over(earlier).alias(f"_c{i}")
                                         for i, k in enumerate(kinds)])


def asof_aggregate(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    aggs: dict[str, tuple[str, Column]],
    bucket: dt.timedelta = BUCKET,
) -> DataFrame:
    """Aggregate, for every probe row, the same-key events at or before its time.

    ``aggs`` maps an output name to ``(kind, expression over events)`` with kind
    one of ``sum``, ``count``, ``max``, ``min``.  Events at exactly the probe
    time are included.  Every probe row is kept once, with its own columns
    unchanged; probes with a null key or time get null (count: 0) results.
    """
    keys = list(keys)
    width = to_micros(bucket)
    if width <= 0:
        raise ValueError("bucket must be positive")
    kinds = [kind for kind, _ in aggs.values()]

    known = reduce(and_, [F.col(k).isNotNull() for k in keys], F.col(event_time).isNotNull())
    ev = events.where(known).select(*keys, F.col(event_time).alias("_t"), F.lit(0).alias("_side"),
                                    *[value.alias(f"_a{i}") for i, (_, value) in enumerate(aggs.values())])
    asked = probes.select(*keys, F.col(probe_time).alias("_t"), F.lit(1).alias("_side"),
                          F.struct(*[F.col(c) for c in probes.columns]).alias("_p"))
    both = (ev.unionByName(asked, allowMissingColumns=True)
            .withColumn("_b", _bucket(F.col("_t"), keys, width, F.col("_p"))))

    so_far = (Window.partitionBy(*keys, "_b").orderBy("_t", "_side")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = both.select(*keys, "_b", "_side", "_p", *[_PARTIAL[k](f"_a{i}").over(so_far).alias(f"_in{i}")
                                                      for i, k in enumerate(kinds)]).where("_side = 1")
    joined = inner.join(_carried(both, keys, kinds), [*keys, "_b"], "left")
    return joined.select("_p.*", *[_combine(k, F.col(f"_in{i}"), F.col(f"_c{i}")).alias(name)
                                   for i, (name, k) in enumerate(zip(aggs, kinds))])


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    spine_time: str = "event_timestamp",
    feature_time: str = "event_timestamp",
    created_time: str | None = "created_timestamp",
    columns: Sequence[str] | None = None,
    ttl: dt.timedelta | None = None,
    feature_time_as: str | None = "feature_timestamp",
    bucket: dt.timedelta | None = None,
) -> DataFrame:
    """Point-in-time left join of ``spine`` to a feature history.

    For each spine row, takes the same-key feature row with the greatest
    ``feature_time <= spine_time``, ties broken by the greatest ``created_time``
    (then by the row values, so the result is deterministic).  The chosen row
    is taken whole: its nulls are never filled from older rows.  If there is no
    such row, or its age exceeds ``ttl`` (age equal to ``ttl`` is still valid),
    every feature is null.  Spine rows pass through unchanged, one output row
    per spine row.
    """
    keys = list(keys)
    skip = set(keys) | {feature_time} | ({created_time} if created_time else set())
    columns = list(columns) if columns is not None else [c for c in features.columns if c not in skip]
    created = F.col(created_time) if created_time else F.lit(None).cast("timestamp_ntz")
    row = F.struct(F.col(feature_time).alias("ft"), created.alias("ct"),
                   F.struct(*[F.col(c) for c in columns]).alias("v"))
    hit_name = "_asof_hit"
    joined = asof_aggregate(spine, features, keys, spine_time, feature_time,
                            {hit_name: ("max", row)}, bucket=bucket or BUCKET)
    hit = F.col(hit_name)
    valid = hit.isNotNull()
    if ttl is not None:
        valid = valid & (micros_between(hit["ft"], F.col(spine_time)) <= F.lit(to_micros(ttl)))
    out = [F.col(c) for c in spine.columns]
    if feature_time_as:
        out.append(F.when(valid, hit["ft"]).alias(feature_time_as))
    out += [F.when(valid, hit["v"][c]).alias(c) for c in columns]
    return joined.select(*out)


def running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: dict[str, tuple[str, Column]],
    bucket: dt.timedelta = BUCKET,
) -> DataFrame:
    """Aggregate, for every row, the same-key rows at or before its own time.

    The self-probing case of :func:`asof_aggregate`: no union is needed, as a
    RANGE frame includes rows with an equal time.  Rows with a null key or
    time get null (count: 0) results.
    """
    keys = list(keys)
    kinds = [kind for kind, _ in aggs.values()]
    at = _bucket(F.col(time_col), keys, to_micros(bucket), F.struct(*[F.col(c) for c in rows.columns]))
    valued = rows.withColumn("_b", at).select("*", *[
        F.when(F.col("_b") >= F.lit(_NEVER + _SPREAD), value).alias(f"_a{i}")
        for i, (_, value) in enumerate(aggs.values())])
    so_far = (Window.partitionBy(*keys, "_b").orderBy(time_col)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inner = valued.select(*rows.columns, "_b", *[_PARTIAL[k](f"_a{i}").over(so_far).alias(f"_in{i}")
                                                 for i, k in enumerate(kinds)])
    joined = inner.join(_carried(valued, keys, kinds), [*keys, "_b"], "left")
    return joined.select(*rows.columns, *[_combine(k, F.col(f"_in{i}"), F.col(f"_c{i}")).alias(name)
                                          for i, (name, k) in enumerate(zip(aggs, kinds))])
