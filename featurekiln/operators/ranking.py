"""Exact global ranks, percentiles and splits without a single-task window.

A window with no partition (or one per class) sends every row to one task.
Instead rows are range-partitioned on the sort key, each range computes local
prefix sums, and a tiny table of per-range totals (one row per range, a proven
bound) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


# Sampled rows per range when choosing range boundaries.
_SAMPLE_PER_RANGE = 64


def range_bounds(df: DataFrame, column: str, ranges: int, seed: int = 7) -> list:
    """Approximate quantile boundaries of ``column`` from a bounded sample.

    At most ``ranges`` ranges, whatever the table's size.  Only about ``64``
    sampled values per range reach the driver.  Fixing the boundaries once
    (instead of letting every recomputation of a range exchange re-sample) keeps range ids identical wherever a plan is reused.
    """
    if ranges <= 1:
        return []
    values = df.where(F.col(column).isNotNull()).select(column)
    total = values.count()
    if not total:
        return []
    fraction = min(1.0, _SAMPLE_PER_RANGE * ranges / total)
    sample = sorted(r[0] for r in values.sample(False, fraction, seed).collect())
    if not sample:
        return []
    picks = [sample[min(len(sample) - 1, (i * len(sample)) // ranges)] for i in range(1, ranges)]
    return sorted(set(picks))


def with_range_id(df: DataFrame, column: str, bounds: list, out: str = "_pid") -> DataFrame:
    """Add the index of the range holding ``column``; ranges follow the column's order.

    Numeric keys use a binary search over the boundaries (``Bucketizer``); a
    cast to double keeps the order, ties included, so equal values share a
    range.  Other keys (small tables of category names) count the boundaries
    below the value.
    """
    if not bounds:
        return df.withColumn(out, F.lit(0))
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.NumericType):
        from pyspark.ml.feature import Bucketizer

        splits = sorted({float(b) for b in bounds})
        tmp = f"{out}_key"
        keyed = df.withColumn(tmp, F.col(column).cast("double"))
        bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol=tmp,
                                outputCol=f"{out}_raw", handleInvalid="keep")
        return (bucketizer.transform(keyed).withColumn(out, F.col(f"{out}_raw").cast("int"))
                .drop(tmp, f"{out}_raw"))
    arr = F.array(*[F.lit(b) for b in bounds])
    return df.withColumn(out, F.size(F.filter(arr, lambda b: b < F.col(column))))


def prefix_weights(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (),
                   weight: Column | None = None, out: str = "_before",
                   total_out: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = total ``weight`` of same-group rows strictly earlier in ``order``.

    ``order`` should be a total order within a group (equal sort keys get
    arbitrary relative order).  Rows are cut into ranges of the first order
    column at sampled boundaries; each range computes local prefix sums and a
    table of per-(range, group) totals, at most ``ranges x groups`` rows,
    supplies the offsets.  ``groups`` must have few distinct values.
    """
    order, groups = list(order), list(groups)
    n = partitions or _partitions(df)
    bounds = range_bounds(df, order[0], n)
    ranged = with_range_id(df.withColumn("_w", (weight if weight is not None else F.lit(1)).cast("long")),
                           order[0], bounds)
    local = (Window.partitionBy("_pid", *groups).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_w").alias("_pt"))
    w_off = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*groups)
    offsets = totals.select("_pid", *groups, F.coalesce(F.sum("_pt").over(w_off), F.lit(0)).alias("_off"),
                            F.sum("_pt").over(w_all).alias("_gt"))
    # Without groups there is one row per range; with them, only their number of values bounds the table.
    res = (ranged.join(offsets if groups else F.broadcast(offsets), ["_pid", *groups])
           .withColumn(out, F.col("_off") + F.col("_local")))
    if total_out:
        res = res.withColumnRenamed("_gt", total_out)
    return res.drop("_w", "_pid", "_local", "_off", "_gt")


def average_percentile_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Average ascending rank of ``value`` (ties share the mean rank) / non-null count.

    Prices 10, 20, 20, 30 give 0.25, 0.625, 0.625, 1.0.  Null values get null.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = prefix_weights(counts, [value], weight=F.col("_n"), total_out="_total")
    pct = ranked.select(value, ((F.col("_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)) / F.col("_total")).alias(out))
    return df.join(pct, value, "left")


def stratified_split(df: DataFrame, label: str, key: str, seed: int = 42,
                     test_fraction: float = 0.2, out: str = "split") -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` rows of each class go to ``test``.

    Rows are ordered within their class by a seeded hash of ``key``, so the
    split depends only on the seed and the key, never on the cluster layout.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    pos = prefix_weights(hashed, ["_h", key], groups=[label], total_out="_class_n")
    cut = F.ceil(F.lit(test_fraction) * F.col("_class_n"))
    return pos.select(*[F.col(c) for c in df.columns],
                      F.when(F.col("_before") < cut, F.lit("test")).otherwise(F.lit("train")).alias(out))


def seeded_sample(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen by a seeded hash of ``key``.

    A top-``n`` by hash: each partition keeps its ``n`` smallest hashes and one
    task merges them, so the work per task is bounded by ``n`` per partition.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def exact_percentiles(df: DataFrame, group: str, value: str,
                      ranks: dict[str, Column]) -> DataFrame:
    """Pick, per group, the value at given 1-based ranks (expressions of ``_n``).

    Values are collapsed to (group, value, count) first, so a group's rows are
    never gathered in one task; ranks are resolved with range-partitioned
    prefix sums.  Returns one row per group with ``_n`` (values), ``_sum`` (their
    total) and one column per rank.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    pos = prefix_weights(counts, [value], groups=[group], weight=F.col("_c"), total_out="_n")
    picks = []
    for name, rank in ranks.items():
        hit = (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_c"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return pos.groupBy(group, "_n").agg(*picks, F.sum(F.col(value) * F.col("_c")).alias("_sum"))
