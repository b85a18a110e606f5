"""Keep customer spending features current from the transaction stream.

Time is cut into panes of a day.  A stored table holds, for each customer, category and pane, the counts, sums,
extremes and deviation of the purchases received so far.  A micro-batch is aggregated to the same panes and merged
into the hash buckets of its customers; earlier purchases are never read again, and panes that left the 30-day
window are dropped on the way.  A batch therefore costs in proportion to its own customers, not to the log.

:func:`current_features` puts the features together from the panes, at any pane edge.  Panes add up in any order, so the
result does not depend on how the stream was cut into batches or where it was restarted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.plans.backfill import pane_results
from featurekiln.plans.customer import (
    CUSTOMER_FEATURE_COLUMNS,
    DEFAULT_AS_OF,
    LONG_WINDOW,
    SHORT_WINDOW,
    combine_categories,
    finish_window_features,
)
from featurekiln.sources.sinks import VersionedTable
from featurekiln.streaming.source import read_stream, run_until_caught_up, stream_path

WINDOW_COLUMNS = CUSTOMER_FEATURE_COLUMNS[:13]
PANE = dt.timedelta(days=1)
_ORIGIN = dt.datetime(1970, 1, 1)


def pane_at(instant: dt.datetime) -> int:
    """The number of the pane that is exactly ``instant``, which must be a pane edge."""
    panes, rest = divmod(instant - _ORIGIN, PANE)
    if rest:
        raise ValueError(f"{instant} is not on an edge between panes of {PANE}")
    return 2 * panes


def batch_panes(transactions: DataFrame) -> DataFrame:
    """Purchases aggregated per customer, category and pane."""
    return pane_results(transactions, _ORIGIN, PANE, as_arrived=False).drop("_k0")


def add_up(panes: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Merge pane results with equal ``keys``; deviations are taken from the mean that they share."""
    n, own = F.col("_n"), Window.partitionBy(*keys)
    mean = F.try_divide(F.sum("_s").over(own).cast("double"), F.sum("_n").over(own))
    off = F.try_divide(F.col("_s").cast("double"), n) - F.col("_mean")
    return panes.withColumn("_mean", mean).groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), F.sum("_n").alias("_n"),
        F.sum("_s").cast(panes.schema["_s"].dataType).alias("_s"), F.max("_max").alias("_max"), F.min("_min").alias("_min"),
        F.try_divide(F.sum(n * (F.col("_v") + off * off)), F.sum("_n").cast("double")).alias("_v"),
        F.max("_last").alias("_last"), *more)


def current_features(panes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 30-day and 7-day features at ``as_of`` of every customer with purchases in the 30 days before."""
    at = dt.datetime.fromisoformat(str(as_of))
    recent = F.col("_pane") >= pane_at(at - SHORT_WINDOW)
    held = panes.where(F.col("_pane").between(pane_at(at - LONG_WINDOW), pane_at(at)))
    n = F.col("_n")
    per_category = add_up(held, ["customer_id", "merchant_category"], F.sum(F.when(recent, n).otherwise(0)).alias("_n7"),
                          F.sum(F.when(recent, F.col("_s"))).alias("_s7"))
    partials = per_category.select(
        "customer_id", "merchant_category", "_rows", F.col("_rows").alias("_rows30"), n.alias("_n30"),
        F.col("_s").alias("_s30"), F.col("_max").alias("_max30"), F.col("_min").alias("_min30"),
        F.try_divide(F.col("_v") * n, n - 1).alias("_v30"), F.col("_last").alias("_last30"), "_n7", "_s7",
        F.col("_s").alias("_life_sum"), n.alias("_life_n"))
    instant = ntz(at)
    return combine_categories(partials, ["customer_id"]).select(
        "customer_id", instant.alias("event_timestamp"), instant.alias("created_timestamp"), *finish_window_features(instant))


def streaming_customer_features(stream: DataFrame, table: VersionedTable, checkpoint: str, as_of=DEFAULT_AS_OF) -> None:
    """Merge the purchases of ``stream`` into the panes of ``table``; those over 30 days before ``as_of`` are left out."""
    oldest = pane_at(dt.datetime.fromisoformat(str(as_of)) - LONG_WINDOW)

    def merged(current: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if current is None else current.unionByName(new)
        return add_up(rows.where(F.col("_pane") >= oldest), ["customer_id", "merchant_category", "_pane"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        head, done = table.state(tag)
        if not done:
            new = batch_panes(batch).where(F.col("_pane") >= oldest)
            table.merge(new, ["customer_id"], tag=tag, head=head, combine=merged)

    run_until_caught_up(stream, handle, checkpoint)


def run_streaming_customer_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                    store: str | None = None) -> DataFrame:
    """Bring the stored panes up to date with the transaction stream and return the features at ``as_of``."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    base = store or scratch_path(spark, "streaming_features")
    table = VersionedTable(spark, f"{base}/panes")
    streaming_customer_features(read_stream(spark, stream_path(root, "transactions"), "transactions"), table,
                                f"{base}/_checkpoint", as_of)
    panes = table.read()
    if panes is None:  # nothing has arrived
        panes = batch_panes(read_table(spark, root, "transactions").limit(0))
    return current_features(panes, as_of)
