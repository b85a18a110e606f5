"""Repair of stored feature history after transactions that arrived late.

A snapshot was computed from the transactions that had arrived by then.  One that happened before the snapshot but
was created after it makes that customer's row wrong, on every snapshot between the two times.  Only these rows
are computed again, in one pass over the customers concerned, and added to the date partitions of the history.
They carry the time of the repair as their creation time, so retrieval prefers them to the rows they correct;
nothing else in the history is touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.scalar import micros_between, ntz, to_micros
from featurekiln.plans.backfill import ceil_div, feature_backfill, grid_size

DEFAULT_START = "2026-03-01 00:00:00"
DEFAULT_END = "2026-04-01 00:00:00"
DEFAULT_STEP = dt.timedelta(days=1)
DEFAULT_REPAIR_TIME = "2026-04-10 00:00:00"


def affected_snapshots(transactions: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                       step: dt.timedelta = DEFAULT_STEP) -> DataFrame:
    """``customer_id`` and ``instants``: the grid positions at which late rows made the customer's snapshot wrong.

    A row without a creation time counts as having arrived in time.
    """
    start_dt, end_dt = (dt.datetime.fromisoformat(str(t)) for t in (start, end))

    def first_at_or_after(time: str):
        return ceil_div(micros_between(ntz(start_dt), F.col(time)), to_micros(step))

    late = (transactions.where("customer_id IS NOT NULL AND created_timestamp > event_timestamp")
            .select("customer_id", F.greatest(first_at_or_after("event_timestamp"), F.lit(0)).alias("first"),
                    F.least(first_at_or_after("created_timestamp") - 1, F.lit(grid_size(start_dt, end_dt, step))).alias("last"))
            .where("first <= last"))
    # Rows that arrive late in the same way are one, so a hot customer's array never grows beyond the grid.
    return (late.distinct().select("customer_id", F.explode(F.sequence("first", "last")).alias("instant")).distinct()
            .groupBy("customer_id").agg(F.collect_set("instant").alias("instants")))


def repaired_rows(transactions: DataFrame, shoppers: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                  step: dt.timedelta = DEFAULT_STEP, repaired_at=DEFAULT_REPAIR_TIME) -> DataFrame:
    """The affected snapshot rows as all transactions known now make them."""
    rows = feature_backfill(transactions, shoppers, start, end, step,
                            only=affected_snapshots(transactions, start, end, step))
    return rows.withColumn("created_timestamp", ntz(repaired_at))


def repair_history(history: str, transactions: DataFrame, shoppers: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                   step: dt.timedelta = DEFAULT_STEP, repaired_at=DEFAULT_REPAIR_TIME) -> DataFrame:
    """Add the repaired rows to the date-partitioned table at ``history`` and return them.

    A repeated call with the same ``repaired_at`` adds nothing that is there already.
    """
    spark = transactions.sparkSession
    rows = repaired_rows(transactions, shoppers, start, end, step, repaired_at)

    def stored() -> DataFrame:
        found = spark.read.parquet(history).where(F.col("created_timestamp") == ntz(repaired_at))
        return found.where(F.col("snapshot_date").between(F.to_date(ntz(start)), F.to_date(ntz(end))))

    missing = rows.join(stored().select("customer_id", "event_timestamp"), ["customer_id", "event_timestamp"], "left_anti")
    dated = missing.select(*rows.columns, F.to_date("event_timestamp").alias("snapshot_date"))
    # One task writes a date, so a repair adds one small file to each partition.
    dated.repartition("snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(history)
    return stored().select(*rows.columns)
