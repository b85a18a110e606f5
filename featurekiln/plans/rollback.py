"""Undo a faulty feature run: withdraw its rows and serve what was served before.

The rows of a run are known by their creation time.  They leave the date partitions of the feature history that hold
any of them.  Customers whose latest row was one of them get their latest remaining row back in the
latest-value table, or leave it if there is none; only their buckets are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.sources.sinks import VersionedTable, write_snapshot, write_table

DEFAULT_FROM, DEFAULT_TO = "2026-03-31 00:00:00", "2026-04-01 00:00:00"


def restored_rows(history: DataFrame, since=DEFAULT_FROM, until=DEFAULT_TO) -> DataFrame:
    """For each customer whose latest row was created in ``[since, until)``, the latest row created at another time.

    Columns other than ``customer_id`` are null where no row remains.
    """
    order = ["event_timestamp", "created_timestamp"]
    rest = [c for c in history.columns if c not in (*order, "customer_id")]
    row = F.struct(*order, *rest)
    latest = history.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max(row).alias("latest"), F.max(F.when(~withdrawn(since, until), row)).alias("left"))
    gone = latest.where(withdrawn(since, until, "latest.created_timestamp"))
    return gone.select("customer_id", "left.*").select(*history.columns)


def withdrawn(since, until, created: str = "created_timestamp"):
    """Whether a row was created in ``[since, until)``; a row without a creation time wasn't."""
    at = F.col(created)
    return F.coalesce((at >= ntz(since)) & (at < ntz(until)), F.lit(False))


def roll_back(history: str, online: VersionedTable, store: str, since=DEFAULT_FROM, until=DEFAULT_TO) -> DataFrame:
    """Withdraw the rows created in ``[since, until)`` and return what :func:`restored_rows` gives, written to ``store``.

    ``history`` is a table partitioned by ``snapshot_date``.  The restored rows are stored first, so a stopped job
    can be finished from them.
    """
    spark = online.spark
    rows = spark.read.parquet(history)
    restored = write_table(restored_rows(rows.drop("snapshot_date"), since, until), f"{store}/restored")
    online.merge(restored, ["customer_id"], tag=f"rollback={since}/{until}", combine=lambda current, back: (
        current.join(back, "customer_id", "left_anti").unionByName(back.where("event_timestamp IS NOT NULL"))))
    dates = [r[0] for r in rows.where(withdrawn(since, until)).select("snapshot_date").distinct().collect()]
    if dates:
        left = rows.where(F.col("snapshot_date").isin(dates) & ~withdrawn(since, until)).drop("snapshot_date")
        # Written elsewhere first: partitions can't be replaced by a job that still reads them.
        write_snapshot(write_table(left, f"{store}/remaining"), history, dates=dates)
    return restored
