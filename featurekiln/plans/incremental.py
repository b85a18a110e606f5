"""Incremental recomputation: find changed customers and refresh only them.

A stored checkpoint (the as-of instant of the last committed run) bounds the
new rows; a one-hour overlap re-reads rows that arrived late.  Changed
customers are recomputed from their full history with the same job as a full
run, restricted by a semi join, and every other row is kept as it was.  Each
run commits a new version of the table with its checkpoint, so a stopped job
resumes from the last committed run and a replayed run is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.plans.customer import LONG_WINDOW, SHORT_WINDOW, customer_features
from featurekiln.sources.sinks import VersionedTable

LATE_BUFFER = dt.timedelta(hours=1)


def _dt(v) -> dt.datetime:
    return v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(str(v))


def new_rows(transactions: DataFrame, checkpoint, buffer: dt.timedelta = LATE_BUFFER,
             until=None) -> Column:
    """Condition for rows created after ``checkpoint - buffer`` (and at or before ``until``)."""
    cond = F.col("created_timestamp") > ntz(_dt(checkpoint) - buffer)
    if until is not None:
        cond = cond & (F.col("created_timestamp") <= ntz(until))
    return cond


def crossed_windows(checkpoint, as_of) -> Column:
    """Condition for rows that entered the trailing windows, or left one, between ``checkpoint`` and ``as_of``."""
    at, since, until = F.col("event_timestamp"), _dt(checkpoint), _dt(as_of)
    cond = (at > ntz(since)) & (at <= ntz(until))
    for window in (LONG_WINDOW, SHORT_WINDOW):
        cond = cond | ((at >= ntz(since - window)) & (at < ntz(until - window)))
    return cond


def changed_keys(transactions: DataFrame, checkpoint="2026-03-28 00:00:00",
                 buffer: dt.timedelta = LATE_BUFFER) -> DataFrame:
    """Customers with new rows, their new-row count and full history size, in one pass."""
    is_new = F.coalesce(new_rows(transactions, checkpoint, buffer), F.lit(False))
    return (transactions.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_if(is_new).alias("new_rows"), F.count(F.lit(1)).alias("history_rows"))
            .where(F.col("new_rows") > 0))


def refresh_customers(table: DataFrame, transactions: DataFrame, shoppers: DataFrame,
                      changed: DataFrame, as_of) -> DataFrame:
    """Recompute ``changed`` customers at ``as_of`` and keep every other row unchanged."""
    history = transactions.join(changed, "customer_id", "left_semi")
    recomputed = customer_features(history, shoppers, as_of)
    kept = table.join(changed, "customer_id", "left_anti")
    return kept.unionByName(recomputed)


def incremental_refresh(store: VersionedTable, transactions: DataFrame, shoppers: DataFrame,
                        as_of, buffer: dt.timedelta = LATE_BUFFER, rolling: bool = False) -> DataFrame:
    """One incremental run at ``as_of`` against the stored table and checkpoint.

    Skips when the run already committed or when no rows are new; otherwise
    commits the refreshed table with ``as_of`` as the new checkpoint.  With
    ``rolling``, quiet customers whose purchases left a trailing window since
    the checkpoint are recomputed too, so no stored window value goes stale.
    """
    as_of = _dt(as_of)
    head = store.head()
    if head is None:
        raise ValueError("the table needs an initial full run before incremental runs")
    checkpoint = head["mark"]
    if checkpoint >= as_of:
        return store.read()
    touched = new_rows(transactions, checkpoint, buffer, until=as_of)
    if rolling:
        touched = touched | crossed_windows(checkpoint, as_of)
    changed = (transactions.where(F.col("customer_id").isNotNull())
               .where(touched)
               .select("customer_id").distinct())
    if changed.limit(1).count() == 0:
        return store.read()
    refreshed = refresh_customers(store.read(), transactions, shoppers, changed, as_of)
    store.commit(refreshed, tag=f"as_of={as_of.isoformat()}", mark=as_of)
    return store.read()


def initial_run(store: VersionedTable, transactions: DataFrame, shoppers: DataFrame, as_of) -> DataFrame:
    """Full computation at ``as_of`` that starts a table and its checkpoint."""
    as_of = _dt(as_of)
    if store.head() is None:
        store.commit(customer_features(transactions, shoppers, as_of), tag=f"as_of={as_of.isoformat()}",
                     mark=as_of)
    return store.read()


def run_changed_keys(spark, root: str, checkpoint="2026-03-28 00:00:00") -> DataFrame:
    from featurekiln.sources import read_table

    return changed_keys(read_table(spark, root, "transactions"), checkpoint)


def run_incremental_customer_refresh(spark, root: str, start="2026-03-25 00:00:00",
                                     runs=("2026-03-28 00:00:00", "2026-04-01 00:00:00"),
                                     store: str | None = None, rolling: bool = False) -> DataFrame:
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    tx, shoppers = read_table(spark, root, "transactions"), read_table(spark, root, "shoppers")
    table = VersionedTable(spark, store or scratch_path(spark, "customer_incremental"))
    initial_run(table, tx, shoppers, start)
    for as_of in runs:
        incremental_refresh(table, tx, shoppers, as_of, rolling=rolling)
    return table.read()


def run_rolling_window_refresh(spark, root: str, store: str | None = None) -> DataFrame:
    """The incremental refresh that also follows purchases out of the 30-day and 7-day windows."""
    return run_incremental_customer_refresh(spark, root, store=store, rolling=True)


# Reference SQL (DuckDB) for changed_keys at checkpoint 2026-03-28 with a 1-hour buffer.
CHANGED_KEYS_SQL = """
SELECT customer_id,
  count(*) FILTER (WHERE created_timestamp > TIMESTAMP '2026-03-27 23:00:00') AS new_rows,
  count(*) AS history_rows
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) FILTER (WHERE created_timestamp > TIMESTAMP '2026-03-27 23:00:00') > 0
"""
