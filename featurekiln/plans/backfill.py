"""Historical customer feature snapshots on a date grid, in one job.

Looping over dates would scan the log once per instant, and copying each purchase to all the windows that hold it
would multiply the log.  Instead time is cut into panes at every edge of a window.  The log is aggregated once
per (customer, category, pane), and a window is put together from the results of its panes:

* counts, sums and extremes add up as they are.  Deviations do so too, once each pane knows its squared distances
  from a value that all panes of the customer share, their mean;
* lifetime totals and category counts are carried forward from instant to instant.

Pane results are dealt by customer and stay there for all later steps.  A customer has at most one of them per
category and pane, however many purchases they made.  A long log is dealt to more tasks, not to larger ones: each
snapshot row is many times as wide as what is shuffled for it, so the size of shuffled data says little about memory.

The result equals :func:`customer_features` at every grid instant.
"""

from __future__ import annotations

import datetime as dt
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.scalar import micros_between, money, ntz, to_micros
from featurekiln.plans.customer import (
    CUSTOMER_FEATURE_COLUMNS,
    LONG_WINDOW,
    SHORT_WINDOW,
    clean_transactions,
    finish_profile_features,
    finish_window_features,
)

DEFAULT_START = "2026-01-03 00:00:00"
DEFAULT_END = "2026-03-31 00:00:00"
DEFAULT_STEP = dt.timedelta(days=3)
# Purchases times the copies held of each of them, for one task.
TASK_ROWS = 1_500_000
# Besides one copy for each window, pane results and lifetime history hold a purchase about as often as this.
OTHER_COPIES = 4


def floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    return -floor_div(-a, b)


def grid_size(start: dt.datetime, end: dt.datetime, step: dt.timedelta) -> int:
    """Index of the last grid instant at or before ``end``."""
    return int((end - start) // step)


def task_count(transactions: DataFrame, step: dt.timedelta, last_k: int) -> int:
    """How many tasks share a backfill, so that none gets more than about ``TASK_ROWS``."""
    windows = min(LONG_WINDOW // step, last_k) + 1
    rows = transactions.count() * (windows + OTHER_COPIES)
    return max(transactions.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def pane_results(transactions: DataFrame, start: dt.datetime, step: dt.timedelta, as_arrived: bool,
                 tasks: int | None = None) -> DataFrame:
    """The log aggregated per customer, category, pane and first instant that counts it (``_k0``).

    Most customers buy a category once in a pane, so a long log is dealt to ``tasks`` before it is aggregated: a first
    aggregation where it is read would hold nearly every row of a file in memory.  Short ones need no ``tasks``.

    All window edges lie on multiples of one width.  An edge belongs to the windows on both of its sides, so it is a
    pane of its own: even panes are edges, odd ones the time between.
    """
    width = gcd(to_micros(step), to_micros(LONG_WINDOW), to_micros(SHORT_WINDOW))
    since = micros_between(ntz(start), F.col("event_timestamp"))
    known = ceil_div(since, to_micros(step))
    if as_arrived:
        arrived = ceil_div(micros_between(ntz(start), F.col("created_timestamp")), to_micros(step))
        known = F.greatest(known, arrived)
    pane = 2 * floor_div(since, width) + F.when(F.pmod(since, F.lit(width)) == 0, 0).otherwise(1)
    amount = F.col("amount")
    rows = clean_transactions(transactions).select(
        "customer_id", "merchant_category", "amount", "event_timestamp", pane.alias("_pane"),
        F.greatest(known, F.lit(0)).alias("_k0"))
    if tasks is not None:
        rows = rows.repartition(tasks, "customer_id", "merchant_category", "_pane")
    return rows.groupBy("customer_id", "merchant_category", "_pane", "_k0").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(amount).alias("_n"), F.sum(money(amount)).alias("_s"),
        F.max(amount).alias("_max"), F.min(amount).alias("_min"), F.var_pop(amount).alias("_v"),
        F.max("event_timestamp").alias("_last"))


def feature_backfill(transactions: DataFrame, shoppers: DataFrame, start=DEFAULT_START,
                     end=DEFAULT_END, step: dt.timedelta = DEFAULT_STEP, only: DataFrame | None = None,
                     as_arrived: bool = False) -> DataFrame:
    """Union of customer feature snapshots at ``start + k * step <= end``.

    Each snapshot uses only transactions at or before its instant, so adding
    later rows never changes an earlier snapshot.  ``created_timestamp`` equals
    the snapshot instant.

    ``only`` restricts the result to some snapshots of some customers: it holds ``customer_id`` and ``instants``,
    an array of grid positions ``k``.  With ``as_arrived`` a snapshot leaves out transactions created after
    its instant, as a job that ran then would have; a missing creation time counts as in time.
    """
    start_dt = dt.datetime.fromisoformat(str(start))
    end_dt = dt.datetime.fromisoformat(str(end))
    last_k = grid_size(start_dt, end_dt, step)
    if last_k < 0:
        raise ValueError("empty grid")
    width = gcd(to_micros(step), to_micros(LONG_WINDOW), to_micros(SHORT_WINDOW))
    stride, long, short = (2 * to_micros(x) // width for x in (step, LONG_WINDOW, SHORT_WINDOW))

    tasks = task_count(transactions, step, last_k)
    panes = (pane_results(transactions, start_dt, step, as_arrived, tasks).where(F.col("_k0") <= last_k)
             .repartition(tasks, "customer_id"))
    if only is not None:
        panes = panes.join(only, "customer_id")

    # Window features: every pane goes to the instants whose 30-day window holds it.
    n, s = F.col("_n"), F.col("_s").cast("double")
    own = Window.partitionBy("customer_id")
    centre = F.sum("_s").over(own).cast("double") / F.sum("_n").over(own)
    held = F.when(F.col("_k0") <= F.col("_k1"), F.sequence("_k0", "_k1"))
    centred = (panes.withColumn("_k1", F.least(floor_div(F.col("_pane") + long, stride), F.lit(last_k)))
               .withColumn("_from", s / n - F.when(n > 0, centre))
               .select("*", F.explode(held if only is None else F.array_intersect(held, "instants")).alias("_k")))
    recent = F.col("_pane") >= F.col("_k") * stride - short
    windows = (centred.groupBy("customer_id", "_k", "merchant_category").agg(
        F.sum("_n").alias("_n30"), F.sum("_s").alias("_s30"), F.max("_max").alias("_max30"), F.min("_min").alias("_min30"),
        F.sum(n * F.col("_from")).alias("_off"), F.sum(n * (F.col("_v") + F.col("_from") * F.col("_from"))).alias("_sq"),
        F.max("_last").alias("_last30"), F.sum(F.when(recent, n).otherwise(0)).alias("_n7"),
        F.sum(F.when(recent, F.col("_s"))).alias("_s7"))
        .groupBy("customer_id", "_k").agg(
            *[F.sum(c).alias(c) for c in ("_n30", "_s30", "_n7", "_s7", "_off", "_sq")],
            *[F.max(c).alias(c) for c in ("_max30", "_last30")], F.min("_min30").alias("_min30"),
            F.count("merchant_category").alias("_u30"))
        .withColumn("_m2", F.col("_sq") - F.try_divide(F.col("_off") * F.col("_off"), F.col("_n30").cast("double"))))

    # Lifetime totals and category counts per (customer, category, first instant that counts the row).  Running
    # counts per category are reduced to the best (-count, category) per (customer, instant); the minimum is
    # associative, so the running minimum over instants is the preferred category at every instant.
    per = panes.groupBy("customer_id", "merchant_category", "_k0").agg(
        F.sum("_rows").alias("_c"), F.sum("_s").alias("_ls"), F.sum("_n").alias("_ln"))
    w_cat = (Window.partitionBy("customer_id", "merchant_category").orderBy("_k0")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per = per.withColumn("_pk", F.when(F.col("merchant_category").isNotNull(), F.struct(
        (-F.sum("_c").over(w_cat)).alias("neg"), F.col("merchant_category").alias("cat"))))
    history = per.groupBy("customer_id", "_k0").agg(F.sum("_ls").alias("_ls"), F.sum("_ln").alias("_ln"),
                                                    F.min("_pk").alias("_pk"))
    # Snapshots carry their window results packed in one struct; the running window over (customer, instant)
    # adds lifetime totals and the preferred category.  Per customer it holds at most two rows per grid instant.
    packed = F.struct(*[F.col(c) for c in windows.columns if c not in ("customer_id", "_k", "_off", "_sq")]).alias("_win")
    marks = (windows.select("customer_id", F.col("_k").alias("_kk"), F.lit(1).alias("_side"), packed)
             .unionByName(history.select("customer_id", F.col("_k0").alias("_kk"), F.lit(0).alias("_side"), "_ls", "_ln",
                                         "_pk"), allowMissingColumns=True))
    w_run = (Window.partitionBy("customer_id").orderBy("_kk", "_side")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (marks.select("customer_id", "_kk", "_side", "_win",
                            F.sum("_ls").over(w_run).alias("_life_sum"),
                            F.coalesce(F.sum("_ln").over(w_run), F.lit(0)).alias("_life_n"),
                            F.min("_pk").over(w_run)["cat"].alias("_preferred"))
               .where(F.col("_side") == 1)
               .select("customer_id", "_kk", "_win.*", "_life_sum", "_life_n", "_preferred"))

    joined = carried.join(shoppers.select("customer_id", "signup_date", "segment"), "customer_id", "left")
    g = ntz(start_dt) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("_kk") * F.lit(to_micros(step)) / F.lit(1e6))
    return joined.select(
        "customer_id", g.alias("event_timestamp"), g.alias("created_timestamp"),
        *finish_window_features(g), *finish_profile_features(g),
    ).select(*CUSTOMER_FEATURE_COLUMNS)


def run_feature_backfill(spark, root: str, start=DEFAULT_START, end=DEFAULT_END,
                         step: dt.timedelta = DEFAULT_STEP, store: str | None = None,
                         online: str | None = None) -> DataFrame:
    """Backfill snapshots into the history table, then re-materialize latest values.

    Only the backfilled dates of the date-partitioned history are replaced.
    Returns the written snapshots.
    """
    from featurekiln.operators.latest import latest_per_key
    from featurekiln.session import scratch_path
    from featurekiln.sources import VersionedTable, read_table, write_snapshot

    snaps = feature_backfill(read_table(spark, root, "transactions"), read_table(spark, root, "shoppers"),
                             start, end, step)
    history_path = store or scratch_path(spark, "customer_history")
    start_dt, end_dt = dt.datetime.fromisoformat(str(start)), dt.datetime.fromisoformat(str(end))
    grid = [(start_dt + k * step).date() for k in range(grid_size(start_dt, end_dt, step) + 1)]
    # Dealt by instant, or each of the many tasks would write a small file for every date.
    written = write_snapshot(snaps.hint("rebalance", "event_timestamp"), history_path, dates=grid)
    table = VersionedTable(spark, online or scratch_path(spark, "online_profile"))
    table.commit(latest_per_key(spark.read.parquet(history_path).drop("snapshot_date"), ["customer_id"]),
                 tag=f"backfill={start}/{end}")
    return written


def check_latest(latest: DataFrame, history: DataFrame) -> None:
    """Fail unless ``latest`` holds exactly each customer's newest snapshot row."""
    newest = history.groupBy("customer_id").agg(F.max("event_timestamp").alias("event_timestamp"))
    wanted = history.join(newest, ["customer_id", "event_timestamp"]).select(*latest.columns)
    wrong = latest.exceptAll(wanted).unionByName(wanted.exceptAll(latest)).count()
    if wrong:
        raise RuntimeError(f"{wrong} rows differ between the latest-value table and the newest snapshots")


def run_backfill_latest_values(spark, root: str, start=DEFAULT_START, end=DEFAULT_END,
                               step: dt.timedelta = DEFAULT_STEP, store: str | None = None,
                               online: str | None = None) -> DataFrame:
    """Backfill the history, then return the latest-value table made from it, checked against the history.

    A customer who is missing from later snapshots keeps the last row there is.
    """
    from featurekiln.session import scratch_path
    from featurekiln.sources import VersionedTable

    store = store or scratch_path(spark, "customer_history")
    online = online or scratch_path(spark, "online_profile")
    run_feature_backfill(spark, root, start, end, step, store, online)
    latest = VersionedTable(spark, online).read()
    check_latest(latest, spark.read.parquet(store).drop("snapshot_date"))
    return latest
