"""Counts and latencies of any period, from small stored summaries.

The purchase log is reduced to one row a day and the request log to one row an endpoint and hour.  What can't be
added up, distinct customers and percentiles, is kept as sketches that can be merged: theta sketches, which also
tell how many customers two periods share, and KLL sketches.  Reports read the summaries alone, so a new period
costs no scan of a log, and a day or an hour whose log changed is summarised again by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.scalar import hour_start, nan_to_null, ntz
from featurekiln.sources.sinks import overwrite_partitions

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
# Distinct counts are off by about 0.8 %, percentiles by about 0.3 % of the rank.
LOG_ENTRIES = 14
QUANTILE_SIZE = 1000
TARGET_SECONDS = 0.015
TARGET_PERCENT = 95.0


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every ``day`` from ``first`` to ``last``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def periods_of(day: Column, first: dt.date, last: dt.date, days: int) -> Column:
    """The report days from ``first`` to ``last`` whose period, the ``days`` days up to them, holds ``day``."""
    begin, end = F.greatest(day, F.lit(first)), F.least(F.date_add(day, days - 1), F.lit(last))
    return F.when(begin <= end, F.sequence(begin, end))


# ---------------------------------------------------------------- customers
def daily_customers(transactions: DataFrame) -> DataFrame:
    """``day``, ``purchases`` and a sketch of the distinct ``customers`` of each day of the log."""
    known = transactions.where("customer_id IS NOT NULL AND event_timestamp IS NOT NULL")
    return known.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("customers"))


def returning_customers(summaries: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                        days: int = 30) -> DataFrame:
    """Purchases and customers of the ``days`` days up to each day, and customers also seen in the ``days`` before.

    Days without purchases are reported too.
    """
    spread = summaries.select("*", F.explode(periods_of(F.col("day"), first, last, 2 * days)).alias("report_day"))
    current = F.date_diff("report_day", "day") < days
    merged = spread.groupBy(F.col("report_day").alias("day")).agg(
        F.sum(F.when(current, F.col("purchases"))).alias("purchases"),
        F.theta_union_agg(F.when(current, F.col("customers")), LOG_ENTRIES).alias("now"),
        F.theta_union_agg(F.when(~current, F.col("customers")), LOG_ENTRIES).alias("before"))

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return calendar(summaries.sparkSession, first, last).join(merged, "day", "left").select(
        "day", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        *[F.coalesce(size(sketch), F.lit(0.0)).alias(name) for name, sketch in (
            ("active_customers", F.col("now")), ("previous_customers", F.col("before")),
            ("returning_customers", F.theta_intersection("now", "before")))])


def run_returning_customers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the daily summaries, one partition a day, and report from them."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    path = store or scratch_path(spark, "daily_customers")
    summaries = daily_customers(read_table(spark, root, "transactions"))
    overwrite_partitions(summaries, path, "day")
    return returning_customers(spark.read.schema(summaries.schema).parquet(path))


# ---------------------------------------------------------------- latencies
def hourly_latencies(log: DataFrame, target: float = TARGET_SECONDS) -> DataFrame:
    """``day``, ``hour``, ``endpoint``, ``requests``, those ``within`` the target, and a sketch of their durations.

    Copies of a request share its ``log_id`` and count once; requests without a duration are left out.
    """
    seconds = nan_to_null(F.col("duration_seconds"))
    requests = (log.dropDuplicates(["log_id"]).withColumn("seconds", seconds).where("seconds IS NOT NULL")
                .withColumn("hour", hour_start(F.col("logged_at"))))
    return requests.groupBy(F.to_date("hour").alias("day"), "hour", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("seconds") < target).alias("within"),
        F.kll_sketch_agg_double("seconds", QUANTILE_SIZE).alias("durations"))


def latencies(summaries: DataFrame, *keys: str) -> DataFrame:
    """Requests, share within the target and percentiles of the summaries of each combination of ``keys``."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.sum("within").alias("within"),
        F.kll_merge_agg_double("durations", QUANTILE_SIZE).alias("durations"))
    percent = 100 * F.col("within") / F.col("requests")
    return merged.select(
        *keys, "requests", percent.alias("within_target_percent"), (percent >= TARGET_PERCENT).alias("target_met"),
        *[(F.kll_sketch_get_quantile_double("durations", F.lit(rank)) * 1000).alias(name)
          for name, rank in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99))])


def latency_between(summaries: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Latencies of each endpoint from the hour of ``start`` up to, but without, the hour of ``end``."""
    return latencies(summaries.where((F.col("hour") >= ntz(start)) & (F.col("hour") < ntz(end))), "endpoint")


def serving_latency_report(summaries: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                           days: int = 7) -> DataFrame:
    """Latencies of each endpoint over the ``days`` days up to each day that has any."""
    spread = summaries.select("endpoint", "requests", "within", "durations",
                              F.explode(periods_of(F.col("day"), first, last, days)).alias("day"))
    return latencies(spread, "endpoint", "day")


def run_serving_latency_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the hourly summaries, in one partition a day, and report from them."""
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table

    path = store or scratch_path(spark, "hourly_latencies")
    summaries = hourly_latencies(read_table(spark, root, "request_log"))
    overwrite_partitions(summaries, path, "day")
    return serving_latency_report(spark.read.schema(summaries.schema).parquet(path))


# Reference SQL (DuckDB): exact customer counts of the 30 days up to each day and of the 30 days before.
RETURNING_CUSTOMERS_SQL = """
WITH d AS (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day),
t AS (SELECT customer_id AS c, event_timestamp::DATE AS on_day FROM transactions
      WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
per AS (SELECT d.day, t.c, count(*) FILTER (WHERE t.on_day > d.day - 30) AS now, count(*) FILTER (WHERE t.on_day <= d.day - 30) AS before
        FROM d JOIN t ON t.on_day <= d.day AND t.on_day > d.day - 60 GROUP BY ALL)
SELECT d.day, coalesce(sum(now), 0)::BIGINT AS purchases, (count(*) FILTER (WHERE now > 0))::DOUBLE AS active_customers,
  (count(*) FILTER (WHERE before > 0))::DOUBLE AS previous_customers,
  (count(*) FILTER (WHERE now > 0 AND before > 0))::DOUBLE AS returning_customers
FROM d LEFT JOIN per ON per.day = d.day GROUP BY d.day
"""

# Reference SQL (DuckDB): the sorted durations that each endpoint and day of the latency report is made from.
PERIOD_DURATIONS_SQL = """
WITH d AS (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day),
r AS (SELECT DISTINCT ON (log_id) log_id, endpoint, logged_at::DATE AS on_day, duration_seconds AS s FROM request_log)
SELECT r.endpoint, d.day, list(s ORDER BY s) AS seconds
FROM d JOIN r ON r.on_day <= d.day AND r.on_day > d.day - 7 WHERE s IS NOT NULL AND NOT isnan(s) GROUP BY ALL
"""
