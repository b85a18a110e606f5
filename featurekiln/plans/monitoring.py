"""Monitoring reports: drift, freshness, coverage, null rates and causes,
leakage audits, training-serving skew, and request-log metrics.

Serving metrics (request counts, latency histograms and percentiles) are
computed from a request-log table instead of in-process counters, so they can
be recomputed over any period and any volume.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.functions.scalar import hours_between, ntz, round_half_even, to_micros
from featurekiln.operators.asof import asof_join
from featurekiln.operators.drift import population_stability
from featurekiln.operators.ranking import exact_percentiles
from featurekiln.plans.materialize import materialize_latest
from featurekiln.sources.tables import TRANSACTION_FEATURES, require_columns

log = logging.getLogger(__name__)

DRIFT_COLUMNS = ("total_spend_30d", "avg_transaction_amount_30d", "total_transactions_30d",
                 "transaction_frequency_7d")
DAY = dt.timedelta(days=1)


# ---------------------------------------------------------------- drift
def drift_report(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS,
                 method: str = "density") -> DataFrame:
    """PSI, status band (OK < 0.1, MONITOR < 0.25, else ALERT) and alert (> 0.3) per column."""
    out = population_stability(baseline, current, columns, method)
    return out.orderBy("_order").drop("_order")


def _between(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.where((F.col("event_timestamp") >= ntz(lo)) & (F.col("event_timestamp") < ntz(hi)))


def run_drift_report(spark, root: str, method: str = "density") -> DataFrame:
    from featurekiln.sources import read_table

    pf = read_table(spark, root, "pushed_features")
    return drift_report(_between(pf, "2026-02-01 00:00:00", "2026-03-01 00:00:00"),
                        _between(pf, "2026-03-01 00:00:00", "2026-04-01 00:00:00"), DRIFT_COLUMNS, method)


def run_drift_report_proportion(spark, root: str) -> DataFrame:
    return run_drift_report(spark, root, "proportion")


# ---------------------------------------------------------------- freshness
def _newest_and_rows(view: str, source, time_col: str) -> tuple:
    """One small aggregate over a table; nulls if the table can't be read, which shows only when it runs."""
    try:
        df = source() if callable(source) else source
        if df is not None:
            require_columns(df, [time_col], view)
            return (view, *df.agg(F.max(time_col).cast("timestamp_ntz"), F.count(F.lit(1))).first())
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.error("%s can't be read: %s", view, error)
    return view, None, None


def freshness_report(tables: dict[str, tuple[DataFrame | Callable[[], DataFrame] | None, str]], now,
                     max_age_hours: float = 2.0) -> DataFrame:
    """Per view: newest time, age in hours, rows and FRESH/STALE/ERROR; plus 'overall'.

    ``tables`` maps a view name to (table, time column).  The table may be a
    function that reads it, so that a failed read counts as ERROR too.
    """
    now_c = ntz(now) if isinstance(now, (str, dt.datetime)) else now
    found = [_newest_and_rows(view, source, time_col) for view, (source, time_col) in tables.items()]
    views = SparkSession.active().createDataFrame(
        found, "view string, latest_timestamp timestamp_ntz, row_count long")
    age = hours_between(F.col("latest_timestamp"), now_c)
    status = (F.when(F.col("latest_timestamp").isNull(), F.lit("ERROR"))
              .when(age <= F.lit(float(max_age_hours)), F.lit("FRESH")).otherwise(F.lit("STALE")))
    views = views.select("view", "latest_timestamp", F.round(age, 2).alias("age_hours"), "row_count",
                         status.alias("status"))
    overall = views.agg(F.when(F.bool_and(F.col("status") == "FRESH"), F.lit("HEALTHY"))
                        .otherwise(F.lit("DEGRADED")).alias("status")).select(
        F.lit("overall").alias("view"), F.lit(None).cast("timestamp_ntz").alias("latest_timestamp"),
        F.lit(None).cast("double").alias("age_hours"), F.lit(None).cast("long").alias("row_count"), "status")
    return views.unionByName(overall)


def run_freshness_report(spark, root: str, now="2026-04-01 02:00:00", max_age_hours: float = 2.0,
                         as_of="2026-04-01 00:00:00") -> DataFrame:
    from featurekiln.plans.product import product_features
    from featurekiln.sources import read_table

    return freshness_report({
        "customer_transaction_features": (lambda: read_table(spark, root, "pushed_features"), "event_timestamp"),
        "product_catalog_features": (lambda: product_features(read_table(spark, root, "products"), as_of),
                                     "event_timestamp")}, now, max_age_hours)


# ---------------------------------------------------------------- coverage
def online_coverage(entities: DataFrame, latest: DataFrame, feature: str = "total_spend_30d",
                    healthy_above_pct: float = 95.0) -> DataFrame:
    """Share of entities with a non-null stored feature, rounded to 1 place, and a status."""
    joined = entities.select("customer_id").join(latest.select("customer_id", feature), "customer_id", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("entities_checked"),
                     F.count(F.col(feature)).alias("covered"))
    share = F.try_divide(F.lit(100.0) * F.col("covered"), F.col("entities_checked").cast("double"))
    return agg.select(
        "entities_checked", "covered", round_half_even(share, 1).alias("coverage_pct"),
        F.when(F.coalesce(share > F.lit(healthy_above_pct), F.lit(False)), F.lit("HEALTHY"))
        .otherwise(F.lit("DEGRADED")).alias("status"))


def run_online_coverage(spark, root: str, end="2026-04-01 00:00:00") -> DataFrame:
    from featurekiln.sources import read_table

    latest = materialize_latest(read_table(spark, root, "pushed_features"), None, end, DAY)
    return online_coverage(read_table(spark, root, "shoppers"), latest)


# ---------------------------------------------------------------- null rates and causes
VIEW_FEATURES = {
    "customer_transaction_features": ("total_transactions_30d", "total_spend_30d", "avg_transaction_amount_30d"),
    "customer_profile_features": ("customer_segment", "lifetime_value"),
}


def null_rate_by_view(retrieved: DataFrame, views: dict[str, Sequence[str]] = VIEW_FEATURES) -> DataFrame:
    """Percentage of null cells per view in a retrieval result."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, cols) in enumerate(views.items()):
        exprs.append(sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0)).alias(f"_n{i}"))
    agg = retrieved.agg(*exprs)
    rows = F.array(*[F.struct(
        F.lit(name).alias("feature_view"), F.col("_rows").alias("retrieved_rows"),
        F.lit(len(cols)).cast("long").alias("feature_count"), F.col(f"_n{i}").cast("long").alias("null_values"),
        F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), (F.col("_rows") * F.lit(len(cols))).cast("double"))
        .alias("null_rate_pct")) for i, (name, cols) in enumerate(views.items())])
    return agg.select(F.inline(rows))


def run_null_rate_by_view(spark, root: str) -> DataFrame:
    from featurekiln.plans.retrieval import training_set
    from featurekiln.sources import read_table

    ts = training_set(read_table(spark, root, "fraud_spine"), read_table(spark, root, "pushed_features"),
                      read_table(spark, root, "shoppers"), read_table(spark, root, "transactions"))
    return null_rate_by_view(ts)


def null_cause_breakdown(requests: DataFrame, history: DataFrame, time_col: str = "requested_at",
                         ttl: dt.timedelta = DAY) -> DataFrame:
    """Why a lookup finds no features: new_entity, not_materialized, expired or present.

    A fresh match (within ``ttl``) comes from the time-to-live-bounded as-of
    join; each customer's earliest feature time, one small aggregate, tells a
    request with older rows only (expired) from one that precedes every row
    (not materialized) and from a customer never seen (new entity).
    """
    reqs = requests.where(F.col("customer_id").isNotNull()).select("request_id", "customer_id", time_col)
    fresh = asof_join(reqs, history, ["customer_id"], spine_time=time_col, columns=[], ttl=ttl,
                      feature_time_as="_fresh")
    first_seen = history.groupBy("customer_id").agg(F.min("event_timestamp").alias("_first"),
                                                     F.lit(True).alias("_known"))
    classified = fresh.join(first_seen, "customer_id", "left").select(
        F.when(F.col("_known").isNull(), F.lit("new_entity"))
        .when(F.col("_fresh").isNotNull(), F.lit("present"))
        .when(F.col("_first") <= F.col(time_col), F.lit("expired"))
        .otherwise(F.lit("not_materialized")).alias("cause"))
    counts = classified.groupBy("cause").agg(F.count(F.lit(1)).alias("requests"))
    everything = Window.partitionBy()
    return counts.select("cause", "requests",
                         (F.lit(100.0) * F.col("requests") / F.sum("requests").over(everything)).alias("pct"))


def run_null_cause_breakdown(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return null_cause_breakdown(read_table(spark, root, "lookup_requests"),
                                read_table(spark, root, "pushed_features"))


# ---------------------------------------------------------------- leakage and skew audits
def leakage_audit(spine: DataFrame, history: DataFrame, ttl: dt.timedelta = DAY) -> DataFrame:
    """Spine and feature time ranges, spine rows before any feature, matches and future matches."""
    bounds = history.agg(F.min("event_timestamp").alias("feature_min_ts"),
                         F.max("event_timestamp").alias("feature_max_ts")).first()
    fmin, fmax = bounds["feature_min_ts"], bounds["feature_max_ts"]
    fmin_c = ntz(fmin) if fmin is not None else F.lit(None).cast("timestamp_ntz")
    fmax_c = ntz(fmax) if fmax is not None else F.lit(None).cast("timestamp_ntz")
    joined = asof_join(spine.select("request_id", "customer_id", "event_timestamp"), history,
                       ["customer_id"], columns=[], ttl=ttl)
    return joined.agg(
        F.min("event_timestamp").alias("spine_min_ts"), F.max("event_timestamp").alias("spine_max_ts"),
        fmin_c.alias("feature_min_ts"), fmax_c.alias("feature_max_ts"),
        F.count_if(F.col("event_timestamp") < fmin_c).alias("spine_before_features"),
        F.count_if(F.col("feature_timestamp").isNotNull()).alias("matched_rows"),
        F.count_if(F.col("feature_timestamp") > F.col("event_timestamp")).alias("future_rows"))


def run_leakage_audit(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return leakage_audit(read_table(spark, root, "fraud_spine"), read_table(spark, root, "pushed_features"))


def training_serving_skew_audit(entities: DataFrame, history: DataFrame, as_of,
                                ttl: dt.timedelta = DAY) -> DataFrame:
    """Compare the latest-value table with point-in-time retrieval at the same instant."""
    as_of_c = ntz(as_of) if isinstance(as_of, (str, dt.datetime)) else as_of
    keys = entities.select("customer_id")
    online = materialize_latest(history, None, as_of_c, ttl)
    online_side = keys.join(online.select("customer_id", F.lit(True).alias("_online"),
                                          F.col("event_timestamp").alias("_ots"),
                                          *[F.col(c).alias(f"_on_{c}") for c in TRANSACTION_FEATURES]),
                            "customer_id", "left")
    spine = online_side.withColumn("_t", as_of_c)
    both = asof_join(spine, history, ["customer_id"], spine_time="_t", columns=TRANSACTION_FEATURES, ttl=ttl)
    fresh = F.col("_online").isNotNull() & (
        F.timestamp_diff("MICROSECOND", F.col("_ots"), as_of_c) <= F.lit(to_micros(ttl)))
    differs = F.lit(False)
    for c in TRANSACTION_FEATURES:
        differs = differs | ~F.col(f"_on_{c}").eqNullSafe(F.col(c))
    return both.agg(F.count(F.lit(1)).alias("compared"), F.count_if(fresh).alias("matched_online"),
                    F.count_if(differs).alias("mismatched"))


def run_training_serving_skew_audit(spark, root: str, as_of="2026-04-01 00:00:00") -> DataFrame:
    from featurekiln.sources import read_table

    return training_serving_skew_audit(read_table(spark, root, "shoppers"),
                                       read_table(spark, root, "pushed_features"), as_of)


# ---------------------------------------------------------------- request log metrics
def _requests(log: DataFrame) -> DataFrame:
    """One row per request: shipper retries are exact copies sharing a log_id."""
    return log.dropDuplicates(["log_id"])


def request_error_counts(log: DataFrame) -> DataFrame:
    """Distinct requests per (method, endpoint, status, error_type); null error_type is a group."""
    return log.groupBy("method", "endpoint", "status", "error_type").agg(
        F.count_distinct("log_id").alias("requests"))


ENDPOINT_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, float("inf"))
VIEW_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, float("inf"))


def _histogram(df: DataFrame, kind: str, method: Column, group: Column, bounds) -> DataFrame:
    dur = F.col("duration_seconds")
    agg = df.groupBy(method.alias("method"), group.alias("group_name")).agg(
        *[F.count_if(dur <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)])
    rows = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"_b{i}").alias("cumulative_count"))
                     for i, b in enumerate(bounds)])
    return agg.select(F.lit(kind).alias("kind"), "method", "group_name",
                      F.inline(rows))


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative counts at fixed bounds per (method, endpoint) and per feature view."""
    reqs = _requests(log).where(F.col("duration_seconds").isNotNull())
    by_endpoint = _histogram(reqs, "endpoint", F.col("method"), F.col("endpoint"), ENDPOINT_BOUNDS)
    by_view = _histogram(reqs.where(F.col("feature_view").isNotNull()), "view",
                         F.lit(None).cast("string"), F.col("feature_view"), VIEW_BOUNDS)
    return by_endpoint.unionByName(by_view)


def latency_percentiles(log: DataFrame, reference_endpoint: str = "/features/customer") -> DataFrame:
    """Exact median, nearest-rank p95 and p99, and mean latency per endpoint, in milliseconds."""
    reqs = _requests(log).where(F.col("duration_seconds").isNotNull()).select(
        "endpoint", (F.col("duration_seconds") * F.lit(1000.0)).alias("ms"))
    n = F.col("_n")
    picks = exact_percentiles(reqs, "endpoint", "ms", {
        "_lo": F.floor((n + F.lit(1)) / F.lit(2)),
        "_hi": F.ceil((n + F.lit(1)) / F.lit(2)),
        "p95_ms": F.expr("(_n * 95 + 99) div 100"),
        "p99_ms": F.expr("(_n * 99 + 99) div 100"),
    })
    out = picks.select(
        "endpoint", F.col("_n").cast("long").alias("requests"),
        ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("p50_ms"), "p95_ms", "p99_ms",
        (F.col("_sum") / F.col("_n")).alias("mean_ms"))
    everything = Window.partitionBy()
    ref = F.max(F.when(F.col("endpoint") == F.lit(reference_endpoint), F.col("p50_ms"))).over(everything)
    return out.withColumn("p50_gap_vs_customer_ms", F.col("p50_ms") - ref)


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 per endpoint from mergeable quantile sketches.

    The rank error is at most ``1 / accuracy`` of the group size, well within
    one percent at the default.
    """
    reqs = _requests(log).where(F.col("duration_seconds").isNotNull())
    ms = F.col("duration_seconds") * F.lit(1000.0)
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    return reqs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "endpoint", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"))


def approx_distinct_customers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct customers (HyperLogLog++, ~1% error) per day."""
    tx = transactions.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return tx.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def run_request_error_counts(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return request_error_counts(read_table(spark, root, "request_log"))


def run_latency_histogram(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return latency_histogram(read_table(spark, root, "request_log"))


def run_latency_percentiles(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return latency_percentiles(read_table(spark, root, "request_log"))


def run_approx_latency_percentiles(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return approx_latency_percentiles(read_table(spark, root, "request_log"))


def run_approx_distinct_customers(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return approx_distinct_customers(read_table(spark, root, "transactions"))


# Reference SQL (DuckDB) for request_error_counts.
REQUEST_ERROR_COUNTS_SQL = """
SELECT method, endpoint, status, error_type, count(DISTINCT log_id) AS requests
FROM request_log GROUP BY ALL
"""

# Reference SQL (DuckDB) for latency_percentiles.
LATENCY_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT ON (log_id) log_id, endpoint, duration_seconds * 1000 AS ms
           FROM request_log WHERE duration_seconds IS NOT NULL),
o AS (SELECT endpoint, ms, row_number() OVER (PARTITION BY endpoint ORDER BY ms) AS k,
             count(*) OVER (PARTITION BY endpoint) AS n FROM r),
p AS (
  SELECT endpoint, any_value(n)::BIGINT AS requests,
    (max(ms) FILTER (WHERE k = (n + 1) // 2) + max(ms) FILTER (WHERE k = (n + 2) // 2)) / 2 AS p50_ms,
    max(ms) FILTER (WHERE k = (n * 95 + 99) // 100) AS p95_ms,
    max(ms) FILTER (WHERE k = (n * 99 + 99) // 100) AS p99_ms,
    avg(ms) AS mean_ms
  FROM o GROUP BY endpoint
)
SELECT *, p50_ms - max(p50_ms) FILTER (WHERE endpoint = '/features/customer') OVER ()
  AS p50_gap_vs_customer_ms FROM p
"""

# Reference SQL (DuckDB) for latency_histogram.
LATENCY_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT ON (log_id) * FROM request_log WHERE duration_seconds IS NOT NULL),
e AS (SELECT unnest([0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 'inf'::DOUBLE]) AS le),
v AS (SELECT unnest([0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 'inf'::DOUBLE]) AS le)
SELECT 'endpoint' AS kind, method, endpoint AS group_name, e.le,
  count(*) FILTER (WHERE duration_seconds <= e.le) AS cumulative_count
FROM r, e GROUP BY method, endpoint, e.le
UNION ALL
SELECT 'view', NULL, feature_view, v.le, count(*) FILTER (WHERE duration_seconds <= v.le)
FROM r, v WHERE feature_view IS NOT NULL GROUP BY feature_view, v.le
"""

# Reference SQL (DuckDB) for null_cause_breakdown.
NULL_CAUSE_BREAKDOWN_SQL = """
WITH q AS (SELECT * FROM lookup_requests WHERE customer_id IS NOT NULL),
c AS (
  SELECT q.request_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM pushed_features p WHERE p.customer_id = q.customer_id) THEN 'new_entity'
         WHEN (SELECT max(event_timestamp) FROM pushed_features p
               WHERE p.customer_id = q.customer_id AND p.event_timestamp <= q.requested_at) IS NULL
           THEN 'not_materialized'
         WHEN (SELECT max(event_timestamp) FROM pushed_features p
               WHERE p.customer_id = q.customer_id AND p.event_timestamp <= q.requested_at)
           < q.requested_at - INTERVAL 1 DAY THEN 'expired'
         ELSE 'present' END AS cause
  FROM q
)
SELECT cause, count(*) AS requests, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM c GROUP BY cause
"""


def _drift_sql(method: str) -> str:
    cols = ", ".join(f"'{c}'" for c in DRIFT_COLUMNS)
    unpivot = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, event_timestamp FROM pushed_features" for c in DRIFT_COLUMNS)
    if method == "density":
        placed = """SELECT v.feature, v.side, least(floor((v.value - r.lo) * 10 / (r.hi - r.lo)), 9)::INT AS bin
                    FROM v JOIN r USING (feature) WHERE v.value BETWEEN r.lo AND r.hi"""
        share = "coalesce(n, 0) / (t.total * (g.hi - g.lo) / 10)"
    else:
        placed = """SELECT v.feature, v.side, least(greatest(floor((v.value - r.lo) * 10 / (r.hi - r.lo)), 0), 9)::INT
                    AS bin FROM v JOIN r USING (feature)"""
        share = "coalesce(n, 0) / t.total"
    return f"""
WITH raw AS ({unpivot}),
v AS (
  SELECT feature, value,
    CASE WHEN event_timestamp >= TIMESTAMP '2026-02-01' AND event_timestamp < TIMESTAMP '2026-03-01' THEN 0
         WHEN event_timestamp >= TIMESTAMP '2026-03-01' AND event_timestamp < TIMESTAMP '2026-04-01' THEN 1 END AS side
  FROM raw WHERE value IS NOT NULL AND NOT isnan(value)
),
v2 AS (SELECT * FROM v WHERE side IS NOT NULL),
r0 AS (SELECT feature, min(value) AS lo0, max(value) AS hi0 FROM v2 WHERE side = 0 GROUP BY feature),
r AS (SELECT feature, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                      CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
p AS ({placed.replace("FROM v ", "FROM v2 v ")}),
c AS (SELECT feature, side, bin, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT feature, side, sum(n) AS total FROM c GROUP BY ALL),
g AS (SELECT r.feature, r.lo, r.hi, b.bin, s.side FROM r, range(10) b(bin), (VALUES (0), (1)) s(side)),
d AS (
  SELECT g.feature, g.bin, g.side, t.total,
    greatest({share}, 1e-6) AS share
  FROM g LEFT JOIN c USING (feature, side, bin) LEFT JOIN t USING (feature, side)
),
psi AS (
  SELECT feature,
    CASE WHEN max(tb) IS NOT NULL AND max(tc) IS NOT NULL
      THEN round_even(sum((cs - bs) * ln(cs / bs)) * 10000, 0) / 10000 END AS psi
  FROM (SELECT feature, bin, max(share) FILTER (WHERE side = 0) AS bs, max(share) FILTER (WHERE side = 1) AS cs,
               max(total) FILTER (WHERE side = 0) AS tb, max(total) FILTER (WHERE side = 1) AS tc
        FROM d GROUP BY ALL) x
  GROUP BY feature
),
names AS (SELECT unnest([{cols}]) AS feature)
SELECT names.feature, psi.psi,
  CASE WHEN psi.psi IS NULL THEN NULL WHEN psi.psi < 0.1 THEN 'OK' WHEN psi.psi < 0.25 THEN 'MONITOR'
       ELSE 'ALERT' END AS status,
  coalesce(psi.psi > 0.3, false) AS drift_alert
FROM names LEFT JOIN psi USING (feature)
"""


# Reference SQL (DuckDB) for the density PSI between February and March 2026.
DRIFT_REPORT_SQL = _drift_sql("density")
# Reference SQL (DuckDB) for the proportion PSI between February and March 2026.
DRIFT_REPORT_PROPORTION_SQL = _drift_sql("proportion")

# Reference SQL (DuckDB) for table_profile.
TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
  count(*) FILTER (WHERE {c} IS NULL{" OR isnan(" + c + ")" if k == "d" else ""}) AS null_count,
  count(DISTINCT {"CASE WHEN isnan(" + c + ") THEN NULL ELSE " + c + " END" if k == "d" else c}) AS distinct_count,
  {"min(" + c + ")" if k == "t" else "NULL::TIMESTAMP"} AS min_time,
  {"max(" + c + ")" if k == "t" else "NULL::TIMESTAMP"} AS max_time
FROM {t}"""
    for t, cols in (
        ("transactions", (("transaction_id", "s"), ("customer_id", "s"), ("product_id", "s"), ("amount", "d"),
                          ("event_timestamp", "t"), ("created_timestamp", "t"), ("merchant_category", "s"))),
        ("pushed_features", (("customer_id", "s"), ("event_timestamp", "t"), ("created_timestamp", "t"),
                             *[(c, "d" if c not in ("total_transactions_30d", "unique_merchants_30d",
                                                    "days_since_last_transaction") else "l")
                               for c in TRANSACTION_FEATURES])),
        ("fraud_spine", (("request_id", "l"), ("customer_id", "s"), ("event_timestamp", "t"),
                         ("transaction_amount", "d"), ("merchant_category", "s"), ("is_fraud", "l"))),
    )
    for c, k in cols
)

# Reference SQL (DuckDB) for hourly request metrics over the whole log.
REQUEST_METRICS_SQL = """
SELECT date_trunc('hour', logged_at) AS hour, endpoint, status, count(DISTINCT log_id) AS requests,
  count(DISTINCT log_id) FILTER (WHERE error_type IS NOT NULL) AS errors,
  max(duration_seconds) AS max_duration_seconds
FROM request_log GROUP BY ALL
"""


def run_customer_feature_drift(spark, root: str, baseline_as_of="2026-03-01 00:00:00",
                               current_as_of="2026-04-01 00:00:00") -> DataFrame:
    """Proportion PSI of computed customer features between two snapshot instants.

    Both snapshots come from the transaction log itself, so a change in the
    feature job's inputs shows up before any model consumes the features.
    Bin proportions are used because densities of wide-range features such as
    spend fall under the floor and hide any drift.
    """
    from featurekiln.plans.customer import customer_features
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table
    from featurekiln.sources.sinks import write_table

    tx, shoppers = read_table(spark, root, "transactions"), read_table(spark, root, "shoppers")
    cols = ["total_spend_30d", "avg_transaction_amount_30d", "total_transactions_30d",
            "transaction_frequency_7d", "lifetime_value", "account_age_days"]
    # The report reads its input twice, for the ranges and for the counts, so each snapshot is written first.
    snapshots = [write_table(customer_features(tx, shoppers, as_of).select(*cols), scratch_path(spark, "drift_snapshot"))
                 for as_of in (baseline_as_of, current_as_of)]
    return drift_report(*snapshots, cols, method="proportion")
