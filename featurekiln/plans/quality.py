"""Data quality suites and publication gates for raw inputs and feature tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.validation import Rule, run_suite
from featurekiln.plans.customer import DEFAULT_AS_OF, customer_features
from featurekiln.plans.product import product_features

log = logging.getLogger(__name__)

# Merchant categories accepted in raw transactions.
ALLOWED_CATEGORIES = ("electronics", "clothing", "food", "home", "sports", "books")
# Customer key format: C followed by ten digits.  Unlike "$", "\z" does not match before a final line break.
CUSTOMER_ID_PATTERN = r"^C[0-9]{10}\z"


def raw_transaction_rules(categories=ALLOWED_CATEGORIES, pattern: str = CUSTOMER_ID_PATTERN) -> list[Rule]:
    """The 11-rule raw transaction suite."""
    rules = [Rule("exists", "exists", c) for c in ("transaction_id", "customer_id", "amount", "event_timestamp")]
    rules += [Rule("not_null", "not_null", c) for c in ("transaction_id", "customer_id", "amount")]
    rules += [
        Rule("between", "between", "amount", low=0.01, high=100000.0),
        Rule("unique", "unique", "transaction_id"),
        Rule("regex", "regex", "customer_id", pattern=pattern),
        Rule("in_set", "in_set", "merchant_category", values=tuple(categories)),
    ]
    return rules


def _with_percent(report: DataFrame) -> DataFrame:
    return report.select(
        "rule", "column_name", "checked_rows", "unexpected_rows",
        F.when(F.col("checked_rows") > 0,
               F.lit(100.0) * F.col("unexpected_rows") / F.col("checked_rows")).alias("unexpected_percent"),
        "success")


def raw_transaction_validation(transactions: DataFrame, categories=ALLOWED_CATEGORIES) -> DataFrame:
    """One row per rule and column of the raw suite, every rule reported."""
    return _with_percent(run_suite(transactions, raw_transaction_rules(categories)))


def _epoch_seconds(t: dt.datetime) -> float:
    return (t - dt.datetime(1970, 1, 1)).total_seconds()


def customer_feature_rules(as_of=DEFAULT_AS_OF) -> list[Rule]:
    """The 9-rule suite over computed customer features."""
    t = dt.datetime.fromisoformat(str(as_of))
    return [
        Rule("ttx_min_0", "between", "total_transactions_30d", low=0),
        Rule("spend_min_0", "between", "total_spend_30d", low=0.0),
        Rule("std_min_0", "between", "std_transaction_amount_30d", low=0.0),
        Rule("max_ge_avg", "a_ge_b", "max_transaction_amount_30d", other="avg_transaction_amount_30d"),
        Rule("id_not_null", "not_null", "customer_id"),
        Rule("ts_not_null", "not_null", "event_timestamp"),
        Rule("newest_ts", "max_between", "event_timestamp",
             low=_epoch_seconds(t - dt.timedelta(hours=24)), high=_epoch_seconds(t + dt.timedelta(hours=1))),
        Rule("avg_mean", "mean_between", "avg_transaction_amount_30d", low=1.0, high=10000.0),
        Rule("spend_std", "stdev_between", "total_spend_30d", low=0.0, high=100000.0),
    ]


def customer_feature_validation(features: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    report = run_suite(features, customer_feature_rules(as_of))
    return report.select("rule", "unexpected_rows", "observed_value", "success")


def gate_rules(style: str = "column") -> list[Rule]:
    """Blocking rules of the publication gate (4 customer, 3 product) plus warnings."""
    def name(col, suffix):
        return col if style == "column" else f"{col}_{suffix}"

    return [
        Rule(name("customer_id", "not_null"), "not_null", "customer_id", group="customer"),
        Rule(name("event_timestamp", "not_null"), "not_null", "event_timestamp", group="customer"),
        Rule(name("total_transactions_30d", "min_0"), "between", "total_transactions_30d", low=0, group="customer"),
        Rule(name("total_spend_30d", "min_0"), "between", "total_spend_30d", low=0.0, group="customer"),
        Rule(name("product_id", "not_null"), "not_null", "product_id", group="product"),
        Rule(name("price", "min_0"), "between", "price", low=0.0, group="product"),
        Rule("avg_rating" if style == "column" else "avg_rating_0_5", "between", "avg_rating",
             low=0.0, high=5.0, group="product"),
    ]


def warning_rules() -> list[Rule]:
    """Non-blocking checks: logged, never stop a publication."""
    return [
        Rule("max_ge_avg", "a_ge_b", "max_transaction_amount_30d", other="avg_transaction_amount_30d",
             severity="warning", group="customer"),
        Rule("price_percentile_0_1", "between", "price_percentile", low=0.0, high=1.0,
             severity="warning", group="product"),
    ]


def gate_report(customer: DataFrame, product: DataFrame, style: str = "column",
                with_warnings: bool = False) -> DataFrame:
    """One row per rule: feature_table, rule, failing_rows, passed, severity."""
    rules = gate_rules(style) + (warning_rules() if with_warnings else [])
    parts = []
    for table, df in (("customer", customer), ("product", product)):
        mine = [r for r in rules if r.group == table]
        parts.append(run_suite(df, mine).select(
            F.lit(table).alias("feature_table"), "rule", F.col("unexpected_rows").alias("failing_rows"),
            F.col("success").alias("passed"), "severity", "position"))
    return parts[0].unionByName(parts[1])


def feature_quality_gate(customer: DataFrame, product: DataFrame) -> DataFrame:
    """Blocking rules per table plus one ``all`` row per table."""
    report = gate_report(customer, product)
    totals = report.groupBy("feature_table").agg(
        F.lit("all").alias("rule"), F.sum("failing_rows").alias("failing_rows"),
        F.bool_and("passed").alias("passed"))
    return report.select("feature_table", "rule", "failing_rows", "passed").unionByName(totals)


def output_sanity_check(features: DataFrame) -> DataFrame:
    """Non-empty table and no negative 30-day spend."""
    agg = features.agg(F.count(F.lit(1)).alias("row_count"),
                       F.min("total_spend_30d").alias("min_total_spend_30d"))
    return agg.select("row_count", "min_total_spend_30d",
                      ((F.col("row_count") > 0) & F.coalesce(F.col("min_total_spend_30d") >= 0, F.lit(False)))
                      .alias("passed"))


def validated_feature_run(customer: DataFrame, product: DataFrame, publish) -> DataFrame:
    """Gate both feature tables and call ``publish`` only if every blocking rule passes.

    Both tables are persisted so validation and writing read one computation.
    Warning rules are logged and never block.  Returns the blocking rules.
    """
    customer = customer.persist(StorageLevel.MEMORY_AND_DISK)
    product = product.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = gate_report(customer, product, style="suffix", with_warnings=True)
        rows = report.collect()
        report = report.sparkSession.createDataFrame(rows, report.schema)  # a row for each rule
        for r in rows:
            if r.severity == "warning" and not r.passed:
                log.warning("quality warning %s/%s: %s failing rows", r.feature_table, r.rule, r.failing_rows)
        blocking_ok = all(r.passed for r in rows if r.severity == "error")
        if blocking_ok:
            publish(customer, product)
        else:
            log.error("quality gate failed; nothing written")
        return report.where(F.col("severity") == "error").orderBy("feature_table", "position").select(
            "feature_table", "rule", "failing_rows", "passed")
    finally:
        customer.unpersist()
        product.unpersist()


def run_raw_transaction_validation(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return raw_transaction_validation(read_table(spark, root, "transactions", partial=True))


def _features(spark, root, as_of=DEFAULT_AS_OF):
    from featurekiln.sources import read_table

    return customer_features(read_table(spark, root, "transactions"), read_table(spark, root, "shoppers"), as_of)


def run_customer_feature_validation(spark, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_feature_validation(_features(spark, root, as_of), as_of)


def run_feature_quality_gate(spark, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from featurekiln.sources import read_table

    return feature_quality_gate(_features(spark, root, as_of),
                                product_features(read_table(spark, root, "products"), as_of))


def run_output_sanity_check(spark, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return output_sanity_check(_features(spark, root, as_of))


def run_validated_feature_run(spark, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Compute, gate, then write both snapshots and materialize latest values."""
    from featurekiln.operators.latest import latest_per_key
    from featurekiln.session import scratch_path
    from featurekiln.sources import VersionedTable, read_table, write_snapshot

    base = store or scratch_path(spark, "validated_run")

    def publish(customer, product):
        write_snapshot(customer, f"{base}/customer_features", dates=[str(as_of)])
        write_snapshot(product, f"{base}/product_features", dates=[str(as_of)])
        for name, key in (("customer_features", "customer_id"), ("product_features", "product_id")):
            history = spark.read.parquet(f"{base}/{name}").drop("snapshot_date")
            VersionedTable(spark, f"{base}/online_{name}").commit(latest_per_key(history, [key]),
                                                                 tag=f"as_of={as_of}")

    customer = _features(spark, root, as_of)
    product = product_features(read_table(spark, root, "products"), as_of)
    return validated_feature_run(customer, product, publish)


# Reference SQL (DuckDB) for raw_transaction_validation.
RAW_TRANSACTION_VALIDATION_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM transactions),
a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE transaction_id IS NULL) AS nn_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS nn_c,
    count(*) FILTER (WHERE amt IS NULL) AS nn_a,
    count(amt) AS c_amt,
    count(*) FILTER (WHERE amt < 0.01 OR amt > 100000) AS bad_amt,
    count(customer_id) AS c_cid,
    count(*) FILTER (WHERE NOT regexp_full_match(customer_id, '^C[0-9]{10}$')) AS bad_cid,
    count(merchant_category) AS c_cat,
    count(*) FILTER (WHERE merchant_category NOT IN
      ('electronics', 'clothing', 'food', 'home', 'sports', 'books')) AS bad_cat
  FROM t
),
u AS (
  SELECT coalesce(sum(n), 0) AS c_id, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS bad_id
  FROM (SELECT transaction_id, count(*) AS n FROM t WHERE transaction_id IS NOT NULL GROUP BY 1)
),
r AS (
  SELECT 'exists' AS rule, 'transaction_id' AS column_name, 0 AS checked_rows, 0 AS unexpected_rows FROM a
  UNION ALL SELECT 'exists', 'customer_id', 0, 0 FROM a
  UNION ALL SELECT 'exists', 'amount', 0, 0 FROM a
  UNION ALL SELECT 'exists', 'event_timestamp', 0, 0 FROM a
  UNION ALL SELECT 'not_null', 'transaction_id', n, nn_id FROM a
  UNION ALL SELECT 'not_null', 'customer_id', n, nn_c FROM a
  UNION ALL SELECT 'not_null', 'amount', n, nn_a FROM a
  UNION ALL SELECT 'between', 'amount', c_amt, bad_amt FROM a
  UNION ALL SELECT 'unique', 'transaction_id', c_id, bad_id FROM u
  UNION ALL SELECT 'regex', 'customer_id', c_cid, bad_cid FROM a
  UNION ALL SELECT 'in_set', 'merchant_category', c_cat, bad_cat FROM a
)
SELECT rule, column_name, checked_rows::BIGINT AS checked_rows, unexpected_rows::BIGINT AS unexpected_rows,
  CASE WHEN checked_rows > 0 THEN 100.0 * unexpected_rows / checked_rows END AS unexpected_percent,
  unexpected_rows = 0 AS success
FROM r
"""

# Reference SQL (DuckDB) for output_sanity_check (needs the customer feature SQL).
OUTPUT_SANITY_CHECK_SQL_TEMPLATE = """
SELECT count(*)::BIGINT AS row_count, min(total_spend_30d) AS min_total_spend_30d,
  count(*) > 0 AND coalesce(min(total_spend_30d) >= 0, false) AS passed
FROM ({customer_features})
"""

# Reference SQL (DuckDB) for customer_feature_validation (needs the customer feature SQL).
CUSTOMER_FEATURE_VALIDATION_SQL_TEMPLATE = """
WITH f AS ({customer_features}),
a AS (
  SELECT count(*) FILTER (WHERE total_transactions_30d < 0) AS u1,
    count(*) FILTER (WHERE total_spend_30d < 0) AS u2,
    count(*) FILTER (WHERE std_transaction_amount_30d < 0) AS u3,
    count(*) FILTER (WHERE NOT (max_transaction_amount_30d IS NULL AND avg_transaction_amount_30d IS NULL)
                     AND NOT coalesce(max_transaction_amount_30d >= avg_transaction_amount_30d, false)) AS u4,
    count(*) FILTER (WHERE customer_id IS NULL) AS u5,
    count(*) FILTER (WHERE event_timestamp IS NULL) AS u6,
    epoch(max(event_timestamp))::DOUBLE AS o7,
    avg(avg_transaction_amount_30d) AS o8,
    stddev_samp(total_spend_30d) AS o9
  FROM f
)
SELECT * FROM (
  SELECT 'ttx_min_0' AS rule, u1 AS unexpected_rows, NULL::DOUBLE AS observed_value, u1 = 0 AS success FROM a
  UNION ALL SELECT 'spend_min_0', u2, NULL, u2 = 0 FROM a
  UNION ALL SELECT 'std_min_0', u3, NULL, u3 = 0 FROM a
  UNION ALL SELECT 'max_ge_avg', u4, NULL, u4 = 0 FROM a
  UNION ALL SELECT 'id_not_null', u5, NULL, u5 = 0 FROM a
  UNION ALL SELECT 'ts_not_null', u6, NULL, u6 = 0 FROM a
  UNION ALL SELECT 'newest_ts', NULL, o7, coalesce(o7 BETWEEN epoch(TIMESTAMP '2026-03-31 00:00:00')
                                                  AND epoch(TIMESTAMP '2026-04-01 01:00:00'), false) FROM a
  UNION ALL SELECT 'avg_mean', NULL, o8, coalesce(o8 BETWEEN 1 AND 10000, false) FROM a
  UNION ALL SELECT 'spend_std', NULL, o9, coalesce(o9 BETWEEN 0 AND 100000, false) FROM a
)
"""

_GATE_COUNTS = """
WITH c AS ({customer_features}), p AS ({product_features}),
r AS (
  SELECT 'customer' AS feature_table, 'customer_id' AS col, 'not_null' AS kind,
         (SELECT count(*) FROM c WHERE customer_id IS NULL) AS failing_rows, 0 AS pos
  UNION ALL SELECT 'customer', 'event_timestamp', 'not_null', (SELECT count(*) FROM c WHERE event_timestamp IS NULL), 1
  UNION ALL SELECT 'customer', 'total_transactions_30d', 'min_0',
    (SELECT count(*) FROM c WHERE total_transactions_30d < 0), 2
  UNION ALL SELECT 'customer', 'total_spend_30d', 'min_0', (SELECT count(*) FROM c WHERE total_spend_30d < 0), 3
  UNION ALL SELECT 'product', 'product_id', 'not_null', (SELECT count(*) FROM p WHERE product_id IS NULL), 0
  UNION ALL SELECT 'product', 'price', 'min_0', (SELECT count(*) FROM p WHERE price < 0), 1
  UNION ALL SELECT 'product', 'avg_rating', '0_5', (SELECT count(*) FROM p WHERE avg_rating < 0 OR avg_rating > 5), 2
)
"""

# Reference SQL (DuckDB) for feature_quality_gate (needs both feature SQLs).
FEATURE_QUALITY_GATE_SQL_TEMPLATE = _GATE_COUNTS + """
SELECT feature_table, col AS rule, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM r
UNION ALL
SELECT feature_table, 'all', sum(failing_rows)::BIGINT, bool_and(failing_rows = 0) FROM r GROUP BY feature_table
"""

# Reference SQL (DuckDB) for validated_feature_run's rule report (needs both feature SQLs).
VALIDATED_FEATURE_RUN_SQL_TEMPLATE = _GATE_COUNTS + """
SELECT feature_table, col || '_' || kind AS rule, failing_rows::BIGINT AS failing_rows,
  failing_rows = 0 AS passed FROM r
"""
