"""Per-customer spending features from the transaction log at an instant.

One scan of the log feeds a two-level aggregation.  The first level groups by
(customer, category) with only combinable aggregates (counts, exact decimal
sums, extrema, a variance), so it runs as a code-generated hash aggregate and
Spark pre-aggregates it map-side: a hot customer costs a few partial rows per
input partition.  The second level merges each customer's handful of category
rows into the 30-day and 7-day window features, lifetime totals and the
preferred category.  The profile columns come from a left join to the (much
smaller) shopper table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.scalar import (
    clip_lower,
    money,
    nan_to_null,
    ntz,
    or_zero,
    round_half_even,
    whole_days,
)

# Customer feature table columns, in output order.
CUSTOMER_FEATURE_COLUMNS: tuple[str, ...] = (
    "customer_id", "event_timestamp", "created_timestamp",
    "total_transactions_30d", "total_spend_30d", "avg_transaction_amount_30d",
    "max_transaction_amount_30d", "min_transaction_amount_30d", "std_transaction_amount_30d",
    "unique_merchants_30d", "days_since_last_transaction", "transaction_frequency_7d",
    "spend_trend_7d_vs_30d",
    "account_age_days", "customer_segment", "lifetime_value", "total_orders",
    "preferred_category", "avg_order_value",
)

PROFILE_FEATURES: tuple[str, ...] = (
    "account_age_days", "customer_segment", "lifetime_value", "total_orders",
    "preferred_category", "avg_order_value",
)

DEFAULT_AS_OF = "2026-04-01 00:00:00"
LONG_WINDOW = dt.timedelta(days=30)
SHORT_WINDOW = dt.timedelta(days=7)
# Recency reported for a customer with nothing in the long window.
NO_RECENT_ACTIVITY_DAYS = 999


def _ts(value) -> Column:
    return value if isinstance(value, Column) else ntz(value)


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Rows usable for customer features: key and event time present, NaN as null."""
    return (transactions
            .where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .withColumn("amount", nan_to_null(F.col("amount"))))


def category_partials(in_long: Column, in_short: Column, amount: Column, ts: Column) -> list[Column]:
    """Per (customer, category) partial results of one snapshot, all map-side combinable.

    Only counts, exact decimal sums, extrema and a sample variance: the first
    level of the aggregation runs as a code-generated hash aggregate over the
    raw rows, however many customers a task sees.
    """
    a30, a7 = F.when(in_long, amount), F.when(in_short, amount)
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(in_long).alias("_rows30"),
        F.count(a30).alias("_n30"),
        F.sum(money(a30)).alias("_s30"),
        F.max(a30).alias("_max30"),
        F.min(a30).alias("_min30"),
        F.var_samp(a30).alias("_v30"),
        F.max(F.when(in_long, ts)).alias("_last30"),
        F.count(a7).alias("_n7"),
        F.sum(money(a7)).alias("_s7"),
        F.sum(money(amount)).alias("_life_sum"),
        F.count(amount).alias("_life_n"),
    ]


def combine_categories(partials: DataFrame, keys: list[str], category: str = "merchant_category") -> DataFrame:
    """Merge per-category partials into one row per ``keys``.

    The 30-day variance is merged exactly with the parallel formula
    ``M2 = sum(M2_i + n_i * (mean_i - mean)^2)``, which needs the key's mean
    first: a window over the key's few category rows supplies it, and the
    aggregate that follows reuses the window's partitioning and order.  The
    preferred category is the minimum of ``(-rows, category)``: the most rows,
    ties to the lowest name.
    """
    w = Window.partitionBy(*keys)
    n_i, s_i = F.col("_n30"), F.col("_s30").cast("double")
    mean = F.sum("_s30").over(w).cast("double") / F.sum("_n30").over(w)
    spread = (F.coalesce(F.col("_v30") * (n_i - F.lit(1)), F.lit(0.0))
              + n_i * F.pow(s_i / n_i - F.col("_mean30"), F.lit(2)))
    pick = F.when(F.col(category).isNotNull(),
                  F.struct((-F.col("_rows")).alias("neg"), F.col(category).alias("cat")))
    return (partials.withColumn("_mean30", F.when(n_i > 0, mean))
            .groupBy(*keys).agg(
                F.sum("_rows30").alias("_rows30"),
                F.sum("_n30").alias("_n30"),
                F.sum("_s30").alias("_s30"),
                F.max("_max30").alias("_max30"),
                F.min("_min30").alias("_min30"),
                F.sum(F.when(n_i > 0, spread)).alias("_m2"),
                F.count_if(F.col(category).isNotNull() & (F.col("_rows30") > 0)).alias("_u30"),
                F.max("_last30").alias("_last30"),
                F.sum("_n7").alias("_n7"),
                F.sum("_s7").alias("_s7"),
                F.sum("_life_sum").alias("_life_sum"),
                F.sum("_life_n").alias("_life_n"),
                F.min(pick)["cat"].alias("_preferred")))


def finish_window_features(as_of: Column) -> list[Column]:
    """Turn the combined partial results into the ten window features; without amounts, amounts are 0."""
    n30, s30 = F.col("_n30"), or_zero(F.col("_s30").cast("double"))
    deviation = F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (n30 - F.lit(1)).cast("double"))
    s7 = or_zero(F.col("_s7").cast("double"))
    return [
        F.col("_n30").alias("total_transactions_30d"),
        round_half_even(s30).alias("total_spend_30d"),
        round_half_even(or_zero(F.try_divide(s30, n30.cast("double")))).alias("avg_transaction_amount_30d"),
        round_half_even(or_zero(F.col("_max30"))).alias("max_transaction_amount_30d"),
        round_half_even(or_zero(F.col("_min30"))).alias("min_transaction_amount_30d"),
        round_half_even(F.when(n30 < 2, F.lit(0.0)).otherwise(deviation)).alias("std_transaction_amount_30d"),
        F.col("_u30").alias("unique_merchants_30d"),
        F.coalesce(whole_days(F.col("_last30"), as_of), F.lit(NO_RECENT_ACTIVITY_DAYS).cast("long"))
        .alias("days_since_last_transaction"),
        round_half_even(F.col("_n7") / F.lit(7.0)).alias("transaction_frequency_7d"),
        round_half_even(F.try_divide(s7, clip_lower(s30, 0.01)))
        .alias("spend_trend_7d_vs_30d"),
    ]


def finish_profile_features(as_of: Column) -> list[Column]:
    """Profile features from lifetime partials and the joined shopper row."""
    life = or_zero(F.col("_life_sum").cast("double"))
    return [
        whole_days(F.col("signup_date"), as_of).alias("account_age_days"),
        F.col("segment").alias("customer_segment"),
        round_half_even(life).alias("lifetime_value"),
        F.col("_life_n").alias("total_orders"),
        F.col("_preferred").alias("preferred_category"),
        round_half_even(F.try_divide(life, F.col("_life_n").cast("double"))).alias("avg_order_value"),
    ]


def customer_features(
    transactions: DataFrame,
    shoppers: DataFrame,
    as_of=DEFAULT_AS_OF,
    created_at=None,
    include_inactive: bool = False,
) -> DataFrame:
    """Each active customer's 30-day spending and profile features at ``as_of``.

    A customer is active with at least one row in the 30-day window
    ``[as_of - 30 days, as_of]`` (both ends inclusive).  Only rows at or before
    ``as_of`` are read, so a past instant never sees later data.  Money is
    summed exactly, no amounts to 0; doubles are rounded half-to-even to 4 places.  With
    ``include_inactive`` every customer with history is kept, with zero counts
    and a recency of 999 days.
    """
    as_of_c = _ts(as_of)
    created_c = _ts(created_at) if created_at is not None else as_of_c
    tx = clean_transactions(transactions).where(F.col("event_timestamp") <= as_of_c)
    ts, amount = F.col("event_timestamp"), F.col("amount")
    in_long = ts >= as_of_c - F.make_dt_interval(F.lit(LONG_WINDOW.days))
    in_short = ts >= as_of_c - F.make_dt_interval(F.lit(SHORT_WINDOW.days))
    partials = tx.groupBy("customer_id", "merchant_category").agg(
        *category_partials(in_long, in_short, amount, ts))
    agg = combine_categories(partials, ["customer_id"])
    if not include_inactive:
        agg = agg.where(F.col("_rows30") > 0)
    profile = shoppers.select("customer_id", "signup_date", "segment")
    joined = agg.join(profile, "customer_id", "left")
    return joined.select(
        "customer_id",
        as_of_c.alias("event_timestamp"),
        created_c.alias("created_timestamp"),
        *finish_window_features(as_of_c),
        *finish_profile_features(as_of_c),
    )


def run_customer_features(spark, root: str, as_of=DEFAULT_AS_OF, created_at=None,
                          store: str | None = None) -> DataFrame:
    """Flagship job: read both raw tables, compute, and write the snapshot.

    The feature table at ``store`` is partitioned by snapshot date; only the
    date of this run is replaced.  Returns the written snapshot.
    """
    from featurekiln.session import scratch_path
    from featurekiln.sources import read_table, write_snapshot

    features = customer_features(read_table(spark, root, "transactions"),
                                 read_table(spark, root, "shoppers"), as_of, created_at)
    return write_snapshot(features, store or scratch_path(spark, "customer_features"), dates=[str(as_of)])


# Reference SQL (DuckDB) for customer_features at the default instant.
CUSTOMER_FEATURES_SQL = """
WITH tx AS (
  SELECT customer_id, event_timestamp AS ts,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         merchant_category AS cat
  FROM transactions
  WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND event_timestamp <= TIMESTAMP '2026-04-01 00:00:00'
), w AS (
  SELECT *, ts >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 30 DAY AS in30,
            ts >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 7 DAY AS in7
  FROM tx
), agg AS (
  SELECT customer_id,
    count(*) FILTER (WHERE in30) AS rows30,
    count(amount) FILTER (WHERE in30) AS n30,
    coalesce(sum(amount::DECIMAL(38,6)) FILTER (WHERE in30)::DOUBLE, 0) AS s30,
    coalesce(max(amount) FILTER (WHERE in30), 0) AS mx30,
    coalesce(min(amount) FILTER (WHERE in30), 0) AS mn30,
    stddev_samp(amount) FILTER (WHERE in30) AS sd30,
    count(DISTINCT cat) FILTER (WHERE in30) AS u30,
    max(ts) FILTER (WHERE in30) AS last30,
    count(amount) FILTER (WHERE in7) AS n7,
    sum(amount::DECIMAL(38,6)) FILTER (WHERE in7)::DOUBLE AS s7,
    coalesce(sum(amount::DECIMAL(38,6))::DOUBLE, 0) AS life,
    count(amount) AS life_n
  FROM w GROUP BY customer_id
), cats AS (
  SELECT customer_id, cat, count(*) AS n FROM tx WHERE cat IS NOT NULL GROUP BY ALL
), pref AS (
  SELECT customer_id, first(cat ORDER BY n DESC, cat ASC) AS preferred FROM cats GROUP BY customer_id
)
SELECT a.customer_id,
  TIMESTAMP '2026-04-01 00:00:00' AS event_timestamp,
  TIMESTAMP '2026-04-01 00:00:00' AS created_timestamp,
  n30 AS total_transactions_30d,
  round_even(s30 * 10000, 0) / 10000 AS total_spend_30d,
  round_even(coalesce(s30 / nullif(n30, 0), 0) * 10000, 0) / 10000 AS avg_transaction_amount_30d,
  round_even(mx30 * 10000, 0) / 10000 AS max_transaction_amount_30d,
  round_even(mn30 * 10000, 0) / 10000 AS min_transaction_amount_30d,
  round_even((CASE WHEN n30 < 2 THEN 0.0 ELSE sd30 END) * 10000, 0) / 10000 AS std_transaction_amount_30d,
  u30 AS unique_merchants_30d,
  floor(date_diff('microsecond', last30, TIMESTAMP '2026-04-01 00:00:00') / 86400000000)::BIGINT
    AS days_since_last_transaction,
  round_even((n7 / 7.0) * 10000, 0) / 10000 AS transaction_frequency_7d,
  round_even((coalesce(s7, 0.0) / (CASE WHEN s30 < 0.01 THEN 0.01 ELSE s30 END)) * 10000, 0)
    / 10000 AS spend_trend_7d_vs_30d,
  floor(date_diff('microsecond', s.signup_date, TIMESTAMP '2026-04-01 00:00:00') / 86400000000)::BIGINT
    AS account_age_days,
  s.segment AS customer_segment,
  round_even(life * 10000, 0) / 10000 AS lifetime_value,
  life_n AS total_orders,
  p.preferred AS preferred_category,
  round_even((life / nullif(life_n, 0)) * 10000, 0) / 10000 AS avg_order_value
FROM agg a
LEFT JOIN shoppers s ON s.customer_id = a.customer_id
LEFT JOIN pref p ON p.customer_id = a.customer_id
WHERE rows30 > 0
"""

# Reference SQL (DuckDB): customer identity, snapshot times and the ten window features.
STREAMING_WINDOW_FEATURES_SQL = (
    "SELECT " + ", ".join(CUSTOMER_FEATURE_COLUMNS[:13]) + " FROM (" + CUSTOMER_FEATURES_SQL + ")"
)
