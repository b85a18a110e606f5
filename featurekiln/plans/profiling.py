"""Exploratory summaries of raw tables: per-entity summaries and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.scalar import money, nan_to_null


def entity_summary(transactions: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Per-customer count, mean and max amount, and distinct categories.

    With ``customer_id`` the filter is pushed into the scan and only that
    customer's rows are aggregated.
    """
    tx = transactions.where(F.col("customer_id").isNotNull())
    if customer_id is not None:
        tx = tx.where(F.col("customer_id") == F.lit(customer_id))
    amount = nan_to_null(F.col("amount"))
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.try_divide(F.sum(money(amount)).cast("double"), F.count(amount).cast("double")).alias("mean_amount"),
        F.max(amount).alias("max_amount"),
        F.count_distinct(F.col("merchant_category")).alias("distinct_categories"),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, nulls (NaN as null), exact distinct values, time range.

    Each table is profiled in a single aggregation pass; exact distinct counts
    use Spark's expand-based distinct aggregation, which pre-aggregates per
    (column, value) before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        exprs, specs = [F.count(F.lit(1)).alias("_rows")], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = nan_to_null(c)
            is_time = isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType))
            exprs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
            if is_time:
                exprs += [F.min(c).cast("timestamp_ntz").alias(f"_lo{i}"),
                          F.max(c).cast("timestamp_ntz").alias(f"_hi{i}")]
            specs.append((i, field.name, is_time))
        agg = df.agg(*exprs)
        rows = F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"),
            F.col(f"_d{i}").alias("distinct_count"),
            (F.col(f"_lo{i}") if is_time else F.lit(None).cast("timestamp_ntz")).alias("min_time"),
            (F.col(f"_hi{i}") if is_time else F.lit(None).cast("timestamp_ntz")).alias("max_time"),
        ) for i, col, is_time in specs])
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_entity_summary(spark, root: str, customer_id: str | None = None) -> DataFrame:
    from featurekiln.sources import read_table

    return entity_summary(read_table(spark, root, "transactions"), customer_id)


def run_table_profile(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    return table_profile({t: read_table(spark, root, t)
                          for t in ("transactions", "pushed_features", "fraud_spine")})


# Reference SQL (DuckDB) for entity_summary over all customers.
ENTITY_SUMMARY_SQL = """
SELECT customer_id, count(*) AS transactions,
  sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END::DECIMAL(38,6))::DOUBLE
    / count(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_amount,
  max(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS max_amount,
  count(DISTINCT merchant_category) AS distinct_categories
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
