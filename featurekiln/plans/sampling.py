"""Spines and reproducible row selection for training: head, sample, split, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.ranking import prefix_weights, seeded_sample, stratified_split


SPINE_COLUMNS = ("transaction_id", "customer_id", "event_timestamp")


def spine_head(transactions: DataFrame, n: int = 5000) -> DataFrame:
    """Training spine from the log: distinct (id, customer, time), first ``n`` in that order.

    A first look at the lowest ``4 n`` rows, which needs no shuffle, usually holds ``n`` distinct triples.  Their
    greatest id then limits the scan, so that hardly any row is left to deduplicate.  Where copies fill these
    rows, the whole log is deduplicated.
    """
    rows = (transactions
            .where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select(*SPINE_COLUMNS))
    lowest = rows.orderBy(*SPINE_COLUMNS).limit(4 * n).distinct().orderBy(*SPINE_COLUMNS).limit(n)
    found, last = lowest.agg(F.count(F.lit(1)), F.max("transaction_id")).first()
    if found == n and last is not None:
        rows = rows.where(F.col("transaction_id").isNull() | (F.col("transaction_id") <= last))
    return rows.distinct().orderBy(*SPINE_COLUMNS).limit(n)


def sample_spine(spine: DataFrame, n: int = 2000, seed: int = 42, key: str = "request_id") -> DataFrame:
    """Exactly ``min(n, rows)`` spine rows, chosen by seed and key only."""
    return seeded_sample(spine, n, key, seed)


def split_labelled(spine: DataFrame, label: str = "is_fraud", key: str = "request_id",
                   seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """80/20 split that keeps each class's share (exactly ceil(0.2 n) test rows per class)."""
    rows = spine.where(F.col(label).isNotNull()).select(key, label)
    return stratified_split(rows, label, key, seed, test_fraction)


def encode_labels(df: DataFrame, column: str, out: str, missing: str = "unknown") -> DataFrame:
    """Code the distinct values of ``column`` 0, 1, ... in ascending code-point order.

    Nulls become ``missing`` first.  A value's code is the number of distinct
    values below it, computed with range-partitioned prefix counts over the
    table of distinct values, and joined back.
    """
    value = F.coalesce(F.col(column), F.lit(missing))
    coded = df.withColumn(f"{out}_value", value)
    distinct = coded.select(F.col(f"{out}_value")).distinct()
    codes = prefix_weights(distinct, [f"{out}_value"], out=out).withColumn(out, F.col(out).cast("long"))
    return coded.join(codes, f"{out}_value", "left")


def run_spine_head(spark, root: str, n: int = 5000) -> DataFrame:
    from featurekiln.sources import read_table

    return spine_head(read_table(spark, root, "transactions"), n)


def run_seeded_sample(spark, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    from featurekiln.sources import read_table

    return sample_spine(read_table(spark, root, "fraud_spine"), n, seed)


def run_stratified_split(spark, root: str, seed: int = 42) -> DataFrame:
    from featurekiln.sources import read_table

    return split_labelled(read_table(spark, root, "fraud_spine"), seed=seed)


def run_label_encoding(spark, root: str) -> DataFrame:
    from featurekiln.sources import read_table

    shoppers = read_table(spark, root, "shoppers")
    coded = encode_labels(shoppers, "segment", "segment_code")
    return coded.select("customer_id", F.col("segment_code_value").alias("segment_value"), "segment_code")


# Reference SQL (DuckDB) for spine_head with n = 5000.
SPINE_HEAD_SQL = """
SELECT DISTINCT transaction_id, customer_id, event_timestamp
FROM transactions WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY transaction_id, customer_id, event_timestamp LIMIT 5000
"""

# Reference SQL (DuckDB) for label_encoding.
LABEL_ENCODING_SQL = """
WITH v AS (SELECT customer_id, coalesce(segment, 'unknown') AS segment_value FROM shoppers),
c AS (SELECT segment_value, (row_number() OVER (ORDER BY segment_value) - 1)::BIGINT AS segment_code
      FROM (SELECT DISTINCT segment_value FROM v))
SELECT v.customer_id, v.segment_value, c.segment_code FROM v JOIN c USING (segment_value)
"""
