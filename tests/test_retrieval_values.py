"""Values of the retrieval, lookup and audit jobs on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurekiln.plans import model, monitoring
from featurekiln.sources.tables import TRANSACTION_FEATURES

T = dt.datetime(2026, 3, 1)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
STAMPS = "customer_id string, event_timestamp timestamp_ntz, created_timestamp timestamp_ntz"


def numbered(df, names, start="v"):
    """The i-th of ``names`` holds ``start + i``."""
    return df.select("*", *[(F.col(start) + i).alias(n) for i, n in enumerate(names)]).drop(start)


@pytest.fixture(scope="module")
def history(spark):
    return numbered(spark.createDataFrame([("A", T, T, 100.0), ("B", T - DAY, T, 200.0)], f"{STAMPS}, v double"),
                    TRANSACTION_FEATURES)


@pytest.fixture(scope="module")
def spine(spark):
    rows = [(1, "A", T + HOUR, 0, 500.0, "food"), (2, "A", T + 2 * DAY, 1, None, None),
            (3, "X", T + HOUR, 0, 5.0, "food"), (4, "A", T + 9 * DAY, None, 5.0, "food"), (5, "B", T, 1, 5.0, "food")]
    return spark.createDataFrame(rows, "request_id long, customer_id string, event_timestamp timestamp_ntz, "
                                       "is_fraud long, transaction_amount double, merchant_category string")


@pytest.fixture(scope="module")
def shoppers(spark):
    return spark.createDataFrame([("A", T - 10 * DAY, "standard"), ("B", T - 20 * DAY, "premium")],
                                 "customer_id string, signup_date timestamp_ntz, segment string")


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [("T1", "A", "P1", T - DAY, 10.0, "food"), ("T2", "A", "P9", T + HOUR, float("nan"), "books"),
            ("T3", "A", "P1", T + HOUR * 2, 5.0, "books"), ("T4", "A", None, T + DAY * 3, 7.0, None),
            ("T5", None, "P1", T, 9.0, "food")]
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, product_id string, "
                                       "event_timestamp timestamp_ntz, amount double, merchant_category string")


def by(df, key="request_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_feature_matrix(spine, history, shoppers, transactions):
    matrix, codes = model.feature_matrix(spine, history, shoppers, transactions)
    assert {r.segment_value: r.segment_code for r in codes.collect()} == {"premium": 0, "standard": 1, "unknown": 2}
    features = {i: r["features"] for i, r in by(matrix).items()}
    assert features == {
        1: [100.0, 101.0, 102.0, 103.0, 105.0, 106.0, 10.0, 10.0, 1.0],
        2: [0.0] * 6 + [15.0, 12.0, 1.0],
        3: [0.0] * 8 + [2.0],
        5: [200.0, 201.0, 202.0, 203.0, 205.0, 206.0, 0.0, 20.0, 0.0],
    }


def test_new_segments_get_the_next_codes(spark):
    known = spark.createDataFrame([("b", 0), ("d", 1)], "segment_value string, segment_code long")
    seen = spark.createDataFrame([("c",), ("b",), ("a",)], "segment_value string")
    codes = {r.segment_value: r.segment_code for r in model.segment_codes(seen, known).collect()}
    assert codes == {"b": 0, "d": 1, "a": 2, "c": 3}


def test_null_rate_by_view(spark):
    found = spark.createDataFrame([(1, None, 2), (None, None, 2), (1, 1, 2), (1, 1, 2)], "a int, b int, c int")
    out = by(monitoring.null_rate_by_view(found, {"ab": ("a", "b"), "c": ("c",)}), "feature_view")
    assert (out["ab"]["null_values"], out["ab"]["null_rate_pct"]) == (3, 37.5)
    assert (out["c"]["null_values"], out["c"]["retrieved_rows"]) == (0, 4)


def test_leakage_audit(spine, history):
    (row,) = monitoring.leakage_audit(spine, history).collect()
    assert (row.spine_min_ts, row.spine_max_ts) == (T, T + 9 * DAY)
    assert (row.feature_min_ts, row.feature_max_ts) == (T - DAY, T)
    assert (row.spine_before_features, row.matched_rows, row.future_rows) == (0, 2, 0)


def test_approximate_percentiles_and_customers(spark):
    # a log of 1 to 1000 ms, each line shipped twice, and 500 customers who buy twice a day
    log = spark.range(1000).selectExpr("id AS log_id", "'/health' AS endpoint", "(id + 1) / 1000D AS duration_seconds")
    (row,) = monitoring.approx_latency_percentiles(log.unionAll(log)).collect()
    assert row.requests == 1000
    assert (row.p50_ms, row.p95_ms, row.p99_ms) == pytest.approx((500, 950, 990), abs=10)
    bought = spark.range(1000).select((F.col("id") % 500).cast("string").alias("customer_id"),
                                      F.lit(T).cast("timestamp_ntz").alias("event_timestamp"))
    (day,) = monitoring.approx_distinct_customers(bought).collect()
    assert (day.day, day.exact_rows) == (T.date(), 1000) and day.approx_customers == pytest.approx(500, rel=0.05)


def test_customer_feature_drift(spark, data_root):
    same = monitoring.run_customer_feature_drift(spark, f"{data_root}/sf0.001", "2026-04-01", "2026-04-01").collect()
    assert len(same) == 6 and all(r.psi == 0 and r.status == "OK" for r in same)
    moved = by(monitoring.run_customer_feature_drift(spark, f"{data_root}/sf0.001", "2026-02-01", "2026-04-01"),
               "feature")
    # purchases grow denser towards April
    assert moved["total_transactions_30d"]["psi"] > 0.1
