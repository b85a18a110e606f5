"""The flagship customer feature job against its reference SQL and hand cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from featurekiln.plans.customer import (
    CUSTOMER_FEATURE_COLUMNS,
    CUSTOMER_FEATURES_SQL,
    customer_features,
    run_customer_features,
)
from featurekiln.sources import SCHEMAS, read_table
from tests.conftest import assert_same_rows, duck


def test_matches_reference_sql(spark, sf):
    got = customer_features(read_table(spark, sf, "transactions"), read_table(spark, sf, "shoppers"))
    assert tuple(got.columns) == CUSTOMER_FEATURE_COLUMNS
    want = duck(sf, CUSTOMER_FEATURES_SQL, ["transactions", "shoppers"])
    assert_same_rows(got, want, key=["customer_id"])


def test_odd_rows_match_reference_sql(spark, data_root):
    odd = f"{data_root}/odd"
    got = customer_features(read_table(spark, odd, "transactions"), read_table(spark, odd, "shoppers"))
    want = duck(odd, CUSTOMER_FEATURES_SQL, ["transactions", "shoppers"])
    assert_same_rows(got, want, key=["customer_id"])


def _tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transactions"])


def test_window_bounds_and_single_row(spark):
    as_of = dt.datetime(2026, 4, 1)
    us = dt.timedelta(microseconds=1)
    rows = [
        # made-up transactions for the boundary cases
        ("T1", "C1", "P1", 10.0, as_of - dt.timedelta(days=30), as_of, "food"),
        ("T2", "C1", "P1", 20.0, as_of, as_of, "food"),
        ("T3", "C1", "P1", 40.0, as_of - dt.timedelta(days=30) - us, as_of, "books"),
        ("T4", "C1", "P1", 80.0, as_of + us, as_of, "books"),
        ("T5", "C2", "P1", 5.0, as_of - dt.timedelta(days=10), as_of, "home"),
        ("T6", "C3", "P1", 7.0, as_of - dt.timedelta(days=40), as_of, "home"),
        ("T7", "C4", "P1", float("nan"), as_of - dt.timedelta(hours=1), as_of, None),
    ]
    shoppers = spark.createDataFrame([("C1", dt.datetime(2026, 3, 31, 23), "premium")], SCHEMAS["shoppers"])
    out = {r.customer_id: r for r in customer_features(_tx(spark, rows), shoppers, as_of).collect()}
    assert set(out) == {"C1", "C2", "C4"}
    c1 = out["C1"]
    assert c1.total_transactions_30d == 2 and c1.total_spend_30d == 30.0
    assert c1.lifetime_value == 70.0 and c1.total_orders == 3
    assert c1.preferred_category == "food"
    assert c1.account_age_days == 0
    c2 = out["C2"]
    assert (c2.std_transaction_amount_30d, c2.transaction_frequency_7d, c2.spend_trend_7d_vs_30d,
            c2.days_since_last_transaction) == (0.0, 0.0, 0.0, 10)
    assert c2.customer_segment is None and c2.account_age_days is None
    c4 = out["C4"]
    assert c4.total_transactions_30d == 0
    assert (c4.total_spend_30d, c4.avg_transaction_amount_30d, c4.max_transaction_amount_30d,
            c4.min_transaction_amount_30d, c4.std_transaction_amount_30d, c4.spend_trend_7d_vs_30d,
            c4.lifetime_value) == (0.0,) * 7
    assert c4.total_orders == 0 and c4.avg_order_value is None


def test_category_tie_goes_to_lowest(spark):
    as_of = dt.datetime(2026, 4, 1)
    t = as_of - dt.timedelta(days=1)
    rows = [(f"T{i}", "C1", "P1", 1.0, t, t, c) for i, c in enumerate(["home", "books", "home", "books"])]
    shoppers = spark.createDataFrame([], SCHEMAS["shoppers"])
    (row,) = customer_features(_tx(spark, rows), shoppers, as_of).collect()
    assert row.preferred_category == "books"


def test_job_writes_only_its_date(spark, sf, tmp_path):
    store = str(tmp_path / "customer_features")
    first = run_customer_features(spark, sf, as_of="2026-03-01 00:00:00", store=store).count()
    second = run_customer_features(spark, sf, as_of="2026-04-01 00:00:00", store=store).count()
    again = run_customer_features(spark, sf, as_of="2026-04-01 00:00:00", store=store).count()
    table = spark.read.parquet(store)
    dates = sorted(r[0] for r in table.select(F.col("snapshot_date").cast("string")).distinct().collect())
    assert dates == ["2026-03-01", "2026-04-01"]
    assert second == again
    assert table.count() == first + second
