"""Validation suites, gates and the publish-only-if-valid run."""

from __future__ import annotations

import datetime as dt

from featurekiln.operators.validation import Rule, run_suite
from featurekiln.plans.quality import CUSTOMER_ID_PATTERN, feature_quality_gate, validated_feature_run


def test_rules_skip_nulls_and_count_duplicates(spark):
    # made-up rows with a duplicate id, a null and out-of-range values
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", None, None), ("b", 7.0, 1.0), ("c", float("nan"), 3.0)],
                               "id string, x double, y double")
    rules = [Rule("u", "unique", "id"), Rule("r", "between", "x", low=0.0, high=5.0),
             Rule("n", "not_null", "x"), Rule("p", "a_ge_b", "x", other="y"),
             Rule("m", "mean_between", "x", low=3.9, high=4.1), Rule("e", "exists", "z")]
    out = {r.rule: r for r in run_suite(df, rules).collect()}
    assert (out["u"].checked_rows, out["u"].unexpected_rows) == (4, 2)
    assert (out["r"].checked_rows, out["r"].unexpected_rows) == (2, 1)
    assert out["n"].unexpected_rows == 2
    assert (out["p"].checked_rows, out["p"].unexpected_rows) == (3, 2)
    assert out["m"].observed_value == 4.0 and out["m"].success
    assert out["e"].unexpected_rows == 1 and not out["e"].success


def test_customer_ids_match_as_a_whole(spark):
    ids = ["C0123456789", "C0123456789\n", " C0123456789", "c0123456789", "C012345678", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    row = run_suite(df, [Rule("r", "regex", "id", pattern=CUSTOMER_ID_PATTERN)]).first()
    assert (row.checked_rows, row.unexpected_rows) == (5, 4)


def _tables(spark, rating):
    t = dt.datetime(2026, 4, 1)
    customer = spark.createDataFrame([("C1", t, 2, 10.0)], "customer_id string, event_timestamp timestamp_ntz, "
                                                             "total_transactions_30d long, total_spend_30d double")
    customer = customer.selectExpr("*", "5.0 AS max_transaction_amount_30d", "5.0 AS avg_transaction_amount_30d")
    product = spark.createDataFrame([("P1", 3.0, rating)], "product_id string, price double, avg_rating double")
    product = product.selectExpr("*", "0.5 AS price_percentile")
    return customer, product


def test_gate_rows_and_all_rows(spark):
    customer, product = _tables(spark, 5.1)
    out = {(r.feature_table, r.rule): r for r in feature_quality_gate(customer, product).collect()}
    assert not out[("product", "avg_rating")].passed and out[("product", "all")].failing_rows == 1
    assert out[("customer", "all")].passed


def test_failed_gate_writes_nothing(spark):
    published = []
    customer, product = _tables(spark, 5.1)
    report = validated_feature_run(customer, product, lambda c, p: published.append(True))
    assert not published
    assert {r.rule for r in report.collect() if not r.passed} == {"avg_rating_0_5"}
    customer, product = _tables(spark, 4.0)
    validated_feature_run(customer, product, lambda c, p: published.append(True))
    assert published == [True]
