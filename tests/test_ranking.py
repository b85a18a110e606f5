"""Distributed exact ranks: percentile rank, stratified split, sampling and percentiles."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from featurekiln.operators.ranking import (
    average_percentile_rank,
    exact_percentiles,
    seeded_sample,
    stratified_split,
)


def test_percentile_rank_with_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "id long, price double")
    out = {r.id: r.pct for r in average_percentile_rank(df, "price", "pct").collect()}
    assert out == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(i, 1 if i % 17 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "request_id long, is_fraud long")
    a = stratified_split(df, "is_fraud", "request_id", 42)
    counts = {(r.is_fraud, r.split): r["count"] for r in a.groupBy("is_fraud", "split").count().collect()}
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        assert counts[(label, "test")] == math.ceil(0.2 * n)
    b = stratified_split(df.repartition(5), "is_fraud", "request_id", 42)
    assert a.exceptAll(b).count() == 0


def test_seeded_sample_size_and_stability(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "request_id long")
    a = seeded_sample(df, 120, "request_id", 42)
    b = seeded_sample(df.repartition(7), 120, "request_id", 42)
    assert a.count() == 120 and a.distinct().count() == 120
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert seeded_sample(df, 900, "request_id", 42).count() == 500


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(1)
    rows = [("a" if rng.random() < 0.7 else "b", float(rng.randrange(1000))) for _ in range(999)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_percentiles(df, "g", "v", {"p95": F.expr("(_n * 95 + 99) div 100"), "p1": F.lit(1)})
    for r in out.collect():
        vals = sorted(v for g, v in rows if g == r.g)
        assert r.p95 == vals[math.ceil(0.95 * len(vals)) - 1]
        assert r.p1 == vals[0]


def test_spine_head_keeps_first_distinct_rows_across_partitions(spark):
    import datetime as dt

    from featurekiln.plans.sampling import spine_head

    t = dt.datetime(2026, 3, 1)
    # made-up log: the smallest id repeated many times, spread over partitions
    rows = [("T0001", "C1", t, None, None, None, None)] * 50 + [
        (f"T{i:04d}", f"C{i % 3}", t, None, None, None, None) for i in range(2, 40)]
    schema = ("transaction_id string, customer_id string, event_timestamp timestamp_ntz, product_id string, "
              "amount double, created_timestamp timestamp_ntz, merchant_category string")
    df = spark.createDataFrame(rows, schema).repartition(6)
    got = [tuple(r) for r in spine_head(df, 5).collect()]
    want = sorted({(r[0], r[1], r[2]) for r in rows})[:5]
    assert got == want


def test_many_ranges_give_the_same_ranks(spark):
    from featurekiln.operators import ranking

    rows = [(i, float(i % 97), i % 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double, g long")
    many, one = ({r.id: r._before for r in ranking.prefix_weights(df, ["v", "id"], groups=["g"], partitions=n).collect()}
                 for n in (16, 1))
    assert many == one
    assert one[2] == sum(1 for i, v, g in rows if g == 0 and (v, i) < (2.0, 2))
