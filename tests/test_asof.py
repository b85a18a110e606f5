"""Point-in-time join and as-of aggregates: golden cases, edge cases and a brute-force check."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from featurekiln.operators.asof import asof_aggregate, asof_join

D = dt.datetime
DAY = dt.timedelta(days=1)
US = dt.timedelta(microseconds=1)


def _features(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, event_timestamp timestamp_ntz, "
                                       "created_timestamp timestamp_ntz, value double")


def _spine(spark, rows):
    return spark.createDataFrame(rows, "request_id long, customer_id string, event_timestamp timestamp_ntz")


def _by_id(df):
    return {r.request_id: r for r in df.collect()}


def test_golden_as_of_value(spark):
    feats = _features(spark, [("U1", D(2024, m, d), D(2024, m, d), v) for m, d, v in
                              [(1, 1, 10.0), (1, 15, 25.0), (2, 1, 30.0), (2, 15, 45.0), (3, 1, 50.0)]])
    out = _by_id(asof_join(_spine(spark, [(1, "U1", D(2024, 2, 1))]), feats, ["customer_id"]))
    assert out[1].value == 30.0


def test_ttl_boundary_and_misses(spark):
    t = D(2026, 3, 1)
    feats = _features(spark, [("A", t, t, 1.0), ("B", t, t, 2.0)])
    spine = _spine(spark, [(1, "A", t + DAY), (2, "B", t + DAY + US), (3, "C", t + DAY),
                           (4, None, t + DAY), (5, "A", t - US)])
    out = _by_id(asof_join(spine, feats, ["customer_id"], ttl=DAY))
    assert out[1].value == 1.0 and out[1].feature_timestamp == t
    assert out[2].value is None and out[2].feature_timestamp is None
    assert out[3].value is None and out[4].value is None and out[5].value is None
    assert len(out) == 5


def test_newest_row_is_taken_whole(spark):
    t = D(2026, 3, 1)
    feats = _features(spark, [("A", t, t, 5.0), ("A", t + dt.timedelta(hours=1), t, None)])
    out = _by_id(asof_join(_spine(spark, [(1, "A", t + dt.timedelta(hours=2))]), feats, ["customer_id"]))
    assert out[1].value is None and out[1].feature_timestamp == t + dt.timedelta(hours=1)


def test_equal_times_later_creation_wins_and_repeats_kept(spark):
    t = D(2026, 3, 1)
    feats = _features(spark, [("A", t, t, 1.0), ("A", t, t + dt.timedelta(minutes=5), 2.0)])
    spine = _spine(spark, [(1, "A", t), (2, "A", t)])
    out = _by_id(asof_join(spine, feats, ["customer_id"]))
    assert out[1].value == 2.0 and out[2].value == 2.0


def test_hot_key_matches_brute_force(spark):
    rng = random.Random(3)
    base = D(2026, 1, 1)
    feats, spine = [], []
    for i in range(400):
        key = "HOT" if rng.random() < 0.6 else f"K{rng.randrange(5)}"
        ts = base + dt.timedelta(minutes=rng.randrange(60 * 24 * 20))
        feats.append((key, ts, ts + dt.timedelta(seconds=rng.randrange(100)), float(i)))
    for i in range(300):
        key = "HOT" if rng.random() < 0.6 else f"K{rng.randrange(6)}"
        spine.append((i, key, base + dt.timedelta(minutes=rng.randrange(60 * 24 * 22))))
    ttl = dt.timedelta(hours=30)
    for bucket in (dt.timedelta(hours=6), None, dt.timedelta(days=3)):
        got = _by_id(asof_join(_spine(spark, spine), _features(spark, feats), ["customer_id"], ttl=ttl,
                               bucket=bucket))
        for rid, key, t in spine:
            cands = [f for f in feats if f[0] == key and f[1] <= t]
            best = max(cands, key=lambda f: (f[1], f[2], f[3])) if cands else None
            want = best[3] if best and t - best[1] <= ttl else None
            assert got[rid].value == want, (bucket, rid, key, t)


def test_running_totals_match_brute_force(spark):
    rng = random.Random(5)
    base = D(2026, 1, 1)
    events = [("HOT" if rng.random() < 0.5 else f"K{rng.randrange(4)}",
               base + dt.timedelta(hours=rng.randrange(24 * 30)), float(rng.randrange(100))) for _ in range(300)]
    probes = [(i, "HOT" if rng.random() < 0.5 else f"K{rng.randrange(5)}",
               base + dt.timedelta(hours=rng.randrange(24 * 32))) for i in range(200)]
    ev = spark.createDataFrame(events, "customer_id string, event_timestamp timestamp_ntz, amount double")
    out = _by_id(asof_aggregate(_spine(spark, probes), ev, ["customer_id"], "event_timestamp", "event_timestamp",
                                {"total": ("sum", F.col("amount")), "n": ("count", F.col("amount")),
                                 "top": ("max", F.col("amount"))}, bucket=dt.timedelta(days=2)))
    for rid, key, t in probes:
        vals = [e[2] for e in events if e[0] == key and e[1] <= t]
        assert out[rid].n == len(vals)
        assert out[rid].total == (sum(vals) if vals else None)
        assert out[rid].top == (max(vals) if vals else None)


def test_running_aggregate_matches_brute_force(spark):
    from featurekiln.operators.asof import running_aggregate

    rng = random.Random(9)
    base = D(2026, 1, 1)
    rows = [(i, "HOT" if rng.random() < 0.5 else rng.choice(["K1", "K2", None]),
             base + dt.timedelta(hours=rng.randrange(24 * 20)), float(rng.randrange(50))) for i in range(300)]
    df = spark.createDataFrame(rows, "request_id long, customer_id string, event_timestamp timestamp_ntz, "
                                     "amount double")
    out = _by_id(running_aggregate(df, ["customer_id"], "event_timestamp",
                                   {"n": ("count", F.col("amount")), "total": ("sum", F.col("amount"))},
                                   bucket=dt.timedelta(days=3)))
    for rid, key, t, _ in rows:
        vals = [a for _, k, s, a in rows if key is not None and k == key and s <= t]
        assert out[rid].n == len(vals) and out[rid].total == (sum(vals) if vals else None)


def test_online_table_serves_what_retrieval_returns(spark, sf):
    from featurekiln.plans.monitoring import training_serving_skew_audit
    from featurekiln.sources import read_table

    (row,) = training_serving_skew_audit(read_table(spark, sf, "shoppers"), read_table(spark, sf, "pushed_features"),
                                         "2026-04-01 00:00:00").collect()
    assert row.compared == read_table(spark, sf, "shoppers").count()
    assert row.matched_online > 0 and row.mismatched == 0
