"""Streams equal their batch results for any batching, after a restart and with replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurekiln.operators.latest import latest_per_key
from featurekiln.plans.customer import customer_features
from featurekiln.sources import VersionedTable, read_table
from featurekiln.streaming import features, push
from featurekiln.streaming.source import read_stream


def _split_by_created(df, folder, pieces=4):
    """Write ``df`` as several files in creation-time order, so a stream sees several batches."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("created_timestamp")))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/part{i}")


def test_push_survives_restart_and_replay(spark, sf, tmp_path):
    src = read_table(spark, sf, "pushed_features")
    _split_by_created(src, str(tmp_path / "src"))
    online, hist, ckpt = str(tmp_path / "online"), str(tmp_path / "hist"), str(tmp_path / "ckpt")
    # the first run sees two files; the restart from the same checkpoint picks up the rest
    push.push_online_offline(read_stream(spark, str(tmp_path / "src" / "part[1-2]"), "pushed_features",
                                         max_files_per_trigger=1), online, hist, ckpt)
    push.push_online_offline(read_stream(spark, str(tmp_path / "src" / "part*"), "pushed_features",
                                         max_files_per_trigger=1), online, hist, ckpt)
    table = push.online_table(spark, online)
    versions = table.head()["version"]
    push.apply_to_online(src.limit(5), 0, table)  # a replayed batch id changes nothing
    assert table.head()["version"] == versions
    want = latest_per_key(src, ["customer_id"])
    assert table.read().exceptAll(want).count() == 0 and want.exceptAll(table.read()).count() == 0
    history = push.read_history(spark, hist)
    assert history.exceptAll(src).count() == 0 and src.exceptAll(history).count() == 0


def test_push_history_exactly_once(spark, sf, tmp_path):
    src = read_table(spark, sf, "pushed_features")
    _split_by_created(src, str(tmp_path / "src"))
    online, hist, ckpt = str(tmp_path / "online"), str(tmp_path / "hist"), str(tmp_path / "ckpt")
    stream = read_stream(spark, str(tmp_path / "src" / "part*"), "pushed_features", max_files_per_trigger=1)
    push.push_online_offline(stream, online, hist, ckpt)
    # a restart from the same checkpoint has nothing new to do
    push.push_online_offline(read_stream(spark, str(tmp_path / "src" / "part*"), "pushed_features"),
                             online, hist, ckpt)
    history = push.read_history(spark, hist)
    assert history.exceptAll(src).count() == 0 and src.exceptAll(history).count() == 0


def test_streaming_features_equal_batch(spark, sf, tmp_path):
    tx = read_table(spark, sf, "transactions")
    shoppers = read_table(spark, sf, "shoppers")
    _split_by_created(tx, str(tmp_path / "src"), pieces=3)
    table = VersionedTable(spark, str(tmp_path / "features"))
    stream = read_stream(spark, str(tmp_path / "src" / "part*"), "transactions", max_files_per_trigger=1)
    features.streaming_customer_features(stream, table, str(tmp_path / "ck"), dt.datetime(2026, 4, 1))
    panes = table.read()
    assert panes.groupBy("customer_id", "merchant_category", "_pane").count().where("count > 1").count() == 0
    for as_of in ("2026-04-01 00:00:00", "2026-04-03 00:00:00"):  # the same panes serve later instants
        want = customer_features(tx, shoppers, as_of).select(*features.WINDOW_COLUMNS)
        got = features.current_features(panes, as_of)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_small_batch_rewrites_only_its_customers_bucket(spark, sf, tmp_path):
    tx = read_table(spark, sf, "transactions").where("event_timestamp > '2026-03-20'")
    _split_by_created(tx, str(tmp_path / "src"), pieces=1)
    table = VersionedTable(spark, str(tmp_path / "features"))
    source = str(tmp_path / "src" / "part*")
    features.streaming_customer_features(read_stream(spark, source, "transactions"), table, str(tmp_path / "ck"))
    before = table.head()["buckets"]
    tx.where("customer_id IS NOT NULL").limit(1).write.parquet(str(tmp_path / "src" / "part9"))
    features.streaming_customer_features(read_stream(spark, source, "transactions"), table, str(tmp_path / "ck"))
    after = table.head()["buckets"]
    assert sum(a != b for a, b in zip(before, after)) == 1


def test_features_need_a_pane_edge():
    with pytest.raises(ValueError, match="edge"):
        features.pane_at(dt.datetime(2026, 4, 1, 5))


def test_hourly_metrics_with_bounded_dedup_state(spark, sf, tmp_path):
    from featurekiln.streaming import metrics

    log = read_table(spark, sf, "request_log")
    _split_by_created(log.withColumnRenamed("logged_at", "created_timestamp"), str(tmp_path / "src"), pieces=3)
    for i in (1, 2, 3):
        spark.read.parquet(str(tmp_path / "src" / f"part{i}")).withColumnRenamed("created_timestamp", "logged_at") \
            .write.parquet(str(tmp_path / "log" / f"part{i}"))
    table = VersionedTable(spark, str(tmp_path / "metrics"))
    stream = read_stream(spark, str(tmp_path / "log" / "part*"), "request_log", max_files_per_trigger=1)
    metrics.request_metrics_stream(stream, table, str(tmp_path / "ck"), duplicate_horizon="1 hour")
    want = metrics.hourly_metrics(log)
    got = table.read().select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_live_enrichment_over_several_batches_equals_batch(spark, sf, tmp_path):
    from featurekiln.streaming import enrichment

    reqs = read_table(spark, sf, "lookup_requests")
    _split_by_created(reqs.withColumnRenamed("requested_at", "created_timestamp"), str(tmp_path / "src"), pieces=3)
    for i in (1, 2, 3):
        spark.read.parquet(str(tmp_path / "src" / f"part{i}")).withColumnRenamed("created_timestamp", "requested_at") \
            .select(*reqs.columns).write.parquet(str(tmp_path / "reqs" / f"part{i}"))
    stream = read_stream(spark, str(tmp_path / "reqs" / "part*"), "lookup_requests", max_files_per_trigger=1)
    enrichment.live_fraud_enrichment(stream, lambda: read_table(spark, sf, "pushed_features"),
                                     lambda: read_table(spark, sf, "shoppers"), str(tmp_path / "out"),
                                     str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).select(*enrichment.OUTPUT)
    want = enrichment.enrich_batch(reqs.where("service = 'fraud_detection'"), read_table(spark, sf, "pushed_features"),
                                   read_table(spark, sf, "shoppers"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
