"""Enrichment from remembered feature rows equals the one that reads all history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from featurekiln.sources import read_table
from featurekiln.streaming import recall
from featurekiln.streaming.enrichment import OUTPUT, enrich_batch
from featurekiln.streaming.source import read_stream


def _split_by_time(df, column, edges, folder):
    """One file for each span of time, written in order, so a stream with one file a batch replays the time line."""
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))).coalesce(1).write.parquet(f"{folder}/part{i}")


def _rows(df):
    return sorted(map(str, df.select(*OUTPUT).collect()))


def test_streams_equal_stored_history(spark, sf, tmp_path):
    requests, features, shoppers = (read_table(spark, sf, t) for t in ("lookup_requests", "pushed_features", "shoppers"))
    # Cuts within a day, so that many requests need a row that came in an earlier batch.
    edges = [dt.datetime(2025, 1, 1), dt.datetime(2026, 3, 20, 11), dt.datetime(2026, 3, 28, 15), dt.datetime(2026, 3, 29, 3),
             dt.datetime(2027, 1, 1)]
    _split_by_time(requests, "requested_at", edges, tmp_path / "requests")
    _split_by_time(features, "event_timestamp", edges, tmp_path / "features")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    for parts in ("part[0-1]", "part*"):  # the second run starts from the first one's checkpoint
        recall.enrich_from_streams(
            *(read_stream(spark, f"{tmp_path}/{name}/{parts}", table, max_files_per_trigger=1)
              for name, table in (("requests", "lookup_requests"), ("features", "pushed_features"))),
            lambda: shoppers, out, checkpoint)
    found = spark.read.parquet(out)
    assert found.select("batch_id").distinct().count() == 4
    wanted = requests.where("service = 'fraud_detection'")
    assert _rows(found) == _rows(enrich_batch(wanted, features, shoppers))
    # Without memory, requests after a cut would lose their statistics.
    late = wanted.where(F.col("requested_at") >= F.lit(edges[3]))
    alone = enrich_batch(late, features.where(F.col("event_timestamp") >= F.lit(edges[3])), shoppers)
    assert _rows(alone) != _rows(enrich_batch(late, features, shoppers))


def test_streams_of_one_batch_and_of_none(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    wanted = read_table(spark, root, "lookup_requests").where("service = 'fraud_detection'")
    features, shoppers = read_table(spark, root, "pushed_features"), read_table(spark, root, "shoppers")
    assert _rows(recall.run_streamed_fraud_enrichment(spark, root)) == _rows(enrich_batch(wanted, features, shoppers))
    for name in ("lookup_requests", "pushed_features"):
        read_table(spark, root, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    shoppers.write.parquet(f"{tmp_path}/shoppers.parquet")
    assert recall.run_streamed_fraud_enrichment(spark, str(tmp_path)).count() == 0
