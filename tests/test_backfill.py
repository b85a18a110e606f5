"""Backfill snapshots equal the single-instant feature job and ignore later rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from featurekiln.plans import backfill
from featurekiln.plans.backfill import feature_backfill
from featurekiln.plans.customer import customer_features
from featurekiln.sources import SCHEMAS, read_table


def test_every_snapshot_equals_the_feature_job(spark, sf):
    tx, shoppers = read_table(spark, sf, "transactions"), read_table(spark, sf, "shoppers")
    snaps = feature_backfill(tx, shoppers, "2026-02-01 00:00:00", "2026-03-31 12:00:00", dt.timedelta(days=10)).cache()
    instants = sorted(r[0] for r in snaps.select("event_timestamp").distinct().collect())
    assert instants[0] == dt.datetime(2026, 2, 1) and instants[-1] == dt.datetime(2026, 3, 23)
    for t in instants:
        one = customer_features(tx, shoppers, t)
        snap = snaps.where(F.col("event_timestamp") == F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz"))
        assert snap.exceptAll(one).count() == 0 and one.exceptAll(snap).count() == 0


def test_later_rows_never_change_earlier_snapshots(spark, sf):
    tx, shoppers = read_table(spark, sf, "transactions"), read_table(spark, sf, "shoppers")
    early = tx.where(F.col("event_timestamp") <= F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    a = feature_backfill(early, shoppers, "2026-02-01 00:00:00", "2026-03-01 00:00:00", dt.timedelta(days=14))
    b = feature_backfill(tx, shoppers, "2026-02-01 00:00:00", "2026-03-01 00:00:00", dt.timedelta(days=14))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_longer_log_is_dealt_to_more_tasks(spark, monkeypatch):
    at = dt.datetime(2026, 2, 1)
    tx = spark.createDataFrame([(f"T{i}", f"C{i}", "P", 1.0, at, at, "books") for i in range(800)], SCHEMAS["transactions"])
    shoppers = spark.createDataFrame([("C1", at, "standard")], SCHEMAS["shoppers"])
    monkeypatch.setattr(backfill, "TASK_ROWS", 20, raising=False)
    snaps = feature_backfill(tx, shoppers, "2026-02-02 00:00:00", "2026-02-02 00:00:00")
    shares = [r[1] for r in snaps.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 800 and len(shares) >= 35 and max(shares) <= 60


def test_a_task_gets_a_bounded_part_of_a_long_log(spark):
    log = spark.range(2_600_000)
    assert backfill.task_count(log, backfill.DEFAULT_STEP, 29) >= 19


def test_many_tasks_write_few_files(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "TASK_ROWS", 2_000)
    store = tmp_path / "history"
    backfill.run_feature_backfill(spark, sf, "2026-03-01 00:00:00", "2026-03-07 00:00:00", store=str(store),
                                  online=str(tmp_path / "online"))
    files = [len(list(date.glob("*.parquet"))) for date in store.glob("snapshot_date=*")]
    assert len(files) == 3 and max(files) <= 2


def test_snapshots_with_few_windows_count_the_history_too(spark):
    log = spark.range(2_600_000)
    assert backfill.task_count(log, dt.timedelta(days=7), 10) >= 15
