"""Incremental refresh: checkpoints, skips, late-data overlap and equality with full runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from featurekiln.plans.customer import customer_features
from featurekiln.plans.incremental import changed_keys, incremental_refresh, initial_run
from featurekiln.sources import SCHEMAS, VersionedTable, read_table

D = dt.datetime


def test_refresh_recomputes_changed_customers_and_skips_replays(spark, sf, tmp_path):
    tx, shoppers = read_table(spark, sf, "transactions"), read_table(spark, sf, "shoppers")
    table = VersionedTable(spark, str(tmp_path / "features"))
    initial_run(table, tx, shoppers, D(2026, 3, 25))
    first = table.head()["version"]
    out = incremental_refresh(table, tx, shoppers, D(2026, 4, 1))
    assert table.head()["mark"] == D(2026, 4, 1) and table.head()["version"] == first + 1
    # a replay of the same run, or an older one, commits nothing
    incremental_refresh(table, tx, shoppers, D(2026, 4, 1))
    incremental_refresh(table, tx, shoppers, D(2026, 3, 28))
    assert table.head()["version"] == first + 1
    refreshed = out.where(F.col("event_timestamp") == F.lit("2026-04-01 00:00:00").cast("timestamp_ntz"))
    full = customer_features(tx, shoppers, "2026-04-01 00:00:00")
    assert refreshed.exceptAll(full).count() == 0
    assert out.groupBy("customer_id").count().where("count > 1").count() == 0


def test_run_without_new_rows_changes_nothing(spark, tmp_path):
    t = D(2026, 3, 20)
    schema = SCHEMAS["transactions"]
    # made-up log whose only row was created long before the checkpoint
    tx = spark.createDataFrame([("T1", "C1", "P1", 5.0, t, t, "food")], schema)
    shoppers = spark.createDataFrame([], SCHEMAS["shoppers"])
    table = VersionedTable(spark, str(tmp_path / "features"))
    initial_run(table, tx, shoppers, D(2026, 3, 25))
    incremental_refresh(table, tx, shoppers, D(2026, 3, 28))
    assert table.head()["version"] == 0 and table.head()["mark"] == D(2026, 3, 25)


def test_late_rows_inside_the_overlap_count_as_new(spark):
    schema = SCHEMAS["transactions"]
    ck = D(2026, 3, 28)
    rows = [("T1", "C1", "P1", 1.0, ck, ck - dt.timedelta(minutes=30), "food"),
            ("T2", "C2", "P1", 1.0, ck, ck - dt.timedelta(hours=2), "food"),
            ("T3", "C3", "P1", 1.0, ck, None, "food")]
    out = {r.customer_id: r.new_rows for r in changed_keys(spark.createDataFrame(rows, schema), ck).collect()}
    assert out == {"C1": 1}
