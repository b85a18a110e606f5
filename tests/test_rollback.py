"""Rollback of a faulty feature run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurekiln.functions.scalar import ntz
from featurekiln.operators.latest import latest_per_key
from featurekiln.plans.rollback import roll_back
from featurekiln.sources import VersionedTable, read_table, write_snapshot


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder, since", [("sf0.01", "2026-03-31 00:00:00"), ("odd", "2026-01-01 00:00:00")])
def test_table_and_history_are_as_without_the_run(spark, data_root, tmp_path, folder, since):
    until = "2026-04-01 00:00:00"
    rows = read_table(spark, f"{data_root}/{folder}", "pushed_features")
    history, online = str(tmp_path / "history"), VersionedTable(spark, str(tmp_path / "online"))
    write_snapshot(rows, history)
    online.merge(rows, ["customer_id"])
    before = spark.createDataFrame(online.read().collect(), rows.schema)
    restored = roll_back(history, online, str(tmp_path / "work"), since, until)

    left = rows.where(~((F.col("created_timestamp") >= ntz(since)) & (F.col("created_timestamp") < ntz(until))))
    want = latest_per_key(left, ["customer_id"])
    assert same(spark.read.parquet(history).select(*rows.columns), left)
    assert same(online.read(), want)
    changed = {r.customer_id for r in before.exceptAll(want).collect()}
    found = restored.collect()
    assert {r.customer_id for r in found} == changed and len(found) == len(changed)
    assert same(restored.where("event_timestamp IS NOT NULL"), want.where(F.col("customer_id").isin(list(changed))))


def test_nothing_to_withdraw(spark, sf, tmp_path):
    rows = read_table(spark, sf, "pushed_features").limit(50)
    write_snapshot(rows, str(tmp_path / "history"), dates=[dt.date(2026, 3, 1)])
    online = VersionedTable(spark, str(tmp_path / "online"))
    online.merge(rows, ["customer_id"])
    assert roll_back(str(tmp_path / "history"), online, str(tmp_path / "work"), "2030-01-01 00:00:00", "2030-01-02 00:00:00").count() == 0
