"""Latest-value tables: materialization, expiry, upserts and replays."""

from __future__ import annotations

import datetime as dt

from featurekiln.operators.latest import latest_per_key, upsert_latest
from featurekiln.sources import VersionedTable

D = dt.datetime
SCHEMA = "customer_id string, event_timestamp timestamp_ntz, created_timestamp timestamp_ntz, value double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _values(df):
    return {r.customer_id: r.value for r in df.collect()}


def test_late_older_row_never_wins_and_replay_is_harmless(spark):
    current = latest_per_key(_rows(spark, [("A", D(2026, 3, 2), D(2026, 3, 2), 2.0)]), ["customer_id"])
    late = _rows(spark, [("A", D(2026, 3, 1), D(2026, 3, 5), 1.0)])
    once = upsert_latest(current, late, ["customer_id"])
    twice = upsert_latest(once, late, ["customer_id"])
    assert _values(once) == _values(twice) == {"A": 2.0}


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    table = VersionedTable(spark, str(tmp_path / "online"))
    good = _rows(spark, [("A", D(2026, 3, 1), D(2026, 3, 1), 1.0)])
    table.commit(good, tag="first")
    # a version whose rows fail to compute (division by zero under ANSI rules)
    broken = good.withColumn("value", F.col("value") / F.lit(0))
    with pytest.raises(Exception):
        table.commit(broken, tag="second")
    assert table.head()["tag"] == "first"
    assert _values(table.read()) == {"A": 1.0}


def test_push_leaves_other_views_unchanged(spark, tmp_path):
    from featurekiln.streaming.push import apply_to_online, online_table

    root = str(tmp_path / "online")
    profile = online_table(spark, root, "customer_profile_features")
    profile.commit(spark.createDataFrame([("A", 9.0)], "customer_id string, lifetime_value double"), tag="seed")
    rows = _rows(spark, [("A", D(2026, 3, 1), D(2026, 3, 1), 1.0)])
    apply_to_online(rows, 0, online_table(spark, root))
    assert profile.head()["version"] == 0
    assert [tuple(r) for r in profile.read().collect()] == [("A", 9.0)]
    assert _values(online_table(spark, root).read()) == {"A": 1.0}


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    import os

    def buckets():
        return {(v, b) for v in os.listdir(tmp_path) if v[0] == "v" for b in os.listdir(tmp_path / v) if b[0] == "_" and "=" in b}

    table = VersionedTable(spark, str(tmp_path))
    at = D(2026, 3, 1)
    table.merge(_rows(spark, [(f"C{i}", at, at, float(i)) for i in range(100)]), ["customer_id"], buckets=8)
    first = buckets()
    assert len(first) == 8
    one = _rows(spark, [("C7", D(2026, 3, 2), at, -7.0), ("C7", D(2026, 2, 2), at, 0.0), (None, at, at, 1.0)])
    table.merge(one, ["customer_id"])
    assert len(buckets() - first) == 1
    assert _values(table.read()) == {f"C{i}": float(i) for i in range(100)} | {"C7": -7.0}
    assert _values(table.read(0))["C7"] == 7.0
    table.merge(one.withColumn("value", one.value - 1).withColumn("created_timestamp", one.event_timestamp), ["customer_id"])
    table.merge(one.limit(0), ["customer_id"])
    # What only older versions need is gone: one bucket replaced twice, seven never.
    assert len(buckets()) == 8 and table.head()["version"] == 3
    table.merge(one, ["customer_id"], combine=lambda current, gone: current.join(gone, "customer_id", "left_anti"))
    assert "C7" not in _values(table.read()) and len(_values(table.read())) == 99


def test_merge_into_a_whole_version(spark, tmp_path):
    table, at = VersionedTable(spark, str(tmp_path)), D(2026, 3, 1)
    table.commit(_rows(spark, [("A", at, at, 1.0), ("B", at, at, 2.0)]))
    table.merge(_rows(spark, [("B", at, D(2026, 3, 2), 3.0)]), ["customer_id"])
    assert _values(table.read()) == {"A": 1.0, "B": 3.0}


def test_unreadable_commit_log_is_no_empty_table(spark, tmp_path):
    import pytest

    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        VersionedTable(spark, str(tmp_path)).commit(_rows(spark, []))
