"""Late-data repair: only rows that late transactions made wrong are computed again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from featurekiln.plans.backfill import feature_backfill
from featurekiln.plans.customer import customer_features
from featurekiln.plans.repair import affected_snapshots, repair_history
from featurekiln.sources import SCHEMAS, read_table, write_snapshot

DAY = dt.timedelta(days=1)


def test_affected_snapshots_lie_between_event_and_creation(spark):
    start = dt.datetime(2026, 3, 1)
    at = [start + n * DAY / 2 for n in range(-10, 12)]
    # made-up transactions: (customer, event, creation)
    rows = [("A", at[11], at[12]), ("A", at[11], at[16]), ("B", at[12], at[12]), ("C", at[12], at[14]), ("D", at[11], None),
            (None, at[11], at[16]), ("E", None, at[16]), ("F", at[0], at[11]), ("G", at[21], start + 90 * DAY)]
    tx = spark.createDataFrame([("T", c, "P", 1.0, e, made, None) for c, e, made in rows], SCHEMAS["transactions"])
    found = {r.customer_id: sorted(r.instants) for r in affected_snapshots(tx, start, start + 7 * DAY, DAY).collect()}
    # A snapshot at the very time of the event counts it; one at the very time of creation had it already.
    assert found == {"A": [1, 2], "C": [1], "F": [0], "G": [6, 7]}


def test_history_gets_the_repaired_rows_and_keeps_the_others(spark, sf, tmp_path):
    tx, shoppers = read_table(spark, sf, "transactions"), read_table(spark, sf, "shoppers")
    grid = ("2026-03-28 00:00:00", "2026-04-01 00:00:00", DAY)
    path = str(tmp_path / "history")
    before = write_snapshot(feature_backfill(tx, shoppers, *grid, as_arrived=True), path).collect()
    repaired = repair_history(path, tx, shoppers, *grid).collect()
    again = repair_history(path, tx, shoppers, *grid).count()
    after = spark.read.parquet(path).drop("snapshot_date").collect()
    assert repaired and again == len(repaired)
    assert sorted(map(str, after)) == sorted(map(str, before + repaired))

    right = {}
    for n in range(5):
        at = dt.datetime(2026, 3, 28) + n * DAY
        known = {r.customer_id: r for r in customer_features(tx, shoppers, at).collect()}
        arrived = tx.where(F.col("created_timestamp").isNull() | (F.col("created_timestamp") <= F.lit(at)))
        stored = {r.customer_id: r for r in customer_features(arrived, shoppers, at).collect()}
        assert stored == {r.customer_id: r for r in before if r.event_timestamp == at}
        right |= {(c, at): r for c, r in known.items()}
        assert {c for c in known if known[c] != stored.get(c)} <= {r.customer_id for r in repaired if r.event_timestamp == at}
    skip = {"created_timestamp"}
    for r in repaired:
        want = right[r.customer_id, r.event_timestamp].asDict()
        assert {k: v for k, v in r.asDict().items() if k not in skip} == {k: v for k, v in want.items() if k not in skip}
