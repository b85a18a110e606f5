"""Refreshed, backfilled and retrieved feature tables against plain recomputation."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from featurekiln.plans import backfill, cleaning, incremental
from featurekiln.plans.customer import  customer_features
from featurekiln.sources import read_table
from tests.conftest import assert_same_rows

AGEING = ["event_timestamp", "created_timestamp", "days_since_last_transaction", "account_age_days"]


@pytest.fixture(params=["sf0.001", "odd"])
def root(data_root, request):
    return f"{data_root}/{request.param}"


def test_rolling_refresh_leaves_no_stale_window(spark, root):
    got = incremental.run_rolling_window_refresh(spark, root).drop(*AGEING)
    full = customer_features(read_table(spark, root, "transactions"), read_table(spark, root, "shoppers"))
    assert_same_rows(got, full.drop(*AGEING).toPandas(), ["customer_id"])


def test_backfilled_latest_values(spark, root, tmp_path):
    got = backfill.run_backfill_latest_values(spark, root, store=str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history")).drop("snapshot_date").toPandas()
    newest = history.sort_values("event_timestamp").groupby("customer_id").tail(1)
    assert_same_rows(got, newest[got.columns], ["customer_id"])
    with pytest.raises(RuntimeError, match="1 rows differ"):
        backfill.check_latest(got.where(F.col("customer_id") != got.first().customer_id), got)


def test_quarantine_keeps_every_malformed_row(spark, root, tmp_path):
    clean = cleaning.run_clean_transactions(spark, root, str(tmp_path))
    assert_same_rows(cleaning.split_transactions(clean)[0], clean.toPandas(), ["transaction_id"])
    malformed = spark.read.parquet(str(tmp_path / "quarantine"))
    assert malformed.where(F.size("broken_rules") == 0).count() == 0
    raw = read_table(spark, root, "transactions")
    bad = raw.where("amount IS NULL OR isnan(amount)").count()
    assert malformed.where(F.array_contains("broken_rules", "not_null amount")).count() == bad
    good = raw.count() - malformed.count()
    assert good >= clean.count() > 0
