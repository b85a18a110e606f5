"""Inputs that lack columns or can't be read, and snapshots without rows."""

from __future__ import annotations

import pytest

from featurekiln.plans import monitoring, quality
from featurekiln.sources import read_table, write_snapshot
from featurekiln.streaming import enrichment, validation


@pytest.fixture
def without(spark, data_root, tmp_path):
    """Copy tables to a new folder, the first of them without one of its columns."""

    def copy(column: str, first: str, *others: str) -> str:
        for name in (first, *others):
            table = read_table(spark, f"{data_root}/sf0.001", name)
            (table.drop(column) if name == first else table).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return copy


@pytest.mark.parametrize("run", [quality.run_raw_transaction_validation,
                                 validation.run_streaming_transaction_validation])
@pytest.mark.parametrize("column", ["amount", "transaction_id"])
def test_raw_suite_reports_a_missing_column(spark, without, run, column):
    report = {(r.rule, r.column_name): r for r in run(spark, without(column, "transactions")).collect()}
    assert len(report) == 11
    assert report["exists", column].unexpected_rows == 1
    assert {key for key, r in report.items() if key[1] == column and r.success} == set()
    assert report["exists", "customer_id"].success and report["not_null", "customer_id"].checked_rows > 0


@pytest.mark.parametrize("run, spine", [
                                        (enrichment.run_live_fraud_enrichment, "lookup_requests"),
                                        ])
def test_missing_request_column_is_named(spark, without, run, spine):
    root = without("transaction_amount", spine, "pushed_features", "shoppers", "transactions")
    with pytest.raises(ValueError, match="transaction_amount"):
        run(spark, root)


def test_freshness_says_error_for_unreadable_tables(spark, without, tmp_path):
    root = without("", "products")
    (tmp_path / "pushed_features.parquet").write_bytes(b"not a table")  # made up for the test
    rows = {r.view: r for r in monitoring.run_freshness_report(spark, root).collect()}
    assert rows["customer_transaction_features"].status == "ERROR"
    assert rows["product_catalog_features"].status == "FRESH" and rows["product_catalog_features"].row_count > 0
    assert rows["overall"].status == "DEGRADED"
    rows = monitoring.run_freshness_report(spark, f"{tmp_path}/nowhere").collect()
    assert [r.status for r in rows] == ["ERROR", "ERROR", "DEGRADED"]


def test_empty_snapshot_replaces_its_date(spark, tmp_path):
    rows = spark.sql("SELECT id, CAST(at AS timestamp_ntz) AS event_timestamp FROM VALUES "
                     "(1, '2026-03-30'), (2, '2026-03-31') AS t(id, at)")
    path = str(tmp_path / "history")
    assert write_snapshot(rows, path, dates=["2026-03-30", "2026-03-31"]).count() == 2
    for nothing in (rows.where("id > 5"), rows.limit(0)):
        assert write_snapshot(nothing, path, dates=["2026-03-31"]).collect() == []
    assert [r.id for r in spark.read.parquet(path).collect()] == [1]
    assert write_snapshot(rows.limit(0), str(tmp_path / "new"), dates=["2026-03-31"]).columns == rows.columns
    assert write_snapshot(rows.where("id = 2"), path, dates=["2026-03-31"]).count() == 1
