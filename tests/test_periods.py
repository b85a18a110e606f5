"""Reports from stored summaries stay within their stated errors of the exact answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from featurekiln.plans import periods
from featurekiln.sources import read_table
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_returning_customers_are_close_to_exact_counts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = {r.day: r for r in periods.run_returning_customers(spark, root).collect()}
    exact = duck(root, periods.RETURNING_CUSTOMERS_SQL, ["transactions"])
    assert len(found) == len(exact) == 31
    for want in exact.itertuples():
        got = found[want.day.date()]
        assert got.purchases == want.purchases
        assert got.active_customers == pytest.approx(want.active_customers, rel=0.05)
        assert got.previous_customers == pytest.approx(want.previous_customers, rel=0.05)
        either = want.active_customers + want.previous_customers - want.returning_customers
        assert abs(got.returning_customers - want.returning_customers) <= 0.05 * either


def test_days_without_purchases_are_reported(spark, sf, tmp_path):
    summaries = periods.daily_customers(read_table(spark, sf, "transactions").limit(0))
    rows = periods.returning_customers(summaries, dt.date(2026, 3, 1), dt.date(2026, 3, 2)).collect()
    assert sorted(tuple(r) for r in rows) == [(dt.date(2026, 3, d), 0, 0.0, 0.0, 0.0) for d in (1, 2)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_latencies_are_close_to_exact_ranks(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = {(r.endpoint, r.day): r for r in periods.run_serving_latency_report(spark, root).collect()}
    exact = duck(root, periods.PERIOD_DURATIONS_SQL, ["request_log"])
    assert len(found) == len(exact)
    for want in exact.itertuples():
        got, seconds = found[want.endpoint, want.day.date()], np.asarray(want.seconds)
        n = len(seconds)
        assert got.requests == n
        assert got.within_target_percent == pytest.approx(100 * (seconds < 0.015).sum() / n, abs=1e-9)
        assert got.target_met == (got.within_target_percent >= 95)
        for value, rank in ((got.p50_ms, 0.5), (got.p95_ms, 0.95), (got.p99_ms, 0.99)):
            low, high = (np.searchsorted(seconds * 1000, value, side) for side in ("left", "right"))
            assert high > low and low + 1 <= rank * n + 0.01 * n + 1 and high >= rank * n - 0.01 * n - 1


def test_any_whole_hours(spark, sf):
    log = read_table(spark, sf, "request_log")
    summaries = periods.hourly_latencies(log)
    start, end = dt.datetime(2026, 3, 3, 5), dt.datetime(2026, 3, 9, 17)
    got = {r.endpoint: r.requests for r in periods.latency_between(summaries, start, end).collect()}
    want = duck(sf, f"""SELECT endpoint, count(DISTINCT log_id) AS n FROM request_log WHERE logged_at >= '{start}'
        AND logged_at < '{end}' AND duration_seconds IS NOT NULL AND NOT isnan(duration_seconds) GROUP BY 1""", ["request_log"])
    assert got == dict(zip(want.endpoint, want.n))
