"""Drift, freshness and coverage boundaries."""

from __future__ import annotations

from featurekiln.plans.monitoring import drift_report, freshness_report, online_coverage


def _vals(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x double")


def test_psi_is_zero_for_identical_and_finite_for_constant(spark):
    base = _vals(spark, [float(i) for i in range(100)])
    (same,) = drift_report(base, base, ["x"]).collect()
    assert same.psi == 0.0 and same.status == "OK" and not same.drift_alert
    const = _vals(spark, [5.0] * 50)
    (c,) = drift_report(const, _vals(spark, [5.0] * 40 + [5.2] * 10), ["x"]).collect()
    assert c.psi is not None and c.psi >= 0


def test_psi_null_when_current_out_of_range_in_density_mode(spark):
    base = _vals(spark, [float(i) for i in range(10)])
    far = _vals(spark, [100.0, 200.0])
    (d,) = drift_report(base, far, ["x"]).collect()
    assert d.psi is None and d.status is None and d.drift_alert is False
    (p,) = drift_report(base, far, ["x"], method="proportion").collect()
    assert p.psi is not None and p.status == "ALERT" and p.drift_alert


def test_freshness_boundary_is_fresh(spark):
    t = spark.createDataFrame([("2026-04-01 00:00:00",)], "ts string").selectExpr(
        "CAST(ts AS timestamp_ntz) AS event_timestamp")
    rows = {r.view: r for r in freshness_report({"v": (t, "event_timestamp")}, "2026-04-01 02:00:00").collect()}
    assert rows["v"].status == "FRESH" and rows["v"].age_hours == 2.0
    assert rows["overall"].status == "HEALTHY"
    rows = {r.view: r for r in freshness_report({"v": (t, "event_timestamp"), "w": (None, "event_timestamp")},
                                                "2026-04-01 02:00:01").collect()}
    assert rows["v"].status == "STALE" and rows["w"].status == "ERROR" and rows["overall"].status == "DEGRADED"


def test_coverage_exactly_95_is_degraded(spark):
    entities = spark.createDataFrame([(f"C{i}",) for i in range(20)], "customer_id string")
    latest = spark.createDataFrame([(f"C{i}", 1.0) for i in range(19)], "customer_id string, total_spend_30d double")
    (row,) = online_coverage(entities, latest).collect()
    assert (row.covered, row.coverage_pct, row.status) == (19, 95.0, "DEGRADED")


def test_hourly_metrics_ignore_the_session_time_zone(spark):
    from featurekiln.streaming.metrics import hourly_metrics

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # made-up log lines inside and after the hour that daylight saving skips in New York
        log = spark.createDataFrame(
            [(1, "2026-03-08 02:30:00", "/health", 200, None, 0.1), (2, "2026-03-08 03:30:00", "/health", 200, None, 0.2)],
            "log_id long, ts string, endpoint string, status int, error_type string, duration_seconds double",
        ).selectExpr("*", "CAST(ts AS timestamp_ntz) AS logged_at")
        hours = sorted(str(r.hour) for r in hourly_metrics(log).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == ["2026-03-08 02:00:00", "2026-03-08 03:00:00"]
