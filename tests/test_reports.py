"""Boundary behaviour of the reports on hand-built logs (all rows made up)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from searchlens.operators import cost, parse, quality, reports, sla, traffic
from events import raw_log, request

AS_OF = "2025-04-01 00:00:00"


def req_of(spark, rows, lookback=timedelta(days=7)):
    return parse.parse_requests(raw_log(spark, rows), AS_OF, lookback)


def test_percentiles_interpolate(spark):
    rows = [request("2025-03-31 10:0%d:00" % i, latency=v) for i, v in enumerate([1, 2, 10])]
    out = traffic.service_metrics(req_of(spark, rows)).first()
    assert (out.p50_latency_ms, out.p95_latency_ms, out.request_count) == (2.0, 9.2, 3)


def test_latency_bucket_edges(spark):
    rows = [request("2025-03-31 10:00:%02d" % i, latency=v) for i, v in enumerate([0, 500, 501, 1000, 3000, 5001])]
    out = traffic.latency_buckets(req_of(spark, rows)).orderBy("event_timestamp").collect()
    assert [r.latency_bucket for r in out] == ["FAST (<500ms)", "LOW (500ms-1s)", "LOW (500ms-1s)", "MEDIUM (1-3s)",
                                               "CRITICAL (>5s)"]


def test_abuse_thresholds(spark):
    rows = []
    for user, n in [("u50", 50), ("u51", 51), ("u100", 100), ("u101", 101)]:
        rows += [request(datetime(2025, 3, 31, 23, 30, i % 60), user=user) for i in range(n)]
    log = parse.parse_requests(raw_log(spark, rows), None, defaults=False)
    out = {r.user_name: r.abuse_classification for r in quality.abuse_detection(log, AS_OF).collect()}
    assert out == {"u50": "NORMAL", "u51": "HIGH_RATE", "u100": "HIGH_RATE", "u101": "CRITICAL_ABUSE"}


def test_frustration_levels(spark):
    base = datetime(2025, 3, 31, 10, 0, 0)
    rows = [request(base + timedelta(seconds=s), user="a", query="q") for s in (0, 100, 200, 250, 299)]
    rows += [request(base + timedelta(seconds=s), user="b", query="q") for s in (0, 100, 200, 250, 300)]
    rows += [request(base + timedelta(seconds=s), user="c", query="q") for s in (0, 10)]
    rows += [request(base, user="d", query="q")]
    out = {r.user_name: r.frustration_level for r in quality.frustration_signals(req_of(spark, rows), AS_OF).collect()}
    assert out == {"a": "HIGH_FRUSTRATION", "b": "MODERATE_FRUSTRATION", "c": "NORMAL"}


def test_sla_equal_threshold_and_no_traffic_are_compliant(spark):
    rows = [request("2025-03-31 23:30:00", service="s1", latency=1500)]
    slas = spark.createDataFrame(
        [(datetime(2025, 3, 1), "s1", "p95_latency_ms", 1500.0, "warning", datetime(2025, 1, 1), None),
         (datetime(2025, 3, 1), "idle", "p95_latency_ms", 10.0, "warning", datetime(2025, 1, 1), None),
         (datetime(2025, 2, 1), "s1", "p95_latency_ms", 1.0, "warning", datetime(2025, 1, 1), None)],
        "snapshot_at timestamp_ntz, service_name string, sla_metric string, threshold_value double, severity string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    out = {r.service_name: (r.current_value, r.sla_status)
           for r in sla.sla_compliance(req_of(spark, rows, timedelta(hours=1)), slas, AS_OF).collect()}
    assert out == {"s1": (1500.0, "COMPLIANT"), "idle": (None, "COMPLIANT")}


def test_allocation_splits_credits_by_share(spark):
    rows = [request("2025-03-20 10:00:00", user="one")] + [request("2025-03-20 11:00:00", user="three")] * 3
    billing = spark.createDataFrame([(datetime(2025, 3, 20).date(), "d", "s", "product_search", "SERVING", 4, None, None)],
                                    "usage_date date, database_name string, schema_name string, service_name string, "
                                    "consumption_type string, credits int, model_name string, tokens string") \
        .withColumn("credits", F.col("credits").cast("decimal(18,6)"))
    out = {r.user_name: (float(r.attributed_credits_actual), float(r.attributed_cost_usd))
           for r in cost.cost_by_user(req_of(spark, rows, timedelta(days=90)), billing, AS_OF).collect()}
    assert out == {"one": (1.0, 3.0), "three": (3.0, 9.0)}


def test_forecast_line_and_single_day(spark):
    rows = []
    for day, n in [(29, 10), (30, 20), (31, 30)]:
        rows += [request(datetime(2025, 3, day, 12, 0, i)) for i in range(n)]
    out = sla.volume_forecast(req_of(spark, rows, timedelta(days=90)), AS_OF).orderBy("forecast_date").first()
    assert str(out.forecast_date) == "2025-04-02" and abs(out.predicted_daily_requests - 50.0) < 1e-9
    single = sla.volume_forecast(req_of(spark, rows[-30:], timedelta(days=90)), AS_OF).collect()
    assert len(single) == 30 and all(r.predicted_daily_requests is None for r in single)


def test_kpis_on_empty_log(spark):
    out = {r.metric_name: r.metric_value for r in reports.exec_kpis(req_of(spark, []), AS_OF).collect()}
    assert out == {"TOTAL_REQUESTS_7D": "0", "ERROR_RATE_24H": None, "P95_LATENCY_24H": None,
                   "UNIQUE_USERS_7D": "0", "ACTIVE_SERVICES": "0"}


def test_kpi_rate_written_with_two_decimals(spark):
    rows = [request("2025-03-31 10:00:0%d" % i, status=500 if i == 0 else 200) for i in range(8)]
    out = {r.metric_name: r.metric_value for r in reports.exec_kpis(req_of(spark, rows), AS_OF).collect()}
    assert out["ERROR_RATE_24H"] == "12.50" and out["P95_LATENCY_24H"] == "100"
