"""Job health, the health grade, the data-check suite and the continuous
alert streams on hand-built or given rows (hand-built rows are made up)."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from searchlens.operators import alerts, health, parse, reports
from searchlens.plans import jobs
from searchlens.streaming import consumers
from events import raw_log, request

AS_OF = "2025-04-01 00:00:00"


def rollup_dates(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "metric_date date")


def statuses(df):
    return {r.check_name: r.pipeline_status for r in df.collect()}


def test_job_health_thresholds(spark):
    log = parse.request_log(raw_log(spark, [request("2025-03-31 22:30:00")]))
    fresh = health.pipeline_health(rollup_dates(spark, [date(2025, 3, 31)]), log, AS_OF)
    assert statuses(fresh) == {"DAILY_AGGREGATION": "HEALTHY", "EVENT_INGESTION": "WARNING",
                               "EVENT_STREAM": "PENDING_DATA"}
    stale = health.pipeline_health(rollup_dates(spark, [date(2025, 3, 30)]), log, AS_OF,
                                   consumed_to="2025-03-31 23:00:00")
    assert statuses(stale) == {"DAILY_AGGREGATION": "STALE", "EVENT_INGESTION": "WARNING",
                               "EVENT_STREAM": "CAUGHT_UP"}
    old = parse.request_log(raw_log(spark, [request("2025-03-31 20:59:00")]))
    critical = health.pipeline_health(rollup_dates(spark, [date(2025, 3, 29)]), old, AS_OF)
    assert statuses(critical)["DAILY_AGGREGATION"] == "CRITICAL"
    assert statuses(critical)["EVENT_INGESTION"] == "CRITICAL"
    empty = health.pipeline_health(rollup_dates(spark, []), parse.request_log(raw_log(spark, [])), AS_OF)
    assert statuses(empty) == {"DAILY_AGGREGATION": "CRITICAL", "EVENT_INGESTION": "CRITICAL",
                               "EVENT_STREAM": "CAUGHT_UP"}


def test_health_grade_edges(spark):
    df = spark.createDataFrame([(95.0, 80.0), (94.9, 100.0), (80.0, 50.0), (79.0, 100.0), (60.0, 0.0), (59.9, 100.0)],
                               "p double, h double")
    got = [r.g for r in df.select(reports.health_grade(F.col("p"), F.col("h")).alias("g")).collect()]
    assert got == ["EXCELLENT", "GOOD", "GOOD", "DEGRADED", "DEGRADED", "CRITICAL"]


def test_data_checks_pass_on_the_given_tables(spark, sf001):
    results = jobs.run_data_checks(spark, sf001, tempfile.mkdtemp(prefix="checks-")).collect()
    assert len(results) == 13 and len({r.test_run_id for r in results}) == 13
    failed = {r.test_id for r in results if not r.passed}
    assert failed <= {"T4.3"}, failed


def test_data_checks_notice_requests_without_service_or_latency(spark, sf001, tmp_path):
    for name in ("sla_definitions", "pricing_config"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = [request("2025-03-31 12:00:00", service=None, latency=None), request("2025-03-31 12:01:00")]
    raw_log(spark, rows).write.parquet(str(tmp_path / "obs_events.parquet"))
    results = jobs.run_data_checks(spark, str(tmp_path), str(tmp_path / "store")).collect()
    assert {"T11.1", "T11.2"} <= {r.test_id for r in results if not r.passed}


def test_latency_pivot_holds_the_p95_values_of_the_newest_hours(spark, sf001):
    profile = jobs.traffic.latency_analysis(jobs._req(spark, sf001))
    pivot = jobs.traffic.latency_pivot(profile, n=20).collect()
    rows = profile.orderBy(F.desc("hour_bucket"), F.asc_nulls_last("service_name")).collect()
    hours = {r.hour_bucket for r in rows[:20]}
    expected = sorted((r.hour_bucket, r.p95_ms) for r in rows if r.hour_bucket in hours)
    found = sorted((row.hour_bucket, v) for row in pivot for k, v in row.asDict().items()
                   if k != "hour_bucket" and v is not None)
    assert found == expected
    assert len({c.lower() for c in pivot[0].asDict()}) == len(pivot[0])


def test_streamed_alerts_equal_the_replays(spark, sf001):
    firings = consumers.stream_alerts(spark, sf001, tempfile.mkdtemp(prefix="alerts-"))
    raw = jobs._raw(spark, sf001)
    req = parse.parse_requests(raw, None, defaults=True)
    for name, replay in [("slow_count", alerts.alert_slow_count(req)), ("error_rate", alerts.alert_error_rate(req))]:
        streamed = {(r.evaluated_at, r.alert_key) for r in firings.filter(F.col("alert_name") == name).collect()}
        end = datetime(2025, 3, 31, 23, 55)
        batch = {(r.evaluated_at, r.alert_key) for r in replay.collect() if r.evaluated_at <= end}
        streamed = {x for x in streamed if datetime(2025, 1, 1) <= x[0] <= end}
        assert streamed == batch, name


def test_latency_pivot_names_stay_apart_whatever_the_services_are_called(spark):
    profile = spark.createDataFrame([(datetime(2025, 3, 31, 5), name, float(i)) for i, name in enumerate(
        ["SEARCH", "search", "search (2)", "hour_bucket", None])], "hour_bucket timestamp_ntz, service_name string, p95_ms double")
    pivot = jobs.traffic.latency_pivot(profile)
    assert len({c.lower() for c in pivot.columns}) == 6
    assert sorted(pivot.first()[1:]) == [0.0, 1.0, 2.0, 3.0, 4.0]
