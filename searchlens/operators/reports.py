"""Executive reports: headline KPIs, the platform health grade and the
figures of the executive report. Each is one pass of conditional
aggregates; one-row results are combined with scalar joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.numeric import pct, ratio_round, round_away
from searchlens.functions.timecols import ntz, to_datetime
from searchlens.operators.health import latest_run
from searchlens.operators.parse import DEFAULT_AS_OF
from searchlens.operators.scalar import attach_scalar
from searchlens.operators.stats import is_error

# Descriptions of the five headline KPIs, in output order.
KPI_DESCRIPTIONS = [
    ("TOTAL_REQUESTS_7D", "Search requests in the last 7 days"),
    ("ERROR_RATE_24H", "Percent of requests in the last 24 hours with a status other than 200"),
    ("P95_LATENCY_24H", "95th percentile latency in ms over the last 24 hours (positive latencies)"),
    ("UNIQUE_USERS_7D", "Distinct users in the last 7 days"),
    ("ACTIVE_SERVICES", "Distinct services with requests in the last 24 hours"),
]


def exec_kpis(req: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five KPI rows (name, value as text, description) from one aggregate
    over the 7-day view. The 24-hour figures use the last day of it."""
    end = to_datetime(as_of)
    day = F.col("event_timestamp") >= ntz(end - timedelta(days=1))
    lat = F.col("response_time_ms")
    one = req.agg(F.count(F.lit(1)).alias("_total"), F.count_if(day).alias("_day"),
                  F.count_if(day & is_error()).alias("_day_err"),
                  F.percentile(F.when(day & (lat > 0), lat), 0.95).alias("_p95"),
                  F.count_distinct("user_name").alias("_users"),
                  F.count_distinct(F.when(day, F.col("service_name"))).alias("_services"))
    rate = ratio_round(F.col("_day_err") * 100, F.col("_day"), 2).cast("decimal(38,2)").cast("string")
    p95 = round_away(F.col("_p95"), 0).cast("long").cast("string")
    values = [F.col("_total").cast("string"), rate, p95, F.col("_users").cast("string"),
              F.col("_services").cast("string")]
    rows = F.array(*[F.struct(F.lit(name).alias("metric_name"), v.alias("metric_value"),
                              F.lit(text).alias("description"))
                     for (name, text), v in zip(KPI_DESCRIPTIONS, values)])
    return one.select(F.inline(rows))


def health_grade(pass_rate, health_pct):
    return (F.when((pass_rate >= 95) & (health_pct >= 80), "EXCELLENT")
             .when((pass_rate >= 80) & (health_pct >= 50), "GOOD")
             .when(pass_rate >= 60, "DEGRADED").otherwise("CRITICAL"))


def health_score(summary: DataFrame, req: DataFrame, registry: DataFrame, pipelines: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: latest check pass rate, events, active services, healthy
    and total pipeline checks and an overall grade. A caught-up stream counts
    as healthy."""
    latest = latest_run(summary).select(F.col("pass_rate_pct").alias("test_pass_rate"))
    events = req.agg(F.count(F.lit(1)).alias("events_in_window"))
    active = registry.agg(F.count_if(F.col("service_status") == "ACTIVE").alias("active_services"))
    jobs = pipelines.agg(F.count_if(F.col("pipeline_status").isin("HEALTHY", "CAUGHT_UP")).alias("healthy_pipelines"),
                         F.count(F.lit(1)).alias("total_pipelines"))
    one = attach_scalar(attach_scalar(attach_scalar(events, active), jobs), latest)
    share = pct(F.col("healthy_pipelines"), F.col("total_pipelines"), 0)
    return one.select(ntz(as_of).alias("measured_at"), "test_pass_rate", "events_in_window", "active_services",
                      "healthy_pipelines", "total_pipelines", share.alias("pipeline_health_pct"),
                      health_grade(F.coalesce(F.col("test_pass_rate"), F.lit(0.0)),
                                   F.coalesce(share, F.lit(0.0))).alias("overall_health_grade"))


def exec_report(req: DataFrame, results: DataFrame, runs: DataFrame, p95_limit: float = 1500.0,
                p99_limit: float = 3000.0, error_limit: float = 1.0, error_highlight: float = 5.0) -> DataFrame:
    """The executive report's figures as one row: traffic, errors, latency
    against its printed limits, and the latest check run."""
    lat = F.col("response_time_ms")
    traffic = req.agg(F.count(F.lit(1)).alias("total_requests"),
                      F.count_distinct("service_name").alias("distinct_services"),
                      F.count_distinct("user_name").alias("distinct_users"),
                      F.sum(lat).alias("_s"), F.count(lat).alias("_n"), F.count_if(is_error()).alias("_e"),
                      F.percentile(lat, [0.95, 0.99]).alias("_p"))
    traffic = traffic.select("total_requests", "distinct_services", "distinct_users",
                             ratio_round(F.col("_s"), F.col("_n"), 1).alias("avg_latency_ms"),
                             ratio_round(F.col("_e") * 100, F.col("total_requests"), 1).alias("error_rate_pct"),
                             round_away(F.col("_p")[0], 1).alias("p95_ms"), round_away(F.col("_p")[1], 1).alias("p99_ms"))
    latest = latest_run(runs).select(F.col("suite_run_id").alias("test_suite_run_id"))
    checks = (results.join(F.broadcast(latest), "test_suite_run_id", "left_semi")
                     .agg(F.count(F.lit(1)).alias("total_tests"),
                          F.count_if(F.col("passed") == F.lit(True)).alias("passed_count"),
                          F.count_if(F.col("passed") == F.lit(False)).alias("failed_count")))
    checks = checks.withColumn("pass_rate_pct", ratio_round(F.col("passed_count") * 100, F.col("total_tests"), 0))
    one = attach_scalar(traffic, checks)
    rate = F.col("error_rate_pct")
    return one.select("total_requests", "distinct_services", "distinct_users", "avg_latency_ms", "error_rate_pct",
                      "total_tests", "passed_count", "failed_count", "pass_rate_pct", "p95_ms", "p99_ms",
                      (F.col("p95_ms") <= p95_limit).alias("p95_compliant"),
                      (F.col("p99_ms") <= p99_limit).alias("p99_compliant"),
                      (rate > error_limit).alias("error_sla_breached"),
                      (rate > error_highlight).alias("error_highlight"))
