"""Physical plans: time filters reach the scan, only needed columns are
read, the log is scanned once per allocation, batch plans run no Python,
and results do not depend on the session zone or partition count."""

from __future__ import annotations

from searchlens.plans import jobs
from compare import normalize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df) -> str:
    df.collect()  # a write would run another plan and leave this one as first drafted
    plan = df._jdf.queryExecution().executedPlan()
    return (plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan).toString()


def test_time_filter_and_columns_reach_the_scan(spark, sf001):
    plan = jobs.service_metrics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,2025-03-25T00:00)" in plan and "LessThan(timestamp,2025-04" in plan
    assert "observed_timestamp" not in plan


def test_cost_allocation_scans_the_log_once(spark, sf001):
    plan = executed_plan(jobs.cost_by_user(spark, sf001))
    assert plan.count("obs_events.parquet") == 1
    assert "value:string" not in plan


def test_batch_plans_run_no_python(spark, sf001):
    for name in ("service_metrics", "cost_by_user", "fingerprint_queries", "alert_latency_p95", "alert_user_volume",
                 "abuse_detection", "redact_text_precise", "exec_kpis", "volume_forecast", "budget_burn"):
        plan = executed_plan(getattr(jobs, name)(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_results_independent_of_zone_and_partitions(spark, sf001):
    base = normalize(jobs.service_metrics(spark, sf001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = normalize(jobs.service_metrics(spark, sf001).collect())
        daily = normalize(jobs.daily_trends(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert base == other
    assert daily == normalize(jobs.daily_trends(spark, sf001).collect())
