"""The data-check suite: assertions about the data, not about deployed
objects. Tables that jobs have written are checked as stored, so a job that
missed a day or wrote wrong values shows. Each table is read by one aggregate;
the assertions are columns of the combined one-row result, turned into one
result row each.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.timecols import add_months, to_datetime
from searchlens.operators import parse, rollups, traffic
from searchlens.operators.scalar import attach_scalar
from searchlens.sources.tables import read_table

STATUS_DOMAIN = ("BREACHED", "COMPLIANT")
SEVERITY_DOMAIN = ("info", "warning", "critical")

RESULT_COLUMNS = ["test_run_id", "test_suite_run_id", "test_category", "test_id", "test_name", "test_description",
                  "expected_result", "actual_result", "passed", "execution_time_ms", "error_message", "executed_at",
                  "executed_by"]


@dataclass(frozen=True)
class StoredTables:
    """What the jobs have written, read back."""

    requests: DataFrame  # typed requests, with event_timestamp
    quarantine: DataFrame  # requests with an unreadable payload, with event_timestamp
    user_rollup: DataFrame  # daily user rollup, with metric_date
    sla_status: DataFrame  # SLA report, with sla_status
    kpis: DataFrame  # the latest KPI report


def _outside(name: str, domain: tuple[str, ...]):
    """Rows whose value is none of ``domain``; a missing one counts."""
    return F.count_if(~F.coalesce(F.col(name).isin(*domain), F.lit(False)))


def _figures(spark: SparkSession, data_dir: str, stored: StoredTables, as_of) -> DataFrame:
    """One row holding every figure the assertions look at."""
    end = to_datetime(as_of)
    raw = read_table(spark, data_dir, "obs_events")
    week = parse.time_window(raw, "timestamp", end - timedelta(days=7), end)
    events = week.agg(F.count(F.lit(1)).alias("events_7d"), F.count_if(parse.is_request()).alias("raw_requests_7d"))
    req = parse.parse_requests(raw, as_of)
    parsed = req.agg(F.count_if(F.col("service_name").isNotNull() & F.col("user_name").isNotNull()
                                & (F.col("response_time_ms") >= 0)).alias("complete_requests_7d"),
                     F.count_if(F.col("service_name").isNull()).alias("null_service_7d"),
                     F.count_if(F.col("response_time_ms") == -1).alias("default_latency_7d"))
    slas = read_table(spark, data_dir, "sla_definitions")
    sla_figs = slas.agg(F.count(F.lit(1)).alias("sla_rows"),
                        _outside("severity", SEVERITY_DOMAIN).alias("bad_severity"))
    status_figs = stored.sla_status.agg(_outside("sla_status", STATUS_DOMAIN).alias("bad_status"))
    pricing = read_table(spark, data_dir, "pricing_config").agg(F.count(F.lit(1)).alias("pricing_rows"))
    loaded = stored.requests.select("event_timestamp").unionByName(stored.quarantine.select("event_timestamp"))
    loaded = parse.time_window(loaded, "event_timestamp", end - timedelta(days=7), end).agg(
        F.count(F.lit(1)).alias("stored_requests_7d"))
    cutoff = rollups.retention_cutoff(as_of, 24)
    retention = stored.user_rollup.agg(F.count_if(F.col("metric_date") < F.lit(cutoff)).alias("expired_rollup_rows"))
    kpis = stored.kpis.agg(F.count(F.lit(1)).alias("kpi_rows"))
    adoption = traffic.adoption_trend(parse.parse_requests(raw, as_of, end - add_months(end, -3)))
    adoption_figs = adoption.agg(F.count(F.lit(1)).alias("adoption_rows"))
    one = events
    for part in (parsed, loaded, sla_figs, status_figs, pricing, retention, kpis, adoption_figs):
        one = attach_scalar(one, part)
    return one


# The assertions: category, id, name, description, expected text, the
# figure shown as actual, and the pass condition over the figures.
ASSERTIONS = [
    ("EVENT_INGESTION", "T2.1", "events_present", "Events were logged in the last 7 days", "> 0",
     "events_7d", lambda f: f["events_7d"] > 0),
    ("EVENT_INGESTION", "T2.2", "requests_present", "Search requests were logged in the last 7 days", "> 0",
     "raw_requests_7d", lambda f: f["raw_requests_7d"] > 0),
    ("EVENT_INGESTION", "T2.3", "key_fields_present", "Requests carry service, user and latency", "> 0",
     "complete_requests_7d", lambda f: f["complete_requests_7d"] > 0),
    ("SLA_FRAMEWORK", "T4.1", "sla_rows_exist", "SLA definitions exist", "> 0",
     "sla_rows", lambda f: f["sla_rows"] > 0),
    ("SLA_FRAMEWORK", "T4.2", "sla_status_domain", "SLA status is BREACHED or COMPLIANT", "0 other",
     "bad_status", lambda f: f["bad_status"] == 0),
    ("SLA_FRAMEWORK", "T4.3", "severity_domain", "SLA severity is info, warning or critical", "0 other",
     "bad_severity", lambda f: f["bad_severity"] == 0),
    ("COST_GOVERNANCE", "T5.1", "pricing_rows_exist", "A price configuration exists", "> 0",
     "pricing_rows", lambda f: f["pricing_rows"] > 0),
    ("RETENTION", "T7.2", "no_expired_rollup_rows", "No stored daily rollup row is older than 24 months", "0",
     "expired_rollup_rows", lambda f: f["expired_rollup_rows"] == 0),
    ("RESILIENCE", "T11.1", "null_service_count", "At most 5% of requests lack a service", "<= 5%",
     "null_service_7d", lambda f: f["null_service_7d"] * 100 <= f["raw_requests_7d"] * 5),
    ("RESILIENCE", "T11.2", "default_latency_count", "At most 10% of requests lack a readable latency", "<= 10%",
     "default_latency_7d", lambda f: f["default_latency_7d"] * 100 <= f["raw_requests_7d"] * 10),
    ("INTEGRATION", "T12.1", "raw_equals_stored", "Stored and quarantined requests equal raw request events",
     "equal", "stored_requests_7d", lambda f: f["stored_requests_7d"] == f["raw_requests_7d"]),
    ("INTEGRATION", "T12.2", "five_kpis", "The stored KPI report has five rows", "5",
     "kpi_rows", lambda f: f["kpi_rows"] == 5),
    ("INTEGRATION", "T12.3", "adoption_not_empty", "The adoption trend has rows", "> 0",
     "adoption_rows", lambda f: f["adoption_rows"] > 0),
]


def run_data_checks(spark: SparkSession, data_dir: str, stored: StoredTables, as_of=parse.DEFAULT_AS_OF,
                    run_id: str | None = None, executed_by: str = "searchlens") -> DataFrame:
    """Evaluate the assertions: one result row each, under one run id."""
    run_id = run_id or uuid.uuid4().hex
    figures = _figures(spark, data_dir, stored, as_of)
    cols = {c: F.col(c) for c in figures.columns}
    rows = F.array(*[
        F.struct(F.lit(cat).alias("test_category"), F.lit(tid).alias("test_id"), F.lit(name).alias("test_name"),
                 F.lit(desc).alias("test_description"), F.lit(expected).alias("expected_result"),
                 cols[actual].cast("string").alias("actual_result"), check(cols).alias("passed"))
        for cat, tid, name, desc, expected, actual, check in ASSERTIONS])
    return (figures.select(F.inline(rows))
            .withColumn("test_suite_run_id", F.lit(run_id))
            .withColumn("test_run_id", F.concat_ws("-", F.lit(run_id), F.col("test_id")))
            .withColumn("execution_time_ms", F.lit(0).cast("long"))
            .withColumn("error_message", F.when(~F.col("passed"), F.concat(F.lit("expected "),
                        F.col("expected_result"), F.lit(", got "), F.col("actual_result"))))
            .withColumn("executed_at", F.localtimestamp().cast("timestamp_ntz"))
            .withColumn("executed_by", F.lit(executed_by))
            .select(*RESULT_COLUMNS))


def summarize_run(results: DataFrame, executed_by: str = "searchlens", trigger_type: str = "MANUAL") -> DataFrame:
    """The run row of one suite run from its stored result rows."""
    run = results.groupBy("test_suite_run_id").agg(
        F.count(F.lit(1)).alias("total_tests"), F.count_if(F.col("passed")).alias("passed_tests"),
        F.min("executed_at").alias("started_at"), F.max("executed_at").alias("completed_at"))
    duration = F.col("completed_at").cast("timestamp").cast("long") - F.col("started_at").cast("timestamp").cast("long")
    return run.select(F.col("test_suite_run_id").alias("suite_run_id"), "started_at", "completed_at", "total_tests",
                      "passed_tests", (F.col("total_tests") - F.col("passed_tests")).alias("failed_tests"),
                      F.lit(0).cast("long").alias("skipped_tests"),
                      F.when(F.col("total_tests") == F.col("passed_tests"), "PASSED").otherwise("FAILED")
                       .alias("overall_status"),
                      duration.alias("run_duration_sec"), F.lit(executed_by).alias("triggered_by"),
                      F.lit(trigger_type).alias("trigger_type"))
