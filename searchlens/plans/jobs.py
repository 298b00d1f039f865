"""Ready-to-run jobs, one per report, table or alert replay.

Each job takes a session and the folder holding the input tables, reads
what it needs with declared schemas and returns the result DataFrame. Jobs
that maintain stored tables write them under ``store`` (by default a new
folder under the session's shared checkpoint root) and return the stored
rows. Parameters default to the reporting moment ``AS_OF``.
"""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.timecols import add_months, add_years, date_lit, ntz, to_date, to_datetime
from searchlens.operators import (alert_state as state_ops, alerts, checks, cost, deliveries, demand, health, incidents,
                                  parse, privacy, quality, reports, rollups, sla, traffic)
from searchlens.sinks import days as stored_days
from searchlens.sinks import tables as sinks
from searchlens.sources.tables import read_table

AS_OF = parse.DEFAULT_AS_OF
YESTERDAY = "2025-03-31"


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "obs_events")


def _req(spark, data_dir, lookback=timedelta(days=7), as_of=AS_OF) -> DataFrame:
    return parse.parse_requests(_raw(spark, data_dir), as_of, lookback)


def _months_back(months: int, as_of=AS_OF) -> timedelta:
    end = to_datetime(as_of)
    return end - add_months(end, -months)


def _store(spark, store, label):
    return store or sinks.run_folder(spark, label)


# Parsing and enrichment

def ingest_request_log(spark: SparkSession, data_dir: str, store: str | None = None, start=None,
                       end=None) -> DataFrame:
    """Load the event log into the typed request table (partitioned by event
    date) and a quarantine of request rows with an unreadable payload.

    Without ``start``/``end`` the whole log is loaded; with them the days that
    [start, end) touches are reloaded whole. The days loaded are replaced in
    both tables, so a payload corrected since leaves the quarantine, and a
    rerun gives the same tables.
    """
    if start is not None:
        start = to_datetime(start).replace(hour=0, minute=0, second=0, microsecond=0)
    if end is not None:
        last = to_datetime(end)
        end = last.replace(hour=0, minute=0, second=0, microsecond=0)
        end = end if end == last else end + timedelta(days=1)
    root = _store(spark, store, "ingest")
    raw = _raw(spark, data_dir)
    typed, quarantine = parse.ingest_requests(parse.time_window(raw, "timestamp", start, end))
    quarantine = quarantine.withColumn("event_date", F.to_date("event_timestamp"))
    loaded = (start and to_date(start), end and to_date(end) - timedelta(days=1))
    stored_days.replace_days(typed, os.path.join(root, "request_log"), "event_date", *loaded, raw_rows=True)
    stored_days.replace_days(quarantine, os.path.join(root, "request_quarantine"), "event_date", *loaded, raw_rows=True)
    return read_request_log(spark, os.path.join(root, "request_log"))


INGEST_SCHEMA = ("event_timestamp timestamp_ntz, observed_timestamp timestamp_ntz, service_name string, "
                 "database_name string, schema_name string, user_name string, role_name string, query_text string, "
                 "response_time_ms bigint, status_code bigint, result_limit bigint, operation_type string, "
                 "request_id string, session_id string, event_date date")


QUARANTINE_SCHEMA = ("event_timestamp timestamp_ntz, observed_timestamp timestamp_ntz, record string, "
                     "record_attributes string, value string, reason string, event_date date")


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    return stored_days.read_days(spark, path, INGEST_SCHEMA, "event_date").select(*parse.INGEST_COLUMNS)


def read_all_requests(spark: SparkSession, root: str) -> DataFrame:
    """All requests that ``ingest_request_log`` has stored under ``root``, the
    quarantined ones included, without parsing the readable payloads again."""
    typed = read_request_log(spark, os.path.join(root, "request_log"))
    unreadable = stored_days.read_days(spark, os.path.join(root, "request_quarantine"), QUARANTINE_SCHEMA, "event_date")
    return typed.unionByName(parse.extract_requests(unreadable.withColumnRenamed("event_timestamp", "timestamp"), defaults=False),
                             allowMissingColumns=True)


def parse_requests(spark, data_dir):
    return _req(spark, data_dir)


def trace_requests(spark, data_dir):
    return parse.trace_requests(_raw(spark, data_dir), AS_OF)


def stable_requests(spark, data_dir):
    return parse.stable_requests(_req(spark, data_dir), AS_OF)


def localize_requests(spark, data_dir):
    return parse.localize_requests(_req(spark, data_dir))


def enrich_requests(spark, data_dir):
    return quality.enrich_requests(_req(spark, data_dir), AS_OF)


def fingerprint_queries(spark, data_dir):
    return quality.fingerprint_queries(_req(spark, data_dir))


def slow_query_shapes(spark, data_dir):
    return quality.slow_query_shapes(_req(spark, data_dir))


# Data quality

def data_quality(spark, data_dir):
    return health.data_quality(_raw(spark, data_dir), AS_OF)


def schema_drift(spark, data_dir):
    return health.schema_drift(_raw(spark, data_dir), AS_OF)


def new_event_fields(spark, data_dir):
    return health.new_event_fields(_raw(spark, data_dir), AS_OF)


# Traffic, latency and errors

def slow_requests(spark, data_dir):
    return traffic.slow_requests(_req(spark, data_dir))


def failed_requests(spark, data_dir):
    return traffic.failed_requests(_req(spark, data_dir))


def top_users(spark, data_dir):
    return traffic.top_users(_req(spark, data_dir))


def service_metrics(spark, data_dir):
    return traffic.service_metrics(_req(spark, data_dir))


def approx_service_latency(spark, data_dir):
    return traffic.approx_service_latency(_req(spark, data_dir))


def daily_trends(spark, data_dir):
    return traffic.daily_trends(_req(spark, data_dir))


def latency_analysis(spark, data_dir):
    return traffic.latency_analysis(_req(spark, data_dir))


def latency_buckets(spark, data_dir):
    return traffic.latency_buckets(_req(spark, data_dir))


def error_classification(spark, data_dir):
    return traffic.error_classification(_req(spark, data_dir))


def _log(spark, data_dir):
    return parse.request_log(_raw(spark, data_dir))


def _arrivals(raw: DataFrame) -> DataFrame:
    """All request events with their arrival time and NULLs kept."""
    return parse.extract_requests(raw.filter(parse.is_request()), defaults=False, keep=("observed_timestamp",))


def error_breakdown(spark, data_dir):
    return traffic.error_breakdown(_log(spark, data_dir), AS_OF)


def top_queries(spark, data_dir):
    return traffic.top_queries(_log(spark, data_dir), AS_OF)


def slowest_requests(spark, data_dir):
    return traffic.slowest_requests(_log(spark, data_dir), AS_OF)


def request_volume(spark, data_dir):
    return traffic.request_volume(_log(spark, data_dir), AS_OF)


def service_registry(spark, data_dir):
    return traffic.service_registry(_req(spark, data_dir, timedelta(days=30)), AS_OF)


def tenant_metrics(spark, data_dir):
    return traffic.tenant_metrics(_req(spark, data_dir, _months_back(1)))


def adoption_trend(spark, data_dir):
    return traffic.adoption_trend(_req(spark, data_dir, _months_back(3)))


def latency_pivot(spark, data_dir):
    return traffic.latency_pivot(traffic.latency_analysis(_req(spark, data_dir)))


# Search quality and behaviour

def query_quality(spark, data_dir):
    return quality.query_quality(_req(spark, data_dir))


def frustration_signals(spark, data_dir):
    return quality.frustration_signals(_req(spark, data_dir, timedelta(days=1)), AS_OF)


def search_quality(spark, data_dir):
    return quality.search_quality(parse.stable_requests(_req(spark, data_dir), AS_OF))


def abuse_detection(spark, data_dir):
    return quality.abuse_detection(_log(spark, data_dir), AS_OF)


def search_sessions(spark, data_dir):
    return deliveries.search_sessions(parse.parse_requests(_raw(spark, data_dir), None, defaults=False,
                                                           identifiers=True))


def dedupe_request_log(spark, data_dir, store: str | None = None):
    """Write the exactly-once request table."""
    path = os.path.join(_store(spark, store, "exactly-once"), "requests")
    rows = deliveries.exactly_once_requests(_raw(spark, data_dir))
    sinks.overwrite_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def incident_report(spark, data_dir):
    return incidents.incident_report(_log(spark, data_dir))


def query_rewrites(spark, data_dir):
    fields = ["session_id", "user_name", "query_text", "status_code", "result_limit"]
    return incidents.query_rewrites(deliveries.exactly_once_requests(_raw(spark, data_dir), fields=fields))


# SLA, anomalies and forecast

def sla_compliance(spark, data_dir):
    return sla.sla_compliance(_req(spark, data_dir, timedelta(hours=1)), read_table(spark, data_dir, "sla_definitions"),
                              AS_OF)


def sla_attainment(spark, data_dir):
    return sla.sla_attainment(_req(spark, data_dir, None), read_table(spark, data_dir, "sla_definitions"))


def forecast_service_demand(spark, data_dir, store: str | None = None, held_out: int = 14, horizon: int = 30):
    """Store the demand forecast of the ``horizon`` days from AS_OF; return a
    forecast of the last ``held_out`` days, made without them, beside what
    came."""
    root = _store(spark, store, "demand")
    daily = demand.daily_demand(_req(spark, data_dir, None))
    sinks.overwrite_table(daily, os.path.join(root, "daily_demand"))
    daily = spark.read.schema(daily.schema).parquet(os.path.join(root, "daily_demand"))
    today = to_date(to_datetime(AS_OF))
    sinks.overwrite_table(demand.forecast_demand(daily, today, horizon), os.path.join(root, "demand_forecast"))
    tested = demand.forecast_demand(daily, today - timedelta(days=held_out), held_out)
    came = daily.withColumnRenamed("usage_date", "forecast_date")
    return tested.join(came, ["service_name", "forecast_date"], "left").select(
        "service_name", "forecast_date", F.coalesce("requests", F.lit(0)).alias("actual_requests"),
        "predicted_requests")


def volume_anomalies(spark, data_dir):
    return sla.volume_anomalies(_req(spark, data_dir, timedelta(days=30)), AS_OF)


def volume_baseline(spark, data_dir):
    return sla.volume_baseline(_raw(spark, data_dir), AS_OF)


def volume_forecast(spark, data_dir):
    return sla.volume_forecast(_req(spark, data_dir, _months_back(3)), AS_OF)


# Cost

def _billing(spark, data_dir):
    return read_table(spark, data_dir, "billing_daily")


def service_costs(spark, data_dir):
    return cost.service_costs(_billing(spark, data_dir), AS_OF)


def cost_by_user(spark, data_dir):
    return cost.cost_by_user(_req(spark, data_dir, _months_back(3)), _billing(spark, data_dir), AS_OF)


def cost_by_service(spark, data_dir):
    end = to_datetime(AS_OF)
    return cost.cost_by_service(_req(spark, data_dir, end - add_years(end, -1)), _billing(spark, data_dir), AS_OF)


def chargeback_by_role(spark, data_dir):
    return cost.chargeback_by_role(_req(spark, data_dir, _months_back(3)), _billing(spark, data_dir), AS_OF)


def serving_costs(spark, data_dir):
    return cost.serving_costs(read_table(spark, data_dir, "serving_hourly"), AS_OF)


def compute_costs(spark, data_dir):
    return cost.compute_costs(read_table(spark, data_dir, "warehouse_metering"),
                              read_table(spark, data_dir, "pricing_config"), AS_OF)


def compute_cost_attribution(spark, data_dir):
    return cost.compute_cost_attribution(_req(spark, data_dir, _months_back(1)),
                                         read_table(spark, data_dir, "warehouse_metering"), AS_OF)


def cost_showback(spark, data_dir):
    return cost.cost_showback(cost_by_user(spark, data_dir))


def cost_leaderboard(spark, data_dir):
    return cost.cost_leaderboard(compute_cost_attribution(spark, data_dir))


def cost_leaderboard_roles(spark, data_dir):
    return cost.leaderboard_role_totals(cost_leaderboard(spark, data_dir))


def budget_burn(spark, data_dir):
    return cost.budget_burn(read_table(spark, data_dir, "warehouse_metering"))


# Privacy and governance

def redact_text(spark, data_dir):
    return privacy.redact_text(privacy.distinct_texts(_log(spark, data_dir)))


def redact_text_precise(spark, data_dir):
    return privacy.redact_text_precise(privacy.distinct_texts(_log(spark, data_dir)))


def pii_audit(spark, data_dir):
    return privacy.pii_audit(_req(spark, data_dir))


MASK_COLUMNS = ["event_timestamp", "service_name", "user_name", "role_name", "query_text", "response_time_ms",
                "status_code", "raw_event"]


def mask_by_role(spark, data_dir, role: str = privacy.READONLY_ROLE):
    return privacy.mask_by_role(_req(spark, data_dir).select(*MASK_COLUMNS), role)


def tenant_rows(spark, data_dir, role: str = "ANALYST"):
    return privacy.tenant_rows(tenant_metrics(spark, data_dir), role)


def access_audit(spark, data_dir, database: str = "OBS_DB"):
    return privacy.access_audit(read_table(spark, data_dir, "access_log"), read_table(spark, data_dir, "query_log"),
                                database)


SLA_HISTORY_SCHEMA = ("change_id string, change_timestamp timestamp_ntz, changed_by string, action string, "
                      "service_name string, sla_metric string, old_threshold double, new_threshold double, "
                      "old_severity string, new_severity string")


def sla_change_history(spark, data_dir, store: str | None = None, actor: str = "sla_admin"):
    """Append the changes between the two newest SLA snapshots to the
    history table; a rerun on the same snapshots appends nothing."""
    path = os.path.join(_store(spark, store, "sla-history"), "sla_history")
    changes = privacy.sla_change_history(read_table(spark, data_dir, "sla_definitions"), actor)
    sinks.append_new(spark, path, SLA_HISTORY_SCHEMA, changes, "change_id")
    return sinks.read_stored(spark, path, SLA_HISTORY_SCHEMA)


# Health and data checks

def freshness_status(spark, data_dir):
    return health.freshness_status(read_table(spark, data_dir, "freshness_log"))


def job_health(spark, data_dir):
    """Health of the stored jobs by their run history and the event log."""
    runs = read_table(spark, data_dir, "job_runs").filter(F.col("completed_at") < ntz(AS_OF))
    return health.pipeline_health(health.stored_days(runs), _arrivals(_raw(spark, data_dir)), AS_OF,
                                  health.consumed_position(runs), arrival="observed_timestamp")


def _summary(spark, data_dir):
    return health.check_run_summary(read_table(spark, data_dir, "check_results"),
                                    read_table(spark, data_dir, "check_runs"))


def check_run_summary(spark, data_dir):
    return _summary(spark, data_dir)


def latest_check_failures(spark, data_dir):
    return health.latest_check_failures(read_table(spark, data_dir, "check_results"),
                                        read_table(spark, data_dir, "check_runs"))


def check_trend(spark, data_dir):
    return health.check_trend(_summary(spark, data_dir), AS_OF)


def _stored(read, write) -> DataFrame:
    """The stored table; one that holds nothing yet is written first."""
    if read().isEmpty():
        write()
    return read()


def _tables_to_check(spark, data_dir, root: str) -> checks.StoredTables:
    at = {name: os.path.join(root, name) for name in ("request_log", "request_quarantine", "daily_search_metrics",
                                                      "sla_compliance", "exec_kpis")}
    return checks.StoredTables(
        requests=_stored(lambda: read_request_log(spark, at["request_log"]),
                         lambda: ingest_request_log(spark, data_dir, root)),
        quarantine=stored_days.read_days(spark, at["request_quarantine"],
                                         "event_timestamp timestamp_ntz, event_date date", "event_date"),
        user_rollup=_stored(lambda: read_daily_users(spark, at["daily_search_metrics"]),
                            lambda: write_daily_user_rollup(spark, data_dir, at["daily_search_metrics"])),
        sla_status=_stored(lambda: sinks.read_stored(spark, at["sla_compliance"], "sla_status string"),
                           lambda: sinks.append_rows(sla_compliance(spark, data_dir), at["sla_compliance"])),
        kpis=_stored(lambda: sinks.read_stored(spark, at["exec_kpis"], sinks.schema_text(exec_kpis(spark, data_dir))),
                     lambda: sinks.append_rows(exec_kpis(spark, data_dir), at["exec_kpis"])))


def run_data_checks(spark, data_dir, store: str | None = None, run_id: str | None = None):
    """Run the data-check suite over the log and the tables stored in
    ``store``; writes its result rows and run row there. Tables that the store
    lacks are written first."""
    root = _store(spark, store, "checks")
    run_id = run_id or uuid.uuid4().hex
    path = os.path.join(root, "check_results")
    sinks.append_rows(checks.run_data_checks(spark, data_dir, _tables_to_check(spark, data_dir, root), AS_OF, run_id), path)
    this_run = spark.read.parquet(path).filter(F.col("test_suite_run_id") == run_id)
    sinks.append_rows(checks.summarize_run(this_run), os.path.join(root, "check_runs"))
    return this_run


# Rollups

DAILY_USER_SCHEMA = ("service_name string, user_name string, role_name string, total_requests bigint, "
                     "avg_latency_ms double, p50_latency_ms double, p95_latency_ms double, p99_latency_ms double, "
                     "max_latency_ms double, error_count bigint, error_rate_pct double, unique_queries bigint, "
                     "ingested_at timestamp_ntz, metric_date date")
DAILY_SERVICE_SCHEMA = ("service_name string, total_requests bigint, unique_users bigint, avg_latency_ms double, "
                        "p95_latency_ms double, error_count bigint, error_rate_pct double, "
                        "total_estimated_credits double, metric_date date")


def write_daily_user_rollup(spark, data_dir, path: str, day=YESTERDAY) -> None:
    """The scheduled daily job: replace one day of the daily metrics table."""
    rows = rollups.daily_user_rollup(_log(spark, data_dir), day)
    stored_days.replace_days(rows, path, "metric_date", to_date(day), to_date(day))


def read_daily_users(spark, path: str) -> DataFrame:
    return stored_days.read_days(spark, path, DAILY_USER_SCHEMA, "metric_date").select(*rollups.DAILY_USER_COLUMNS)


def read_daily_services(spark, path: str) -> DataFrame:
    return stored_days.read_days(spark, path, DAILY_SERVICE_SCHEMA, "metric_date").select(*rollups.DAILY_SERVICE_COLUMNS)


def daily_user_rollup(spark, data_dir, store: str | None = None, day=YESTERDAY):
    path = os.path.join(_store(spark, store, "daily-user"), "daily_search_metrics")
    write_daily_user_rollup(spark, data_dir, path, day)
    return read_daily_users(spark, path).filter(F.col("metric_date") == date_lit(day))


def daily_service_rollup(spark, data_dir, store: str | None = None, day=YESTERDAY):
    path = os.path.join(_store(spark, store, "daily-service"), "daily_service_metrics")
    rows = rollups.daily_service_rollup(_log(spark, data_dir), read_table(spark, data_dir, "pricing_config"), day)
    stored_days.replace_days(rows, path, "metric_date", to_date(day), to_date(day))
    return read_daily_services(spark, path).filter(F.col("metric_date") == date_lit(day))


def write_backfill(spark, data_dir, path: str, start="2025-01-01", end="2025-03-31") -> None:
    """Replace the range's days in the daily service table and clear the
    range days that no longer have events."""
    rows = rollups.backfill_service_rollup(_log(spark, data_dir), read_table(spark, data_dir, "pricing_config"),
                                           start, end)
    stored_days.replace_days(rows, path, "metric_date", to_date(start), to_date(end))


def backfill_service_rollup(spark, data_dir, store: str | None = None, start="2025-01-01", end="2025-03-31"):
    path = os.path.join(_store(spark, store, "backfill"), "daily_service_metrics")
    write_backfill(spark, data_dir, path, start, end)
    return read_daily_services(spark, path).filter(F.col("metric_date").between(date_lit(start), date_lit(end)))


def rollup_retention(spark, data_dir, store: str | None = None, months: int = 24):
    """Fill the daily metrics table for every day before AS_OF in one job,
    then empty the days older than the retention period."""
    path = os.path.join(_store(spark, store, "retention"), "daily_search_metrics")
    last = to_date(to_datetime(AS_OF)) - timedelta(days=1)
    stored_days.replace_days(rollups.daily_user_rollup(_log(spark, data_dir), None, last), path, "metric_date", last=last)
    stored_days.expire_days(spark, path, rollups.retention_cutoff(AS_OF, months))
    return read_daily_users(spark, path)


HOURLY_PARTIALS_SCHEMA = ("hour_bucket timestamp_ntz, service_name string, request_count bigint, latency_sum bigint, "
                          "latency_count bigint, error_count bigint, event_date date")


def hourly_service_rollup(spark, data_dir, store: str | None = None):
    path = os.path.join(_store(spark, store, "hourly"), "hourly_service_metrics")
    parts = rollups.hourly_service_partials(_log(spark, data_dir)).withColumn("event_date", F.to_date("hour_bucket"))
    stored_days.replace_days(parts, path, "event_date")
    return rollups.finish_hourly(stored_days.read_days(spark, path, HOURLY_PARTIALS_SCHEMA, "event_date"))


ARRIVALS_SCHEMA = HOURLY_PARTIALS_SCHEMA + ", merged_to timestamp_ntz"


def merge_arrivals(spark, raw: DataFrame, path: str, since, until) -> DataFrame:
    """Add the log rows that arrived in [since, until) to the stored hourly
    rollup, rewriting only the days they belong to; return those days' hours.

    Each stored day says up to which arrival it is complete, so repeating a
    merge, or resuming one that broke off, counts nothing twice.
    """
    sinks.ensure_checkpoint_dir(spark)
    arrivals = _arrivals(parse.time_window(raw, "observed_timestamp", since, until))
    merged = rollups.add_arrivals(sinks.read_stored(spark, path, ARRIVALS_SCHEMA), arrivals).checkpoint(eager=True)
    rows = merged.select(*rollups.HOURLY_STORED, ntz(until).alias("merged_to"), "event_date")
    sinks.replace_partitions(rows, path, "event_date")
    return merged


def merge_hourly_rollup(spark, data_dir, store: str | None = None, cutoff="2025-03-31 15:30:00"):
    """Merge the rows that arrived from ``cutoff`` on into the stored hourly
    rollup (filled with the earlier ones if there is none yet) and report the
    hours that changed."""
    path = os.path.join(_store(spark, store, "hourly-merge"), "hourly_service_metrics")
    raw = _raw(spark, data_dir)
    if not sinks.path_exists(spark, path):
        merge_arrivals(spark, raw, path, None, cutoff)
    newest = raw.agg(F.max("observed_timestamp")).first()[0] or to_datetime(cutoff)
    merged = merge_arrivals(spark, raw, path, cutoff, newest + timedelta(microseconds=1))
    changed = merged.filter("added_count > 0")
    mean = F.when(F.col("latency_count") > 0, F.col("latency_sum") / F.col("latency_count"))
    return changed.select("hour_bucket", "service_name",
                          (F.col("request_count") - F.col("added_count")).alias("previous_count"), "added_count",
                          "request_count", mean.alias("avg_latency_ms"), "error_count")


def refresh_stored_tables(spark, data_dir, store: str | None = None):
    """Write every stored request table from the whole log, then count the
    requests of each day in each of them, as stored, against the log."""
    root = _store(spark, store, "refresh")
    raw = _raw(spark, data_dir)
    ingest_request_log(spark, data_dir, root)
    log = read_all_requests(spark, root)
    span = raw.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                   F.max("observed_timestamp").alias("arrived")).first()
    first, last, arrived = (value or to_datetime(AS_OF) for value in span)
    prices = read_table(spark, data_dir, "pricing_config")
    # Stamped with the newest arrival, so that a rerun stores the same rows.
    user = rollups.daily_user_rollup(log, None, last, ingested_at=ntz(arrived))
    tables = [("user_rollup_requests", "daily_search_metrics", user, "metric_date", "total_requests"),
              ("service_rollup_requests", "daily_service_metrics",
               rollups.daily_service_rollup(log, prices, first, last), "metric_date", "total_requests"),
              ("hourly_rollup_requests", "hourly_service_metrics",
               rollups.hourly_service_partials(log).withColumn("event_date", F.to_date("hour_bucket")),
               "event_date", "request_count"),
              ("user_trend_requests", "daily_user_trends",
               rollups.daily_user_trends(log).withColumn("event_date", F.to_date("day_bucket")),
               "event_date", "request_count")]
    counts = raw.filter(parse.is_request()).groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("raw_requests"))
    for column, name in [("typed_requests", "request_log"), ("quarantined_requests", "request_quarantine")]:
        stored = stored_days.read_days(spark, os.path.join(root, name), "event_date date", "event_date")
        counts = counts.unionByName(stored.groupBy("event_date").agg(F.count(F.lit(1)).alias(column)),
                                    allowMissingColumns=True)
    for column, name, rows, day, requests in tables:
        path = os.path.join(root, name)
        stored_days.replace_days(rows, path, day)
        stored = stored_days.read_days(spark, path, sinks.schema_text(rows), day)
        counts = counts.unionByName(stored.groupBy(F.col(day).alias("event_date")).agg(F.sum(requests).alias(column)),
                                    allowMissingColumns=True)
    names = counts.columns[1:]
    days = counts.groupBy("event_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    whole = F.col("typed_requests") + F.col("quarantined_requests") == F.col("raw_requests")
    for column, *_ in tables:
        whole = whole & (F.col(column) == F.col("raw_requests"))
    return days.withColumn("balanced", whole)


def daily_user_trends(spark, data_dir, store: str | None = None):
    path = os.path.join(_store(spark, store, "daily-trends"), "daily_user_trends")
    rows = rollups.daily_user_trends(_log(spark, data_dir)).withColumn("event_date", F.to_date("day_bucket"))
    stored_days.replace_days(rows, path, "event_date")
    return stored_days.read_days(spark, path, sinks.schema_text(rows), "event_date").drop("event_date")


def _hourly(spark, data_dir):
    return rollups.hourly_metrics(parse.stable_requests(_req(spark, data_dir), AS_OF))


def hourly_metrics(spark, data_dir, store: str | None = None):
    path = os.path.join(_store(spark, store, "hourly-metrics"), "hourly_metrics")
    rows = _hourly(spark, data_dir).withColumn("event_date", F.to_date("hour_bucket"))
    sinks.replace_partitions(rows, path, "event_date")
    return spark.read.schema(rows.schema).parquet(path).drop("event_date")


def daily_service_summary(spark, data_dir, store: str | None = None):
    path = os.path.join(_store(spark, store, "daily-summary"), "daily_service_summary")
    rows = rollups.daily_service_summary(_hourly(spark, data_dir)).withColumn("event_date", F.to_date("day_bucket"))
    sinks.replace_partitions(rows, path, "event_date")
    return spark.read.schema(rows.schema).parquet(path).drop("event_date")


def weekly_summary(spark, data_dir):
    return rollups.weekly_summary(rollups.daily_service_summary(_hourly(spark, data_dir)))


def merge_pricing(spark, data_dir, store: str | None = None, incoming=None):
    """Merge incoming prices (default: the seed prices) into the pricing
    table and write it; prices already present are left as they are."""
    path = os.path.join(_store(spark, store, "pricing"), "pricing_config")
    current = sinks.read_stored(spark, path, rollups.PRICING_SCHEMA) if sinks.path_exists(spark, path) \
        else read_table(spark, data_dir, "pricing_config")
    new = spark.createDataFrame(incoming or rollups.SEED_PRICES, rollups.PRICING_SCHEMA)
    merged = rollups.merge_pricing(current, new)
    sinks.ensure_checkpoint_dir(spark)
    sinks.overwrite_table(merged.checkpoint(eager=True).coalesce(1), path)
    return sinks.read_stored(spark, path, rollups.PRICING_SCHEMA)


# Reports

def exec_kpis(spark, data_dir):
    return reports.exec_kpis(_req(spark, data_dir), AS_OF)


def health_score(spark, data_dir):
    req = _req(spark, data_dir)
    registry = traffic.service_registry(req, AS_OF)
    return reports.health_score(_summary(spark, data_dir), req, registry, job_health(spark, data_dir), AS_OF)


def exec_report(spark, data_dir):
    return reports.exec_report(_req(spark, data_dir), read_table(spark, data_dir, "check_results"),
                               read_table(spark, data_dir, "check_runs"))


REDACTED_COLUMNS = ["event_timestamp", "event_date", "service_name", "user_name", "role_name", "query_text",
                    "response_time_ms", "status_code", "result_limit", "request_id"]


def redact_request_log(spark, data_dir, store: str | None = None):
    """Write a shareable copy of the typed request table: query texts get the
    precise redaction and the raw payload is not carried."""
    root = _store(spark, store, "redacted")
    typed = ingest_request_log(spark, data_dir, root)
    shared = (privacy.redact_text_precise(typed, "query_text", "_redacted")
              .withColumn("query_text", F.col("_redacted")).select(*REDACTED_COLUMNS))
    path = os.path.join(root, "request_log_redacted")
    sinks.overwrite_table(sinks.by_partition(shared, "event_date", raw_rows=True), path, "event_date")
    return spark.read.parquet(path).select(*REDACTED_COLUMNS)


# Alert replays

def _req_all(spark, data_dir):
    return parse.parse_requests(_raw(spark, data_dir), as_of=None, defaults=True)


def alert_latency_p95(spark, data_dir):
    return alerts.alert_latency_p95(_log(spark, data_dir))


def alert_slow_count(spark, data_dir):
    return alerts.alert_slow_count(_req_all(spark, data_dir))


def alert_error_rate(spark, data_dir):
    return alerts.alert_error_rate(_req_all(spark, data_dir))


def alert_volume_ratio(spark, data_dir):
    return alerts.alert_volume_ratio(_log(spark, data_dir))


def alert_volume_cap(spark, data_dir):
    return alerts.alert_volume_cap(_req_all(spark, data_dir))


def alert_volume_contextual(spark, data_dir):
    return alerts.alert_volume_contextual(_log(spark, data_dir), sla.volume_baseline(_raw(spark, data_dir), AS_OF))


def alert_abuse_rate(spark, data_dir):
    return alerts.alert_abuse_rate(_log(spark, data_dir))


def alert_user_volume(spark, data_dir):
    return alerts.alert_user_volume(_req_all(spark, data_dir))


def alert_stale_index(spark, data_dir):
    return alerts.alert_stale_index(read_table(spark, data_dir, "freshness_log"))


def alert_job_stale(spark, data_dir):
    return alerts.alert_job_stale(_log(spark, data_dir),
                                  rollup_days=health.stored_days(read_table(spark, data_dir, "job_runs")))


def alert_check_failures(spark, data_dir):
    return alerts.alert_check_failures(_summary(spark, data_dir))


def alert_daily_cost(spark, data_dir):
    return alerts.alert_daily_cost(read_table(spark, data_dir, "warehouse_metering"))


def alert_no_events(spark, data_dir):
    return alerts.alert_no_events(_raw(spark, data_dir))


ALERT_STATE_SCHEMA = ("alert_name string, last_fired timestamp_ntz, last_resolved timestamp_ntz, "
                      "current_state string, fire_count bigint")


def alert_state(spark, data_dir, store: str | None = None, cooldown: int = 15):
    """Fold the alert signals into per-alert state; writes the state table
    and the list of delivered firings."""
    return _write_alert_state(spark, read_table(spark, data_dir, "alert_signals"),
                              _store(spark, store, "alert-state"), cooldown)


def _write_alert_state(spark, signals: DataFrame, root: str, cooldown: int) -> DataFrame:
    sinks.overwrite_table(state_ops.alert_deliveries(signals, cooldown), os.path.join(root, "alert_deliveries"))
    stored = spark.read.schema(state_ops.DELIVERY_SCHEMA).parquet(os.path.join(root, "alert_deliveries"))
    sinks.overwrite_table(state_ops.state_from_deliveries(stored), os.path.join(root, "alert_state"))
    return spark.read.schema(ALERT_STATE_SCHEMA).parquet(os.path.join(root, "alert_state"))


def alert_deliveries(spark, data_dir, cooldown: int = 15):
    """The delivered firings behind alert_state: one row per FIRE that the
    cooldown let through, with the RESOLVE that ended it."""
    return state_ops.alert_deliveries(read_table(spark, data_dir, "alert_signals"), cooldown)


SIGNAL_SCHEMA = "alert_name string, evaluated_at timestamp_ntz, action string"
ALERT_REQUEST_COLUMNS = ["event_timestamp", "service_name", "user_name", "role_name", "response_time_ms", "status_code"]


def evaluate_alerts(spark, data_dir, store: str | None = None, cooldown: int = 15):
    """Evaluate every alert rule at each of its ticks and fold the outcomes
    into the stored alert state. The log is parsed once, into the few columns
    that the rules read."""
    root = _store(spark, store, "evaluate-alerts")
    requests = _log(spark, data_dir).select(*ALERT_REQUEST_COLUMNS)
    sinks.overwrite_table(requests, os.path.join(root, "requests"))
    log = spark.read.schema(requests.schema).parquet(os.path.join(root, "requests"))
    req = log.fillna(-1, ["response_time_ms", "status_code"])
    raw = _raw(spark, data_dir)

    def every(minutes: int, start=alerts.REPLAY_START) -> alerts.Ticks:
        return alerts.Ticks(start, step=timedelta(minutes=minutes))

    hourly = every(60, "2025-01-01 01:00:00")
    days = health.stored_days(read_table(spark, data_dir, "job_runs"))
    baseline = sla.volume_baseline(raw, AS_OF)
    rules = {
        "latency_p95": (every(5), lambda t: alerts.alert_latency_p95(log, t)),
        "slow_count": (every(5), lambda t: alerts.alert_slow_count(req, t)),
        "error_rate": (every(5), lambda t: alerts.alert_error_rate(req, t)),
        "volume_ratio": (every(30), lambda t: alerts.alert_volume_ratio(log, t)),
        "volume_cap": (every(30), lambda t: alerts.alert_volume_cap(req, t)),
        "volume_contextual": (every(30), lambda t: alerts.alert_volume_contextual(log, baseline, t)),
        "abuse_rate": (every(2), lambda t: alerts.alert_abuse_rate(log, t)),
        "user_volume": (every(2), lambda t: alerts.alert_user_volume(req, t)),
        "stale_index": (every(10), lambda t: alerts.alert_stale_index(read_table(spark, data_dir, "freshness_log"), t)),
        "job_stale": (hourly, lambda t: alerts.alert_job_stale(log, t, rollup_days=days)),
        "check_failures": (hourly, lambda t: alerts.alert_check_failures(_summary(spark, data_dir), t)),
        "daily_cost": (hourly, lambda t: alerts.alert_daily_cost(read_table(spark, data_dir, "warehouse_metering"), t)),
        "no_events": (every(15, "2025-01-01 00:30:00"), lambda t: alerts.alert_no_events(raw, t)),
    }
    path = os.path.join(root, "alert_signals")
    for name, (ticks, rule) in rules.items():
        sinks.overwrite_table(alerts.tick_signals(rule(ticks), name, ticks).drop("alert_name"),
                              os.path.join(path, f"alert_name={name}"))
    return _write_alert_state(spark, sinks.read_stored(spark, path, SIGNAL_SCHEMA), root, cooldown)
