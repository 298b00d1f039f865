"""Scheduled and occasional runs over the stored tables: the dashboard as of
any moment, repair of the daily rollup, erasure of a user.

Like the jobs in ``plans.jobs`` they take a session and the folder of the
input tables, and keep what they store under ``store``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.timecols import add_months, ntz, to_date, to_datetime
from searchlens.operators import cost, health, parse, privacy, quality, reports, rollups, sla, traffic
from searchlens.plans import jobs
from searchlens.sinks import days as stored_days
from searchlens.sinks import tables as sinks
from searchlens.sources.tables import SCHEMAS, read_table


# The dashboard

def dashboard_tables(spark: SparkSession, data_dir: str, requests: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """Every dashboard table as it stood at ``as_of``. ``requests`` is the typed
    request view of the three months before it."""
    raw = read_table(spark, data_dir, "obs_events")
    metering = read_table(spark, data_dir, "warehouse_metering")
    slas = read_table(spark, data_dir, "sla_definitions").filter(F.col("snapshot_at") <= ntz(as_of))
    freshness = read_table(spark, data_dir, "freshness_log").filter(F.col("check_timestamp") <= ntz(as_of))

    def since(start: datetime) -> DataFrame:
        return parse.time_window(requests, "event_timestamp", start, as_of)

    hour, day, week, month = (since(as_of - timedelta(hours=h)) for h in (1, 24, 7 * 24, 30 * 24))
    calendar_month = since(add_months(as_of, -1))
    return {
        "exec_kpis": reports.exec_kpis(week, as_of),
        "service_registry": traffic.service_registry(month, as_of),
        "volume_anomalies": sla.volume_anomalies(month, as_of),
        "latency_analysis": traffic.latency_analysis(week),
        "sla_compliance": sla.sla_compliance(hour, slas, as_of),
        "abuse_detection": quality.abuse_detection(hour, as_of),
        "frustration_signals": quality.frustration_signals(day, as_of),
        "query_quality": quality.query_quality(week),
        "compute_cost_attribution": cost.compute_cost_attribution(calendar_month, metering, as_of),
        "compute_costs": cost.compute_costs(metering, read_table(spark, data_dir, "pricing_config"), as_of),
        "adoption_trend": traffic.adoption_trend(requests),
        "volume_forecast": sla.volume_forecast(requests, as_of),
        "tenant_metrics": traffic.tenant_metrics(calendar_month),
        "pii_audit": privacy.pii_audit(week),
        "schema_drift": health.schema_drift(raw, as_of),
        "data_quality": health.data_quality(raw, as_of),
        "freshness_status": health.freshness_status(freshness),
    }


def refresh_dashboard(spark: SparkSession, data_dir: str, store: str | None = None,
                      as_of="2025-03-17 08:00:00") -> DataFrame:
    """Store every dashboard table for one moment, past moments included, and
    count the stored rows.

    Each table keeps its moments apart in the column ``as_of``, so a rerun
    replaces the rows of its own moment only. The log's payloads are parsed
    once, into the request view that the tables share.
    """
    moment = to_datetime(as_of)
    root = store or sinks.run_folder(spark, "dashboard")
    raw = read_table(spark, data_dir, "obs_events")
    view = parse.parse_requests(raw, moment, moment - add_months(moment, -3)).drop("raw_event")
    shared = sinks.run_folder(spark, "dashboard-requests")
    sinks.overwrite_table(view, shared)
    requests = spark.read.schema(view.schema).parquet(shared)
    counts = []
    for name, rows in dashboard_tables(spark, data_dir, requests, moment).items():
        path = os.path.join(root, name, f"as_of={moment:%Y-%m-%dT%H-%M-%S}")
        sinks.overwrite_table(rows, path)
        counts.append(spark.read.schema(rows.schema).parquet(path)
                      .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for one in counts[1:]:
        result = result.unionByName(one)
    return result


# Repair of the daily rollup

def incomplete_days(events: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """The days before ``as_of`` whose stored rollup lacks request events that
    have arrived by now.

    A day is held by its rollup run that succeeded last. That run stored the
    events that had arrived when it started, or none if it wrote no rows.
    """
    done = runs.filter((F.col("job_name") == "daily_rollup") & (F.col("status") == "SUCCEEDED")
                       & (F.col("completed_at") <= ntz(as_of)))
    newest = F.max(F.struct("completed_at", "run_id", "started_at", "rows_written"))
    valid = (done.groupBy("metric_date").agg(newest.alias("_run"))
                 .select("metric_date", F.col("_run.started_at").alias("last_run_at"),
                         F.when(F.col("_run.rows_written") > 0, F.col("_run.started_at")).alias("_stored_to")))
    arrived = (events.filter((F.col("timestamp") < ntz(to_date(as_of))) & (F.col("observed_timestamp") <= ntz(as_of)))
                     .filter(parse.is_request())
                     .select(F.to_date("timestamp").alias("metric_date"), "observed_timestamp"))
    # One row per day of history, so the runs are small.
    counts = (arrived.join(F.broadcast(valid), "metric_date", "left").groupBy("metric_date", "last_run_at")
                     .agg(F.count_if(F.col("observed_timestamp") <= F.col("_stored_to")).alias("stored_requests"),
                          F.count(F.lit(1)).alias("current_requests")))
    return (counts.withColumn("missing_requests", F.col("current_requests") - F.col("stored_requests"))
                  .filter("missing_requests > 0"))


def repair_daily_rollup(spark: SparkSession, data_dir: str, store: str | None = None, as_of=jobs.AS_OF) -> DataFrame:
    """Rebuild the stored daily rollup of exactly the days that are missing or
    lack late requests, and report them.

    The rebuilds are added to the run history kept in ``store``, so a second
    repair finds nothing. A repair that breaks off before that is repeated.
    """
    root = store or sinks.run_folder(spark, "rollup-repair")
    history, path = os.path.join(root, "job_runs"), os.path.join(root, "daily_search_metrics")
    runs = read_table(spark, data_dir, "job_runs").unionByName(sinks.read_stored(spark, history, SCHEMAS["job_runs"]))
    raw = read_table(spark, data_dir, "obs_events")
    found = incomplete_days(raw, runs, as_of)
    report = sinks.run_folder(spark, "rollup-repairs")
    sinks.overwrite_table(found, report)
    repaired = spark.read.schema(found.schema).parquet(report)
    listed = [r["metric_date"] for r in repaired.select("metric_date").collect()]  # one per day of history at most
    if listed:
        arrived = raw.filter((F.col("observed_timestamp") <= ntz(as_of)) & F.to_date("timestamp").isin(listed))
        rows = rollups.daily_user_rollup(parse.request_log(arrived), None, max(listed))
        stored_days.replace_listed_days(rows, path, "metric_date", listed)
        written = (jobs.read_daily_users(spark, path).filter(F.col("metric_date").isin(listed))
                   .groupBy("metric_date").agg(F.count(F.lit(1)).alias("rows_written")))
        sinks.append_rows(written.select(
            F.concat(F.lit("repair-"), F.uuid()).alias("run_id"), F.lit("daily_rollup").alias("job_name"),
            ntz(as_of).alias("started_at"), ntz(as_of).alias("completed_at"), F.lit("SUCCEEDED").alias("status"),
            "metric_date", "rows_written", F.lit(None).cast("timestamp_ntz").alias("consumed_to")).coalesce(1), history)
    return repaired


# Erasure of a user

def _at_once(tasks: list[Callable]) -> list:
    """The results of independent jobs, run at the same time: the cores that
    one leaves idle, as in its last tasks, work for the others."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(task)) for task in tasks]]


def _fill_user_tables(spark: SparkSession, data_dir: str, root: str) -> None:
    """Store every table that names users, from the whole log, unless it is stored already."""
    def fill(name: str, rows: Callable[[], DataFrame], day: str, raw_rows: bool) -> None:
        if not sinks.path_exists(spark, os.path.join(root, name)):
            stored_days.replace_days(rows(), os.path.join(root, name), day, raw_rows=raw_rows)

    def ingest() -> None:
        if not sinks.path_exists(spark, os.path.join(root, "request_quarantine")):
            jobs.ingest_request_log(spark, data_dir, root)

    def copy(name: str, moment: str) -> None:
        fill(name, lambda: read_table(spark, data_dir, name).withColumn("event_date", F.to_date(moment)), "event_date", True)

    _at_once([ingest, lambda: copy("obs_events", "timestamp"), lambda: copy("access_log", "query_start_time")])
    log = jobs.read_all_requests(spark, root)
    last = datetime(9999, 12, 30)
    _at_once([lambda: fill("daily_search_metrics", lambda: rollups.daily_user_rollup(log, None, last), "metric_date", False),
              lambda: fill("daily_user_trends", lambda: rollups.daily_user_trends(log).withColumn(
                  "event_date", F.to_date("day_bucket")), "event_date", False)])


TRENDS_SCHEMA = ("day_bucket timestamp_ntz, service_name string, user_name string, request_count bigint, "
                 "avg_latency_ms double, max_latency_ms bigint, error_count bigint, event_date date")


def erase_user(spark: SparkSession, data_dir: str, store: str | None = None,
               user_name: str = "SVC_CATALOG_SYNC") -> DataFrame:
    """Remove one person's rows from the log and from every stored table that
    names users; report the rows before, removed and left.

    Names are compared without regard to letter case. The input files stay as
    they are: ``store`` holds the cleaned copies, filled from the inputs if it
    is new. Only days with rows of the person are rewritten, and a second
    erasure removes nothing. The replaced files still hold the rows; clear them
    as described in ``sinks.days`` to complete the erasure.
    """
    root = store or sinks.run_folder(spark, "erase-user")
    _fill_user_tables(spark, data_dir, root)
    named, logged = F.col("user_name"), parse.attribute("record_attributes", "user.name")
    tables: list[tuple[str, str, str, str, Column, bool]] = [
        ("obs_events", "obs_events", SCHEMAS["obs_events"] + ", event_date date", "event_date", logged, True),
        ("access_log", "access_log", SCHEMAS["access_log"] + ", event_date date", "event_date", named, True),
        ("typed_requests", "request_log", jobs.INGEST_SCHEMA, "event_date", named, True),
        ("quarantine", "request_quarantine", jobs.QUARANTINE_SCHEMA, "event_date", logged, True),
        ("daily_user_rollup", "daily_search_metrics", jobs.DAILY_USER_SCHEMA, "metric_date", named, False),
        ("daily_user_trends", "daily_user_trends", TRENDS_SCHEMA, "event_date", named, False)]

    def erase(label: str, name: str, schema: str, day: str, user: Column, raw_rows: bool) -> tuple[str, int, int, int]:
        path = os.path.join(root, name)
        stored = stored_days.read_days(spark, path, schema, day)
        theirs = F.coalesce(F.lower(user) == F.lower(F.lit(user_name)), F.lit(False))
        per_day = stored.groupBy(day).agg(F.count(F.lit(1)).alias("n"), F.count_if(theirs).alias("theirs")).collect()
        touched = [r[day] for r in per_day if r["theirs"]]
        if touched:
            stored_days.replace_listed_days(stored.filter(~theirs), path, day, touched, raw_rows)
        left = stored_days.read_days(spark, path, schema, day).count()
        before = sum(r["n"] for r in per_day)
        return label, before, before - left, left

    report = _at_once([partial(erase, *table) for table in tables])
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
