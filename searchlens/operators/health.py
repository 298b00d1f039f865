"""Data quality and pipeline health: completeness of the log, schema drift,
new fields, index freshness, job health and the data-check suite."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.numeric import pct, ratio_round, round_away
from searchlens.functions.timecols import add_months, hour_start, ntz, to_datetime, epoch_seconds
from searchlens.operators.parse import (DEFAULT_AS_OF, DEFAULT_LAYOUT, EventLayout, has_key, is_request,
                                        time_window)


def data_quality(raw: DataFrame, as_of=DEFAULT_AS_OF, layout: EventLayout = DEFAULT_LAYOUT,
                 lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """Hourly completeness of the whole log (every event kind): the share of
    request events and the requests lacking service, latency or status. A key
    holding JSON null counts as present; unparseable JSON holds nothing."""
    end = to_datetime(as_of)
    rows = time_window(raw, "timestamp", end - lookback, end).withColumn("_req", is_request(layout))
    req = F.col("_req")
    agg = (rows.groupBy(hour_start(F.col("timestamp")).alias("hour_bucket"))
               .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(req).alias("search_events"),
                    F.count_if(req & ~has_key(F.col("record_attributes"), layout.key("object.name")))
                     .alias("null_service_name"),
                    F.count_if(req & ~has_key(F.col("value"), layout.key("response_time_ms"))).alias("null_latency"),
                    F.count_if(req & ~has_key(F.col("value"), layout.key("response_status_code")))
                     .alias("null_status_code")))
    search = F.col("search_events")
    status = (F.when(F.col("null_service_name") * 100 > search * 5, "FAIL")
               .when(F.col("null_latency") * 100 > search * 10, "WARNING").otherwise("PASS"))
    return agg.select("hour_bucket", "total_events", "search_events",
                      pct(search, F.col("total_events")).alias("pct_valid_events"), "null_service_name",
                      "null_latency", "null_status_code", status.alias("data_quality_status"))


def expected_fields(layout: EventLayout = DEFAULT_LAYOUT) -> list[tuple[str, str, str]]:
    """(key, source column, expected type) of the seven fields every request
    event should carry."""
    attrs = [(layout.key(s), "record_attributes", "STRING")
             for s in ("object.name", "database.name", "schema.name", "user.name", "role.name")]
    values = [(layout.key(s), "value", "NUMBER") for s in ("response_time_ms", "response_status_code")]
    return attrs + values


def schema_drift(raw: DataFrame, as_of=DEFAULT_AS_OF, n: int = 100, layout: EventLayout = DEFAULT_LAYOUT,
                 lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Presence of the expected fields among the newest ``n`` request events
    of the window. The expected type is reported, not checked. An empty
    sample gives no rows."""
    end = to_datetime(as_of)
    sample = (time_window(raw, "timestamp", end - lookback, end).filter(is_request(layout))
              .orderBy(F.desc("timestamp")).limit(n))
    fields = expected_fields(layout)
    present = [F.count_if(has_key(F.col("record_attributes"), key) | has_key(F.col("value"), key)).alias(f"_f{i}")
               for i, (key, _, _) in enumerate(fields)]
    counts = sample.agg(F.count(F.lit(1)).alias("total_sampled"), *present)
    per_field = F.array(*[F.struct(F.lit(key).alias("field_path"), F.lit(kind).alias("expected_type"),
                                   F.col(f"_f{i}").alias("present_count"))
                          for i, (key, _, kind) in enumerate(fields)])
    rows = counts.filter(F.col("total_sampled") > 0).select("total_sampled", F.inline(per_field))
    share = pct(F.col("present_count"), F.col("total_sampled"))
    status = (F.when(F.col("presence_pct") == 0, "MISSING").when(F.col("presence_pct") < 50, "DEGRADED")
               .when(F.col("presence_pct") < 95, "PARTIAL").otherwise("HEALTHY"))
    return (rows.select("field_path", "expected_type", "present_count", "total_sampled", share.alias("presence_pct"))
                .withColumn("drift_status", status))


def new_event_fields(raw: DataFrame, as_of=DEFAULT_AS_OF, layout: EventLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Attribute keys seen on request events in the last day but not in the
    seven days before (both ends of that earlier span included)."""
    end = to_datetime(as_of)
    keys = (raw.filter(is_request(layout))
               .select("timestamp", F.explode(F.json_object_keys("record_attributes")).alias("new_field_name")))
    recent = time_window(keys, "timestamp", end - timedelta(days=1), end).select("new_field_name").distinct()
    earlier = (keys.filter((F.col("timestamp") >= ntz(end - timedelta(days=8)))
                           & (F.col("timestamp") <= ntz(end - timedelta(days=1))))
                   .select("new_field_name").distinct())
    return (recent.join(earlier, "new_field_name", "left_anti")
                  .select("new_field_name", F.lit("record_attributes").alias("source_column"),
                          ntz(end).alias("detected_at")))


def is_stale(state) -> "F.Column":
    """Indexing state other than exactly ACTIVE; a missing state is not stale."""
    return F.coalesce(state != "ACTIVE", F.lit(False))


def freshness_status(log: DataFrame) -> DataFrame:
    """The latest snapshot per service, FRESH or STALE.

    One aggregate per service takes the greatest (time, stale, ...) struct, so
    the newest time wins and, among rows at that time, a stale one."""
    best = F.max(F.struct(F.col("check_timestamp"), is_stale(F.col("indexing_state")).alias("stale"),
                          F.col("target_lag"), F.col("indexing_state")))
    latest = log.groupBy("service_name").agg(best.alias("_l"))
    return latest.select(F.col("_l.check_timestamp").alias("check_timestamp"), "service_name",
                         F.col("_l.target_lag").alias("target_lag"), F.col("_l.indexing_state").alias("indexing_state"),
                         F.when(F.col("_l.stale"), "STALE").otherwise("FRESH").alias("freshness_status"))


def hours_between(start, end):
    """Hour boundaries crossed from ``start`` to ``end``."""
    return F.floor(epoch_seconds(end) / 3600).cast("long") - F.floor(epoch_seconds(start) / 3600).cast("long")


def stored_days(runs: DataFrame) -> DataFrame:
    """The days that successful rollup runs have stored, and when."""
    return (runs.filter((F.col("job_name") == "daily_rollup") & (F.col("status") == "SUCCEEDED")
                        & (F.col("rows_written") > 0)).select("metric_date", "completed_at"))


def consumed_position(runs: DataFrame):
    """The arrival time up to which the event stream is consumed, or None."""
    done = runs.filter((F.col("job_name") == "event_stream") & (F.col("status") == "SUCCEEDED"))
    return done.agg(F.max("consumed_to")).first()[0]


def pipeline_health(rollup: DataFrame, req_log: DataFrame, as_of=DEFAULT_AS_OF, consumed_to=None,
                    arrival: str = "event_timestamp", stream_interval: timedelta = timedelta(hours=1),
                    rollup_stale_hours: int = 26, rollup_critical_hours: int = 48,
                    event_warning_hours: int = 1, event_critical_hours: int = 2) -> DataFrame:
    """Three health rows: the daily rollup's age, the last event's age and
    whether requests are waiting that the event stream should have consumed.

    ``rollup`` holds the stored days (``metric_date``); ``consumed_to`` is the
    arrival time the stream consumer has reached (None: nothing consumed) and
    ``arrival`` the column compared with it. Requests that arrived within the
    last ``stream_interval`` are left to the consumer's next run. A missing
    rollup or log reads CRITICAL.
    """
    end = to_datetime(as_of)
    last_rollup = rollup.agg(F.max("metric_date").alias("_d")).select(
        F.lit("DAILY_AGGREGATION").alias("check_name"), F.col("_d").cast("timestamp_ntz").alias("last_success_date"))
    age = hours_between(F.col("last_success_date"), ntz(end))
    rollup_row = last_rollup.select("check_name", "last_success_date", age.alias("hours_since_last_run"),
                                    F.when(F.col("last_success_date").isNull(), "CRITICAL")
                                     .when(age > rollup_critical_hours, "CRITICAL")
                                     .when(age > rollup_stale_hours, "STALE").otherwise("HEALTHY")
                                     .alias("pipeline_status"))
    seen = req_log.filter(F.col("event_timestamp") < ntz(end))
    last_event = seen.agg(F.max("event_timestamp").alias("last_success_date"))
    ev_age = hours_between(F.col("last_success_date"), ntz(end))
    event_row = last_event.select(F.lit("EVENT_INGESTION").alias("check_name"), "last_success_date",
                                  ev_age.alias("hours_since_last_run"),
                                  F.when(F.col("last_success_date").isNull(), "CRITICAL")
                                   .when(ev_age > event_critical_hours, "CRITICAL")
                                   .when(ev_age > event_warning_hours, "WARNING").otherwise("HEALTHY")
                                   .alias("pipeline_status"))
    pending = seen.filter(F.col(arrival) < ntz(end - stream_interval))
    if consumed_to is not None:
        pending = pending.filter(F.col(arrival) > ntz(consumed_to))
    stream_row = pending.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit("EVENT_STREAM").alias("check_name"),
        (ntz(consumed_to) if consumed_to is not None else F.lit(None).cast("timestamp_ntz")).alias("last_success_date"),
        F.lit(None).cast("long").alias("hours_since_last_run"),
        F.when(F.col("_n") > 0, "PENDING_DATA").otherwise("CAUGHT_UP").alias("pipeline_status"))
    return rollup_row.unionByName(event_row).unionByName(stream_row)


def check_run_summary(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Per check run: totals from its results (an undecided check counts as
    failed), pass rate and overall status; the run's own totals are ignored."""
    per_run = (results.groupBy(F.col("test_suite_run_id").alias("suite_run_id"))
                      .agg(F.count(F.lit(1)).alias("_total"), F.count_if(F.col("passed")).alias("_passed")))
    out = runs.select("suite_run_id", "started_at", "completed_at", "run_duration_sec", "triggered_by",
                      "trigger_type").join(per_run, "suite_run_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast("long"))
    passed = F.coalesce(F.col("_passed"), F.lit(0).cast("long"))
    failed = total - passed
    return out.select("suite_run_id", "started_at", "completed_at", total.alias("total_tests"),
                      passed.alias("passed_tests"), failed.alias("failed_tests"),
                      ratio_round(passed * 100, total, 1).alias("pass_rate_pct"),
                      F.when(failed == 0, "ALL_PASSED").otherwise("HAS_FAILURES").alias("overall_status"),
                      "run_duration_sec", "triggered_by", "trigger_type")


def latest_run(runs: DataFrame) -> DataFrame:
    """The most recently started run (ties: greatest id); a top-1, not a sort."""
    return runs.orderBy(F.desc("started_at"), F.desc("suite_run_id")).limit(1)


def latest_check_failures(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Checks that failed (passed = false) in the most recently started run."""
    latest = latest_run(runs).select(F.col("suite_run_id").alias("test_suite_run_id"))
    return (results.filter(F.col("passed") == F.lit(False))
                   .join(F.broadcast(latest), "test_suite_run_id", "left_semi")
                   .select("test_run_id", "test_category", "test_id", "test_name", "test_description",
                           "expected_result", "actual_result", "execution_time_ms", "executed_at"))


def check_trend(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily trend of check runs over the last month."""
    end = to_datetime(as_of)
    rows = time_window(summary, "started_at", add_months(end, -1), end)
    return (rows.groupBy(F.to_date("started_at").alias("test_date"))
                .agg(F.count(F.lit(1)).alias("runs_per_day"), F.avg("pass_rate_pct").alias("_avg"),
                     F.min("pass_rate_pct").alias("min_pass_rate"),
                     F.count_if(F.col("overall_status") == "HAS_FAILURES").alias("failed_runs"),
                     F.sum("run_duration_sec").alias("_ds"), F.count("run_duration_sec").alias("_dn"))
                .select("test_date", "runs_per_day", round_away(F.col("_avg"), 1).alias("avg_pass_rate"),
                        "min_pass_rate", "failed_runs", ratio_round(F.col("_ds"), F.col("_dn"), 0).alias("avg_duration_sec")))
