"""Streaming consumers equal the batch results after a restart and a late
file. The arrival split of the log below is made up for the test."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlens.operators import parse, rollups
from searchlens.plans import jobs
from searchlens.sources.tables import read_table
from searchlens.streaming import consumers
import events
from compare import normalize


def split_log(spark, data_dir, parts):
    """Copy the log into ``parts`` arrival-ordered files in a new folder."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    log_dir = os.path.join(root, "obs_events.parquet")
    raw = read_table(spark, data_dir, "obs_events")
    ranked = raw.withColumn("_p", F.ntile(parts).over(Window.orderBy("observed_timestamp", "timestamp")))
    chunks = [ranked.filter(F.col("_p") == i + 1).drop("_p") for i in range(parts)]
    return root, log_dir, chunks


def test_request_check_and_rollups_survive_restart(spark, sf001):
    root, log_dir, chunks = split_log(spark, sf001, 3)
    store = tempfile.mkdtemp(prefix="stream-store-")
    chunks[0].coalesce(1).write.mode("append").parquet(log_dir)
    consumers.consume_request_counts(spark, root, store)
    consumers.consume_rollups(spark, root, store)
    for chunk in chunks[1:]:
        chunk.coalesce(1).write.mode("append").parquet(log_dir)
    consumers.consume_request_counts(spark, root, store, max_files_per_trigger=1)
    consumers.consume_rollups(spark, root, store, max_files_per_trigger=1)
    consumers.consume_request_counts(spark, root, store)

    log = parse.request_log(read_table(spark, sf001, "obs_events"))
    totals = consumers.request_check_totals(spark, store).first()
    assert totals.new_event_count == log.count()
    assert totals.error_count == log.filter(F.col("status_code").isNotNull() & (F.col("status_code") != 200)).count()
    assert totals.high_latency_count == log.filter(F.col("response_time_ms") > 3000).count()
    streamed = consumers.stored_hourly_rollup(spark, store).collect()
    assert normalize(streamed) == normalize(rollups.hourly_service_rollup(log).collect())
    daily = spark.read.parquet(os.path.join(store, "daily_user_trends")).drop("event_date")
    assert normalize(daily.select(*rollups.daily_user_trends(log).columns).collect()) == normalize(
        rollups.daily_user_trends(log).collect())
    per_hour = spark.read.parquet(os.path.join(store, "hourly_metrics")).drop("event_date")
    defaults = {"response_time_ms": -1, "status_code": -1, "query_text": parse.NULL_QUERY}
    batch = rollups.hourly_metrics(log.fillna(defaults))
    assert normalize(per_hour.select(*batch.columns).collect()) == normalize(batch.collect())


def test_streamed_metrics_equal_the_scheduled_jobs_on_the_last_day(spark, sf001):
    store = tempfile.mkdtemp(prefix="stream-store-")
    consumers.stream_rollups(spark, sf001, store)
    for name, job in [("hourly_metrics", jobs.hourly_metrics), ("daily_service_summary", jobs.daily_service_summary)]:
        batch = job(spark, sf001)
        day = F.to_date(batch.columns[0]) == F.lit("2025-03-31").cast("date")
        streamed = spark.read.parquet(os.path.join(store, name)).select(*batch.columns)
        expected = normalize(batch.filter(day).collect())
        assert expected and normalize(streamed.filter(day).collect()) == expected


def test_streamed_alert_state_equals_batch_fold(spark, sf001):
    from searchlens.operators import alert_state
    store = tempfile.mkdtemp(prefix="stream-state-")
    root = tempfile.mkdtemp(prefix="signals-")
    signals_dir = os.path.join(root, "alert_signals.parquet")
    signals = read_table(spark, sf001, "alert_signals")
    # Made-up arrival split: the signals arrive in two time-ordered files.
    cut = signals.agg(F.expr("percentile(unix_micros(cast(evaluated_at as timestamp)), 0.5)")).first()[0]
    micros = F.expr("unix_micros(cast(evaluated_at as timestamp))")
    signals.filter(micros <= cut).coalesce(1).write.parquet(signals_dir)
    consumers.consume_alert_signals(spark, signals_dir, store)
    signals.filter(micros > cut).coalesce(1).write.mode("append").parquet(signals_dir)
    consumers.consume_alert_signals(spark, signals_dir, store)
    streamed = consumers.current_alert_state(spark, store).collect()
    assert normalize(streamed) == normalize(alert_state.alert_state(signals).collect())


def test_continuous_trigger_keeps_running_until_stopped(spark, sf001):
    store = tempfile.mkdtemp(prefix="stream-cont-")
    query = consumers.consume_request_counts(spark, sf001, store, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    totals = consumers.request_check_totals(spark, store).first()
    assert totals.new_event_count == parse.request_log(read_table(spark, sf001, "obs_events")).count()


def test_streamed_rule_state_equals_batch_fold_of_its_evaluations(spark, sf001):
    from searchlens.operators import alert_state
    store = tempfile.mkdtemp(prefix="stream-rules-")
    consumers.consume_alerts(spark, sf001, store)
    evaluations = consumers.stored_firings(spark, store).select("alert_name", "evaluated_at", "action")
    assert evaluations.filter(F.col("action") == "RESOLVE").count() > 0
    streamed = consumers.current_alert_state(spark, store).collect()
    assert normalize(streamed) == normalize(alert_state.alert_state(evaluations).collect())


def test_volume_rules_fire_in_every_hour_above_their_limit(spark):
    # Made-up requests: one busy user for 50 minutes, others now and then, and a late end that closes all windows.
    start = datetime(2025, 3, 31, 10, 7)
    rows = [events.request(start + timedelta(minutes=i), user="busy") for i in range(50)]
    rows += [events.request(start + timedelta(minutes=7 * i), user=f"user_{i}") for i in range(20)]
    times = [(r[0], json.loads(r[3])["obs.user.name"]) for r in rows]
    root, store = tempfile.mkdtemp(prefix="volume-src-"), tempfile.mkdtemp(prefix="volume-store-")
    end = [events.request("2025-04-01 00:00:00", user="end")]
    events.raw_log(spark, rows + end).coalesce(1).write.parquet(os.path.join(root, "obs_events.parquet"))
    consumers.consume_alerts(spark, root, store, volume_limit=30, user_limit=25)

    def above(limit, step, user=None):
        """Ends of the hours, ``step`` minutes apart, with more requests than the limit."""
        ends = [datetime(2025, 3, 31, 9) + timedelta(minutes=step * i) for i in range(600 // step)]
        return [e for e in ends if sum(e - timedelta(hours=1) <= t < e and user in (None, u) for t, u in times) > limit]

    fired = consumers.stored_firings(spark, store).filter("action = 'FIRE'").collect()
    assert sorted(r.evaluated_at for r in fired if r.alert_name == "volume_cap") == above(30, 30) != []
    busy = sorted((r.evaluated_at, r.alert_key) for r in fired if r.alert_name == "user_volume")
    assert busy == [(e, "busy") for e in above(25, 2, "busy")] != []


def test_user_hours_add_up_over_batches_and_leave_out_late_requests(spark):
    # Made-up requests of two users in three arriving files; the last file brings some that are too late.
    root, store = tempfile.mkdtemp(prefix="hours-src-"), tempfile.mkdtemp(prefix="hours-store-")
    start = datetime(2025, 3, 31, 10)
    arrivals = [[(start + timedelta(seconds=40 * i), "ann") for i in range(60)] + [(start, "bob")],
                [(start + timedelta(seconds=40 * i), "ann") for i in range(60, 90)] + [(start + timedelta(minutes=90), "bob")],
                [(start + timedelta(minutes=20), "ann")] * 9 + [(start + timedelta(hours=5), None)]]
    for rows in arrivals:
        log = events.raw_log(spark, [events.request(t, user=user) for t, user in rows])
        log.coalesce(1).write.mode("append").parquet(os.path.join(root, "obs_events.parquet"))
        consumers.consume_alerts(spark, root, store, user_limit=45)
    times = [t for rows in arrivals[:2] for t, user in rows if user == "ann"]
    ends = [start + timedelta(minutes=2 * i) for i in range(120)]
    counts = {e: sum(e - timedelta(hours=1) <= t < e for t in times) for e in ends}
    fired = consumers.stored_firings(spark, store).filter("alert_name = 'user_volume'").collect()
    assert sorted((r.evaluated_at, r.observed) for r in fired) == [(e, n) for e, n in counts.items() if n > 45] != []


def test_rare_users_take_little_room_in_the_store(spark):
    # Made-up requests, each of another user.
    root, store = tempfile.mkdtemp(prefix="users-src-"), tempfile.mkdtemp(prefix="users-store-")
    start = datetime(2025, 3, 31)
    rows = [events.request(start + timedelta(seconds=5 * i), user=f"user_{i}") for i in range(5_000)]
    events.raw_log(spark, rows).coalesce(1).write.parquet(os.path.join(root, "obs_events.parquet"))
    consumers.consume_alerts(spark, root, store)
    size = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(store) for f in files)
    assert size < 200 * len(rows)
