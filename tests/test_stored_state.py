"""Jobs whose result rests on stored state: merges, alert state, job runs and
the demand forecast. Hand-built rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from searchlens.operators import alert_state, alerts, demand, health
from searchlens.plans import jobs
from searchlens.sources.tables import SCHEMAS
from compare import normalize
from events import raw_log, request


def _run(name, completed, status="SUCCEEDED", day=None, rows=None, consumed=None):
    done = datetime.fromisoformat(completed)
    return (f"{name}-{completed}", name, done, done, status, day, rows, consumed)


def test_merging_arrivals_equals_the_whole_log_and_repeats_change_nothing(spark, sf001, tmp_path):
    store = str(tmp_path)
    first = jobs.merge_hourly_rollup(spark, sf001, store)
    assert first.count() > 0
    whole = normalize(jobs.hourly_service_rollup(spark, sf001).collect())

    def stored():
        table = spark.read.schema(jobs.ARRIVALS_SCHEMA).parquet(f"{store}/hourly_service_metrics")
        return normalize(jobs.rollups.finish_hourly(table).collect())

    assert stored() == whole
    assert jobs.merge_hourly_rollup(spark, sf001, store).count() == 0
    assert stored() == whole


def test_job_health_follows_the_run_history(spark):
    log = jobs._arrivals(raw_log(spark, [request("2025-03-31 22:30:00")]))

    def status(*runs):
        runs = spark.createDataFrame(list(runs), SCHEMAS["job_runs"])
        rows = health.pipeline_health(health.stored_days(runs), log, jobs.AS_OF, health.consumed_position(runs),
                                      arrival="observed_timestamp").collect()
        return {r.check_name: r.pipeline_status for r in rows}

    good = status(_run("daily_rollup", "2025-04-01 00:00:00", day=date(2025, 3, 31), rows=5),
                  _run("event_stream", "2025-03-31 23:00:00", consumed=datetime(2025, 3, 31, 22, 59)))
    assert good["DAILY_AGGREGATION"] == "HEALTHY" and good["EVENT_STREAM"] == "CAUGHT_UP"
    missed = status(_run("daily_rollup", "2025-03-28 02:20:00", day=date(2025, 3, 27), rows=5),
                    _run("daily_rollup", "2025-03-31 02:20:00", "FAILED", date(2025, 3, 30)),
                    _run("event_stream", "2025-03-31 21:00:00", consumed=datetime(2025, 3, 31, 20, 59)))
    assert missed["DAILY_AGGREGATION"] == "CRITICAL" and missed["EVENT_STREAM"] == "PENDING_DATA"


def test_a_missed_rollup_fires_until_it_is_caught_up(spark):
    log = raw_log(spark, [request(datetime(2025, 1, 1) + timedelta(hours=h)) for h in range(24 * 6)])
    days = spark.createDataFrame([(date(2025, 1, 1), datetime(2025, 1, 2, 2, 15)),
                                  (date(2025, 1, 4), datetime(2025, 1, 5, 9, 30))],
                                 "metric_date date, completed_at timestamp_ntz")
    ticks = alerts.Ticks("2025-01-02 03:00:00", "2025-01-05 12:00:00", timedelta(hours=1))
    fired = alerts.alert_job_stale(jobs._arrivals(log), ticks, rollup_days=days)
    assert {r.alert_key for r in fired.collect()} == {"DAILY_AGGREGATION"}
    at = sorted(r.evaluated_at for r in fired.collect())
    assert at[0] == datetime(2025, 1, 4, 1) and at[-1] == datetime(2025, 1, 5, 9)
    nightly = spark.createDataFrame([(date(2025, 1, d), datetime(2025, 1, d + 1, 2, 15)) for d in range(1, 5)],
                                    "metric_date date, completed_at timestamp_ntz")
    assert alerts.alert_job_stale(jobs._arrivals(log), ticks, rollup_days=nightly).isEmpty()


def test_alert_state_follows_the_rules(spark, sf001):
    found = {r.alert_name: r for r in jobs.evaluate_alerts(spark, sf001).collect()}
    replays = {"error_rate": (jobs.alert_error_rate, 5), "stale_index": (jobs.alert_stale_index, 10),
               "job_stale": (jobs.alert_job_stale, 60), "volume_ratio": (jobs.alert_volume_ratio, 30)}
    for name, (replay, minutes) in replays.items():
        fired = {r.evaluated_at for r in replay(spark, sf001).select("evaluated_at").distinct().collect()}
        tick = datetime(2025, 1, 1, 1) if name == "job_stale" else datetime(2025, 1, 1)
        state = alert_state.AlertState()
        while tick <= datetime(2025, 4, 1):
            alert_state.step(state, tick, "FIRE" if tick in fired else "RESOLVE")
            tick += timedelta(minutes=minutes)
        assert (name in found) == bool(state.fire_count), name
        if name in found:
            row = found[name]
            assert (row.fire_count, row.current_state, row.last_fired, row.last_resolved) == (
                state.fire_count, state.current_state, state.last_fired, state.last_resolved), name


def test_the_forecast_beats_the_mean_and_ignores_held_out_days(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.forecast_service_demand(spark, folder).collect()
    daily = demand.daily_demand(jobs._req(spark, folder, None))
    past = daily.filter(F.col("usage_date") < F.lit(date(2025, 3, 18)))
    first = past.agg(F.min("usage_date")).first()[0]
    span = (date(2025, 3, 18) - first).days
    means = {r[0]: r[1] / span for r in past.groupBy("service_name").agg(F.sum("requests")).collect()}
    assert len(rows) == 14 * len(means)
    error = sum(abs(r.actual_requests - r.predicted_requests) for r in rows)
    assert error < sum(abs(r.actual_requests - means[r.service_name]) for r in rows)
    alone = demand.forecast_demand(past, date(2025, 3, 18), 14).collect()
    assert {(r[0], r[1]): r[2] for r in alone} == {(r[0], r[1]): r.predicted_requests for r in rows}
