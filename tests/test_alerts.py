"""Alert rules against brute force over every tick, and the cooldown fold.
All signals and events are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.operators import alert_state, alerts, parse
from events import raw_log, request

START = datetime(2025, 3, 31, 0, 0)


def signals_frame(spark, rows):
    return spark.createDataFrame(rows, "alert_name string, evaluated_at timestamp_ntz, action string")


def test_cooldown_delivers_every_fifteen_minutes(spark):
    rows = [("a", START + timedelta(minutes=m), "FIRE") for m in (0, 10, 15, 20, 29, 30)]
    delivered = alert_state.alert_deliveries(signals_frame(spark, rows)).orderBy("fired_at").collect()
    assert [r.fired_at.minute for r in delivered] == [0, 15, 30]
    state = alert_state.alert_state(signals_frame(spark, rows)).first()
    assert (state.fire_count, state.current_state, state.last_resolved) == (3, "FIRING", None)


def test_resolve_keeps_cooldown_and_fire_sorts_before_resolve(spark):
    t = START
    rows = [("a", t, "RESOLVE"), ("a", t, "FIRE"), ("a", t + timedelta(minutes=5), "RESOLVE"),
            ("a", t + timedelta(minutes=10), "FIRE"), ("a", t + timedelta(minutes=11), "RESOLVE"),
            ("b", t, "RESOLVE")]
    state = {r.alert_name: r for r in alert_state.alert_state(signals_frame(spark, rows)).collect()}
    assert set(state) == {"a"}
    a = state["a"]
    # FIRE sorts before RESOLVE at the same time, so the RESOLVE at t ends it.
    assert (a.fire_count, a.current_state, a.last_fired, a.last_resolved) == (1, "RESOLVED", t, t)


def brute_state(rows, cooldown=15):
    out = {}
    order = sorted(rows, key=lambda r: (r[0], r[1], 0 if r[2] == "FIRE" else 1))
    for name, ts, action in order:
        st = out.setdefault(name, alert_state.AlertState())
        alert_state.step(st, ts, action, cooldown)
    return {k: (v.fire_count, v.current_state, v.last_fired, v.last_resolved) for k, v in out.items() if v.fire_count}


def test_fold_matches_sequential_replay(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), START + timedelta(minutes=rng.randrange(240), seconds=rng.choice([0, 0, 30])),
             rng.choice(["FIRE", "FIRE", "RESOLVE"])) for _ in range(400)]
    rows += rows[:20]
    got = {r.alert_name: (r.fire_count, r.current_state, r.last_fired, r.last_resolved)
           for r in alert_state.alert_state(signals_frame(spark, rows)).collect()}
    assert got == brute_state(rows)


def random_log(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = START + timedelta(seconds=rng.randrange(4 * 3600))
        rows.append(request(ts, user=rng.choice(["u1", "u2", "u3"]), service=rng.choice(["s1", "s2", None]),
                            latency=rng.choice([100, 2000, 3500, 9000, None]), status=rng.choice([200, 200, 500, None])))
    return rows


def brute_ticks(rows, start, end, step, width, rule):
    """Evaluate ``rule`` on the rows in [T - width, T) for every tick T."""
    out = {}
    t = start
    while t <= end:
        window = [r for r in rows if t - width <= r["ts"] < t]
        for key, observed in rule(window):
            out[(t, key)] = observed
        t += step
    return out


def parsed_rows(spark, raw, defaults):
    df = parse.parse_requests(raw, None, defaults=defaults).collect()
    return [{"ts": r.event_timestamp, "lat": r.response_time_ms, "status": r.status_code, "user": r.user_name,
             "service": r.service_name} for r in df]


def fired(df):
    return {(r.evaluated_at, r.alert_key): r.observed for r in df.collect()}


def test_replays_match_brute_force(spark):
    raw = raw_log(spark, random_log(spark))
    req = parse.parse_requests(raw, None, defaults=True)
    log = parse.parse_requests(raw, None, defaults=False)
    end = START + timedelta(hours=4)
    ticks5 = alerts.Ticks(START, end, timedelta(minutes=5))
    rows_d, rows_n = parsed_rows(spark, raw, True), parsed_rows(spark, raw, False)

    def slow(w):
        n = sum(1 for r in w if r["lat"] > 3000)
        return [(None, float(n))] if n > 5 else []

    def err(w):
        if not w:
            return []
        rate = sum(1 for r in w if r["status"] != 200) * 100.0 / len(w)
        return [(None, rate)] if rate > 5 else []

    def p95(w):
        out = []
        for svc in {r["service"] for r in w}:
            lats = [r["lat"] for r in w if r["service"] == svc and r["lat"] is not None]
            if lats and np.percentile(lats, 95) > 3000:
                out.append((svc, float(np.percentile(lats, 95))))
        return out

    assert fired(alerts.alert_slow_count(req, ticks5)) == brute_ticks(rows_d, START, end, timedelta(minutes=5),
                                                                      timedelta(minutes=5), slow)
    got = fired(alerts.alert_error_rate(req, ticks5))
    want = brute_ticks(rows_d, START, end, timedelta(minutes=5), timedelta(minutes=5), err)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in got)
    got = fired(alerts.alert_latency_p95(log, ticks5))
    want = brute_ticks(rows_n, START, end, timedelta(minutes=5), timedelta(minutes=15), p95)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in got)
    ticks2 = alerts.Ticks(START, end, timedelta(minutes=2))

    def users(w):
        counts = {}
        for r in w:
            counts[r["user"]] = counts.get(r["user"], 0) + 1
        return [(u, float(c)) for u, c in counts.items() if c > 150]

    assert fired(alerts.alert_user_volume(req, ticks2, threshold=150)) == brute_ticks(
        rows_d, START, end, timedelta(minutes=2), timedelta(hours=1), users)


def test_no_events_fires_on_silence(spark):
    rows = [request(START + timedelta(minutes=m)) for m in (5, 50)]
    ticks = alerts.Ticks(START + timedelta(minutes=30), START + timedelta(hours=2), timedelta(minutes=15))
    got = sorted(r.evaluated_at for r in alerts.alert_no_events(raw_log(spark, rows), ticks).collect())
    minutes = [int((t - START).total_seconds() // 60) for t in got]
    assert minutes == [45, 90, 105, 120]


def test_stale_index_follows_latest_snapshot(spark):
    log = spark.createDataFrame(
        [(START, "s", "ACTIVE"), (START + timedelta(minutes=25), "s", "active"),
         (START + timedelta(minutes=45), "s", "ACTIVE"), (START + timedelta(minutes=45), "t", None)],
        "check_timestamp timestamp_ntz, service_name string, indexing_state string")
    ticks = alerts.Ticks(START, START + timedelta(hours=1), timedelta(minutes=10))
    got = sorted(int((r.evaluated_at - START).total_seconds() // 60) for r in alerts.alert_stale_index(log, ticks).collect())
    assert got == [30, 40]


@pytest.mark.parametrize("block_days", [1, 2, 7])
def test_fold_across_midnights_matches_sequential_replay(spark, block_days):
    rng = random.Random(11)
    rows = []
    for _ in range(700):
        day = rng.randrange(4)
        minute = rng.choice([rng.randrange(1440), 1440 - rng.randrange(20), rng.randrange(20)])
        rows.append((rng.choice("abc"), START + timedelta(days=day, minutes=minute, seconds=rng.choice([0, 0, 45])),
                     rng.choice(["FIRE", "FIRE", "FIRE", "RESOLVE"])))
    rows.append(("d", START + timedelta(days=6), "FIRE"))
    got = {r.alert_name: (r.fire_count, r.current_state, r.last_fired, r.last_resolved)
           for r in alert_state.alert_state(signals_frame(spark, rows), block_days=block_days).collect()}
    assert got == brute_state(rows)
    delivered = sorted((r.alert_name, r.fired_at)
                       for r in alert_state.alert_deliveries(signals_frame(spark, rows), block_days=block_days).collect())
    want = []
    for name in "abcd":
        st = alert_state.AlertState()
        for n, ts, action in sorted((r for r in rows if r[0] == name), key=lambda r: (r[1], r[2] != "FIRE")):
            if alert_state.step(st, ts, action):
                want.append((name, ts))
    assert delivered == sorted(want)


def test_one_shot_evaluations(spark):
    from searchlens.operators import health, quality
    rows = [request(datetime(2025, 3, 31, 23, 30, i % 60), user="busy") for i in range(60)]
    log = parse.parse_requests(raw_log(spark, rows), None, defaults=False)
    fired = alerts.abuse_firings(quality.abuse_detection(log, "2025-04-01 00:00:00"), "2025-04-01 00:00:00").collect()
    assert [(r.alert_key, r.observed) for r in fired] == [("busy|ANALYST|product_search", 60.0)]
    snaps = spark.createDataFrame([(START, "s", "SUSPENDED"), (START, "t", "ACTIVE")],
                                  "check_timestamp timestamp_ntz, service_name string, indexing_state string")
    fresh = health.freshness_status(snaps.withColumn("target_lag", F.lit(None).cast("string")))
    assert [r.alert_key for r in alerts.stale_index_firings(fresh, START).collect()] == ["s"]
    jobs_health = spark.createDataFrame([("EVENT_INGESTION", None, 5, "CRITICAL"), ("EVENT_STREAM", None, None, "CAUGHT_UP")],
                                        "check_name string, last_success_date timestamp_ntz, hours_since_last_run long, "
                                        "pipeline_status string")
    assert [r.alert_key for r in alerts.pipeline_stale_firings(jobs_health, START).collect()] == ["EVENT_INGESTION"]
