"""Rewrites against brute force; dashboard, repair and erasure runs repeated over one store."""

from __future__ import annotations

import random
import threading
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from searchlens.operators import incidents
from searchlens.plans import jobs, upkeep
from searchlens.sources.tables import SCHEMAS

import events


def test_query_rewrites_equal_a_search_through_every_session(spark):
    rng = random.Random(4)
    start = datetime(2025, 3, 1)
    texts = ["red shoes", "Red  Shoes", "blue", "BLUE", "size 4", "size 17", " ", None]
    shape = {"red shoes": "RED SHOES", "Red  Shoes": "RED SHOES", "blue": "BLUE", "BLUE": "BLUE", "size 4": "SIZE <NUM>",
             "size 17": "SIZE <NUM>"}
    rows = [(rng.choice(["a", "b", "c", "d", None]), start + timedelta(seconds=rng.randrange(60)), rng.choice(["u", "v", None]),
             rng.choice(texts), rng.choice([200, 200, 500, None]), rng.choice([0, 10, 10, None])) for _ in range(300)]
    expected, users = Counter(), defaultdict(set)
    known = [(s, t, u, shape[q], limit == 0 or status not in (None, 200)) for s, t, u, q, status, limit in rows if s and q in shape]
    for session, moment, user, text, failed in known:
        later = [(t, q) for s, t, _, q, bad in known if s == session and t > moment and not bad and q != text]
        if failed and later:
            expected[text, min(later)[1]] += 1
            users[text, min(later)[1]] |= {user} - {None}
    requests = spark.createDataFrame(rows, "session_id string, event_timestamp timestamp_ntz, user_name string, "
                                           "query_text string, status_code bigint, result_limit bigint")
    found = incidents.query_rewrites(requests).collect()
    assert len(expected) > 4
    assert {tuple(r) for r in found} == {(*pair, n, len(users[pair])) for pair, n in expected.items()}


def test_a_second_repair_finds_nothing_until_requests_arrive_late(spark, tmp_path):
    # Made-up events of three days; the run history holds the first two.
    log = [events.request(f"2025-03-{day} 08:00:00") for day in (10, 11, 12)]
    late = ("2025-03-11 09:00:00", "2025-03-13 00:00:00")
    runs = [(str(day), "daily_rollup", datetime(2025, 3, day + 1, 2), datetime(2025, 3, day + 1, 3), "SUCCEEDED",
             datetime(2025, 3, day).date(), 1, None) for day in (10, 11)]
    spark.createDataFrame(runs, SCHEMAS["job_runs"]).write.parquet(str(tmp_path / "job_runs.parquet"))
    path, store = str(tmp_path / "obs_events.parquet"), str(tmp_path / "store")

    def repaired(as_of):
        return {r.metric_date.day: tuple(r)[2:] for r in upkeep.repair_daily_rollup(spark, str(tmp_path), store, as_of).collect()}

    events.raw_log(spark, log).write.parquet(path)
    assert repaired("2025-03-13 12:00:00") == {12: (0, 1, 1)}
    assert repaired("2025-03-13 12:00:00") == {}
    row = events.request(late[0])
    events.raw_log(spark, [(row[0], datetime(2025, 3, 14), *row[2:])]).write.mode("append").parquet(path)
    before = {f for f in tmp_path.rglob("store/**/metric_date=2025-03-12/**/*.parquet")}
    assert repaired("2025-03-14 12:00:00") == {11: (1, 2, 1)}
    assert {f for f in tmp_path.rglob("store/**/metric_date=2025-03-12/**/*.parquet")} == before
    stored = jobs.read_daily_users(spark, f"{store}/daily_search_metrics").collect()
    assert {r.metric_date.day: r.total_requests for r in stored} == {11: 2, 12: 1}


def test_a_second_erasure_removes_nothing(spark, tmp_path, monkeypatch):
    # Made-up events and accesses; the same person is written in two ways.
    log = [events.request(f"2025-03-{day} 08:00:00", user=user, value_text=text) for day in (10, 11)
           for user, text in [("Ann", None), ("ANN", '{"cut'), ("ann ", None), ("bob", None), (None, None)]]
    events.raw_log(spark, log).write.parquet(str(tmp_path / "obs_events.parquet"))
    accesses = [("1", datetime(2025, 3, 10), "ANN", None), ("2", datetime(2025, 3, 10), "bob", None)]
    spark.createDataFrame(accesses, SCHEMAS["access_log"]).write.parquet(str(tmp_path / "access_log.parquet"))

    def erase():
        return {r[0]: tuple(r)[1:] for r in upkeep.erase_user(spark, str(tmp_path), str(tmp_path / "store"), "ann").collect()}

    # The tables are cleaned at the same time: each waits here for the other five.
    every, replace = threading.Barrier(6, timeout=60), upkeep.stored_days.replace_listed_days
    monkeypatch.setattr(upkeep.stored_days, "replace_listed_days", lambda *given: (every.wait(), replace(*given)))
    assert erase() == {"obs_events": (10, 4, 6), "access_log": (2, 1, 1), "typed_requests": (8, 2, 6), "quarantine": (2, 2, 0),
                       "daily_user_rollup": (10, 4, 6), "daily_user_trends": (10, 4, 6)}
    assert {removed for _, removed, _ in erase().values()} == {0}


def test_the_dashboard_keeps_moments_apart(spark, sf001, tmp_path):
    store = str(tmp_path)
    now = {r.table_name: r.row_count for r in upkeep.refresh_dashboard(spark, sf001, store, jobs.AS_OF).collect()}
    for name in ("latency_analysis", "sla_compliance", "abuse_detection", "adoption_trend", "tenant_metrics",
                 "compute_cost_attribution", "volume_anomalies", "query_quality"):
        assert now[name] == getattr(jobs, name)(spark, sf001).count(), name
    past = {r.table_name: r.row_count for _ in range(2) for r in upkeep.refresh_dashboard(spark, sf001, store).collect()}
    stored = dict(spark.read.parquet(f"{store}/tenant_metrics").groupBy("as_of").count().collect())
    assert sorted(stored.values()) == sorted([now["tenant_metrics"], past["tenant_metrics"]])
