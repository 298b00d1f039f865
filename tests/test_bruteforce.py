"""Queries without expected-result SQL, checked against plain Python over the
same rows: precise redaction, query fingerprints and approximate
percentiles."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchlens.operators import alerts, quality
from searchlens.plans import jobs

SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = r"[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def precise(text: str) -> str:
    if re.search(r"(?<![0-9])" + SSN + r"(?![0-9])", text):
        return re.sub(SSN, "***SSN***", text)
    if re.search(r"(?<![0-9])" + CARD + r"(?![0-9])", text) and not re.search(
            r"version|timestamp|datetime|order.?number|id|code", text, re.I | re.S):
        return re.sub(CARD, "***CC***", text)
    if re.search(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", text) and not re.search(
            r"(example|test|sample|placeholder)\.com", text, re.I):
        return re.sub(EMAIL, "***EMAIL***", text)
    if re.search(r"password|passwd|pwd|secret|token|api.key", text, re.I | re.S):
        return "***CREDENTIAL_DETECTED***"
    return text


def fingerprint(text: str) -> str:
    shape = re.sub(r'"[^"]*"', "<STRING>", text)
    shape = re.sub(r"'[^']*'", "<STRING>", shape)
    shape = re.sub(r"[0-9]+", "<NUM>", shape)
    shape = re.sub(r"[ \t\n\r\f\v]+", " ", shape)
    return shape.upper()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_precise_redaction_matches_python(spark, data_root, folder):
    rows = jobs.redact_text_precise(spark, os.path.join(data_root, folder)).collect()
    assert rows
    wrong = [(r.query_text, r.redacted) for r in rows if precise(r.query_text) != r.redacted]
    assert not wrong, wrong[:3]


def test_popular_shapes_are_spread_over_tasks(spark):
    """One made-up query is nine tenths of the log, and no count fits a broadcast."""
    req = spark.range(20_000, numPartitions=4).select(
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("order "), F.col("id").cast("string")))
         .otherwise(F.concat(F.lit("item "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")))
         .alias("query_text"))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        found = quality.fingerprint_queries(req, heavy_rows=1_000).withColumn("task", F.spark_partition_id())
        rows = found.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shapes = Counter(r.query_fingerprint for r in rows)
    assert len(rows) == 20_000 and shapes["ORDER <NUM>"] == 18_000
    assert all(r.fingerprint_frequency == shapes[r.query_fingerprint] for r in rows)
    assert max(Counter(r.task for r in rows).values()) < 10_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fingerprints_match_python(spark, data_root, folder):
    rows = jobs.fingerprint_queries(spark, os.path.join(data_root, folder)).select("query_text", "query_fingerprint",
                                                        "fingerprint_frequency").collect()
    counts = Counter(fingerprint(r.query_text) for r in rows)
    for r in rows:
        assert r.query_fingerprint == fingerprint(r.query_text), r.query_text
        assert r.fingerprint_frequency == counts[r.query_fingerprint]


def test_approximate_percentiles_stay_within_rank_bound(spark, sf001):
    exact = jobs.parse_requests(spark, sf001).select("service_name", "event_timestamp", "response_time_ms").collect()
    groups = defaultdict(list)
    for r in exact:
        groups[(r.service_name, r.event_timestamp.replace(minute=0, second=0, microsecond=0))].append(r.response_time_ms)
    for r in jobs.approx_service_latency(spark, sf001).collect():
        values = sorted(groups[(r.service_name, r.hour_bucket)])
        n = len(values)
        assert r.request_count == n
        for q, got in ((0.5, r.p50_latency_ms), (0.95, r.p95_latency_ms), (0.99, r.p99_latency_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n), (q, got, n)
        assert r.p50_latency_ms <= r.p95_latency_ms <= r.p99_latency_ms


def r2(x):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.000001")).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_slow_query_shapes_match_python(spark, sf001):
    import numpy as np
    rows = jobs.parse_requests(spark, sf001).select("query_text", "user_name", "response_time_ms", "status_code").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[fingerprint(r.query_text)].append(r)
    got = {r.query_fingerprint: r for r in jobs.slow_query_shapes(spark, sf001).collect()}
    assert set(got) == set(groups)
    for shape, members in groups.items():
        g = got[shape]
        lat = [m.response_time_ms for m in members]
        errors = sum(1 for m in members if m.status_code != 200)
        assert g.request_count == len(members)
        assert g.distinct_users == len({m.user_name for m in members if m.user_name is not None})
        assert g.p50_ms == r2(float(np.percentile(lat, 50))) and g.p95_ms == r2(float(np.percentile(lat, 95)))
        assert g.error_count == errors
        assert g.error_rate_pct == r2(100 * errors / len(members))


def test_redacted_log_copy_matches_python(spark, sf001):
    import tempfile
    store = tempfile.mkdtemp(prefix="redacted-")
    out = jobs.redact_request_log(spark, sf001, store)
    typed = jobs.read_request_log(spark, store + "/request_log")
    key = ("event_timestamp", "request_id", "user_name", "status_code")
    want = Counter(tuple(getattr(r, k) for k in key) + (None if r.query_text is None else precise(r.query_text),)
                   for r in typed.collect())
    got = Counter(tuple(getattr(r, k) for k in key) + (r.query_text,) for r in out.collect())
    assert got == want


def test_health_score_figures(spark, sf001):
    row = jobs.health_score(spark, sf001).first()
    runs = jobs.check_run_summary(spark, sf001).orderBy("started_at", "suite_run_id").collect()
    assert row.test_pass_rate == runs[-1].pass_rate_pct
    assert row.events_in_window == jobs.parse_requests(spark, sf001).count()
    health_rows = jobs.job_health(spark, sf001).collect()
    assert row.total_pipelines == len(health_rows) == 3
    assert row.healthy_pipelines == sum(r.pipeline_status in ("HEALTHY", "CAUGHT_UP") for r in health_rows)
    assert row.overall_health_grade in ("EXCELLENT", "GOOD", "DEGRADED", "CRITICAL")


def test_job_stale_replay_matches_python(spark, sf001):
    import bisect
    from datetime import datetime, timedelta
    times = sorted(r.event_timestamp for r in jobs.parse.request_log(jobs._raw(spark, sf001))
                   .select("event_timestamp").collect())
    got = {(r.evaluated_at, r.alert_key): r.observed for r in alerts.alert_job_stale(jobs._log(spark, sf001)).collect()}

    def hours(a, b):
        return int(b.timestamp() // 3600) - int(a.timestamp() // 3600)

    want = {}
    t = datetime(2025, 1, 1, 1)
    while t <= datetime(2025, 4, 1):
        i = bisect.bisect_left(times, t)
        last = times[i - 1] if i else None
        if last is None:
            want[(t, "EVENT_INGESTION")] = None
            want[(t, "DAILY_AGGREGATION")] = None
        else:
            if hours(last, t) > 2:
                want[(t, "EVENT_INGESTION")] = float(hours(last, t))
            day = last.date() if last.date() < t.date() else (t - timedelta(days=1)).date()
            rollup = datetime(day.year, day.month, day.day) + timedelta(days=1)
            if hours(rollup, t) > 48:
                want[(t, "DAILY_AGGREGATION")] = float(hours(rollup, t))
        t += timedelta(hours=1)
    assert got == want
