"""Stored tables: reruns replace, backfills clear emptied days, retention
and merges behave as upserts."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from searchlens.plans import jobs
from compare import normalize


def rows_of(df):
    if "ingested_at" in df.columns:
        df = df.drop("ingested_at")
    return normalize(df.collect())


def test_daily_rollup_rerun_replaces_only_its_day(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    first = rows_of(jobs.daily_user_rollup(spark, sf001, store, "2025-03-30"))
    jobs.daily_user_rollup(spark, sf001, store, "2025-03-31")
    again = rows_of(jobs.daily_user_rollup(spark, sf001, store, "2025-03-30"))
    assert first == again
    stored = jobs.read_daily_users(spark, os.path.join(store, "daily_search_metrics"))
    assert {r.metric_date for r in stored.select("metric_date").distinct().collect()} == {date(2025, 3, 30),
                                                                                         date(2025, 3, 31)}


def test_retention_drops_old_rows_in_place(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    kept = jobs.rollup_retention(spark, sf001, store, months=1)
    dates = [r.metric_date for r in kept.select("metric_date").distinct().collect()]
    assert dates and min(dates) >= date(2025, 3, 1)


def test_merge_pricing_twice_equals_once(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    incoming = [("SEARCH_SERVICE", 0.001, date(2024, 1, 1), None), ("NEW_TYPE", 0.5, date(2025, 4, 1), None)]
    once = rows_of(jobs.merge_pricing(spark, sf001, store, incoming=incoming))
    twice = rows_of(jobs.merge_pricing(spark, sf001, store, incoming=incoming))
    base = spark.read.parquet(os.path.join(sf001, "pricing_config.parquet")).count()
    assert once == twice and len(once) == base + 1


def test_sla_history_rerun_appends_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    first = jobs.sla_change_history(spark, sf001, store).count()
    assert jobs.sla_change_history(spark, sf001, store).count() == first


def test_ingest_rerun_gives_same_table(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    a = jobs.ingest_request_log(spark, sf001, store).count()
    b = jobs.ingest_request_log(spark, sf001, store).count()
    raw = spark.read.parquet(os.path.join(sf001, "obs_events.parquet"))
    assert a == b and 0 < a <= raw.count()


def test_redacted_copy_keeps_every_row(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    out = jobs.redact_request_log(spark, sf001, store)
    typed = jobs.read_request_log(spark, os.path.join(store, "request_log"))
    assert out.count() == typed.count()
    assert "raw_event" not in out.columns
    assert out.filter(F.col("query_text").rlike("[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])")
                      & ~F.col("query_text").rlike("[0-9][0-9]{3}-[0-9]{2}-[0-9]{4}")).count() == 0


def test_windowed_ingest_replaces_only_its_dates(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    full = rows_of(jobs.ingest_request_log(spark, sf001, store))
    again = rows_of(jobs.ingest_request_log(spark, sf001, store, "2025-03-10 00:00:00", "2025-03-12 00:00:00"))
    assert full == again
