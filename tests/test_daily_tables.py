"""Stored days after reruns, and the latency matrix as a table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from searchlens.operators import alert_state, traffic
from searchlens.plans import jobs

import events

SCHEMA = "n bigint, day date"


def _days(spark, *rows):
    return spark.createDataFrame([(n, dt.date(2025, 1, d)) for n, d in rows], SCHEMA)


def test_reloading_from_midday_keeps_the_morning(spark, sf001, tmp_path):
    store = str(tmp_path)
    before = jobs.ingest_request_log(spark, sf001, store).count()
    again = jobs.ingest_request_log(spark, sf001, store, start="2025-03-31 12:00:00", end="2025-04-01 00:00:00")
    assert again.count() == before


def test_latency_matrix_can_be_written_and_holds_whole_hours(spark, sf001, tmp_path):
    path = str(tmp_path / "pivot")
    jobs.latency_pivot(spark, sf001).write.parquet(path)
    stored = spark.read.parquet(path).orderBy("hour_bucket").collect()
    profile = traffic.latency_analysis(jobs._req(spark, sf001))
    oldest = profile.filter(F.col("hour_bucket") == F.lit(stored[0]["hour_bucket"])).count()
    assert sum(v is not None for v in stored[0][1:]) == oldest


class _State:
    """Stands in for the state Spark keeps between micro-batches."""
    exists = False

    def update(self, values):
        self.exists, self.get = True, values


def test_streamed_signals_in_small_shuffled_chunks_fold_like_one_batch(spark, sf001):
    signals = spark.read.parquet(f"{sf001}/alert_signals.parquet")
    expected = {r["alert_name"]: r["fire_count"] for r in alert_state.alert_state(signals).collect()}
    for name, rows in signals.toPandas().groupby("alert_name"):
        rows = rows.sample(frac=1, random_state=1)
        chunks = iter([rows.iloc[i:i + 20] for i in range(0, len(rows), 20)])
        found = list(alert_state.fold_firings_state((name,), chunks, _State()))
        assert (found[0]["fire_count"].iloc[0] if found else None) == expected.get(name)


def test_late_signals_give_the_batch_result(spark, sf001):
    signals = spark.read.parquet(f"{sf001}/alert_signals.parquet")
    expected = {r["alert_name"]: r.asDict() for r in alert_state.alert_state(signals).collect()}
    compared = 0
    for name, rows in signals.toPandas().groupby("alert_name"):
        # Made-up arrival: every signal is delayed by up to 59 minutes.
        delay = np.random.default_rng(3).integers(0, 59, len(rows)) * np.timedelta64(1, "m")
        rows = rows.assign(arrival=rows["evaluated_at"] + delay).sort_values("arrival")
        state = _State()
        for _, batch in rows.groupby(rows["arrival"].dt.floor("20min")):
            found = list(alert_state.fold_firings_state((name,), iter([batch]), state))
        last = found[0].iloc[0].to_dict() if found else None
        if name in expected:
            compared += 1
            assert {k: None if v is None or v is pd.NaT else v for k, v in last.items()} == expected[name]
    assert compared
