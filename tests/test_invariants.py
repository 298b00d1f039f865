"""Invariants over the given tables: allocations add up to the bill within
rounding, rollups add up to the raw requests, merged partials equal one pass."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from searchlens.operators import parse, rollups
from searchlens.plans import jobs
from searchlens.sources.tables import read_table
from compare import normalize


def test_user_allocation_adds_up_to_the_bill(spark, sf001):
    rows = (jobs.cost_by_user(spark, sf001).filter(F.col("attributed_credits_actual").isNotNull())
            .groupBy("service_name", "usage_date")
            .agg(F.sum("attributed_credits_actual").alias("a"), F.first("service_actual_credits").alias("b"),
                 F.count(F.lit(1)).alias("n")).collect())
    assert rows
    for r in rows:
        assert abs(r.a - r.b) <= Decimal(r.n) * Decimal("0.0000005"), r


def test_compute_attribution_adds_up_to_metered_credits(spark, sf001):
    parts = jobs.compute_cost_attribution(spark, sf001).groupBy("hour_bucket").agg(
        F.sum("attributed_credits").alias("a"), F.count(F.lit(1)).alias("n"))
    metered = (read_table(spark, sf001, "warehouse_metering").filter(F.col("warehouse_name") == "OBS_MONITOR_WH")
               .groupBy(F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_bucket"))
               .agg(F.sum("credits_used").alias("b")))
    rows = parts.join(metered, "hour_bucket").collect()
    assert rows
    for r in rows:
        assert abs(r.a - r.b) <= Decimal(r.n) * Decimal("0.0000005"), r


def test_rollups_add_up_to_the_requests(spark, sf001):
    log = parse.request_log(read_table(spark, sf001, "obs_events"))
    total = log.count()
    assert rollups.hourly_service_rollup(log).agg(F.sum("request_count")).first()[0] == total
    assert rollups.daily_user_trends(log).agg(F.sum("request_count")).first()[0] == total
    errors = log.filter(F.col("status_code").isNotNull() & (F.col("status_code") != 200)).count()
    assert rollups.hourly_service_rollup(log).agg(F.sum("error_count")).first()[0] == errors


def test_merged_partials_equal_one_pass(spark, sf001):
    log = parse.request_log(read_table(spark, sf001, "obs_events"))
    early = log.filter(F.col("event_timestamp") < F.lit("2025-02-15").cast("timestamp_ntz"))
    late = log.filter(F.col("event_timestamp") >= F.lit("2025-02-15").cast("timestamp_ntz"))
    merged = rollups.finish_hourly(rollups.merge_hourly_partials(rollups.hourly_service_partials(early),
                                                                 rollups.hourly_service_partials(late)))
    assert normalize(merged.collect()) == normalize(rollups.hourly_service_rollup(log).collect())
