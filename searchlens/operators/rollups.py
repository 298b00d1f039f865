"""Rollups: the daily metrics tables, hourly and daily summaries, retention
and the pricing merge.

All of them are plain grouped aggregates over the request view. Those
that take in arriving requests are kept as counts that add up, from which
means, exact percentiles and distinct queries follow.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.numeric import round_away
from searchlens.functions.timecols import (add_months, date_lit, day_start, hour_start, ntz, to_date,
                                           to_datetime, week_start_date)
from searchlens.operators.figures import request_figures, summarize_figures
from searchlens.operators.stats import error_rate, finish_latency, is_error, latency_aggs

DEFAULT_DAY = "2025-03-31"

DAILY_USER_COLUMNS = ["metric_date", "service_name", "user_name", "role_name", "total_requests", "avg_latency_ms",
                      "p50_latency_ms", "p95_latency_ms", "p99_latency_ms", "max_latency_ms", "error_count",
                      "error_rate_pct", "unique_queries", "ingested_at"]
DAILY_SERVICE_COLUMNS = ["metric_date", "service_name", "total_requests", "unique_users", "avg_latency_ms",
                         "p95_latency_ms", "error_count", "error_rate_pct", "total_estimated_credits"]


def _days(req_log: DataFrame, start, end) -> DataFrame:
    """Rows with start <= event_timestamp < end + 1 day (inclusive day
    range); a None start reads from the beginning of the log."""
    rows = req_log.filter(F.col("event_timestamp") < ntz(to_date(end) + timedelta(days=1)))
    if start is not None:
        rows = rows.filter(F.col("event_timestamp") >= ntz(to_date(start)))
    return rows


def logged_error(status: Column | None = None) -> Column:
    """An error as counted from the log with NULLs kept: a status that is
    present and not 200."""
    status = F.col("status_code") if status is None else status
    return status.isNotNull() & (status != 200)


def daily_user_rollup(req_log: DataFrame, start=DEFAULT_DAY, end=None, ingested_at: Column | None = None) -> DataFrame:
    """Per day, service, user and role: count, latency mean and percentiles
    over known latencies, max, errors, error rate and distinct queries.

    One job covers every day of ``start``..``end`` (inclusive; one day by
    default). Days without events have no rows.
    """
    p = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
    rows = _days(req_log, start, end if end is not None else start)
    group = {"metric_date": F.to_date("event_timestamp"), **{c: F.col(c) for c in ("service_name", "user_name", "role_name")}}
    sums = {"total_requests": F.lit(1), "error_count": logged_error()}
    agg = summarize_figures(request_figures(rows, group, sums), list(group), list(sums), p, count="total_requests")
    agg = agg.withColumn("max_latency_ms", F.col("max_latency_ms").cast("double"))
    agg = finish_latency(agg, p)
    stamp = ingested_at if ingested_at is not None else F.localtimestamp()
    return (agg.withColumn("error_rate_pct", error_rate("error_count", "total_requests"))
               .withColumn("ingested_at", stamp.cast("timestamp_ntz"))
               .select(*DAILY_USER_COLUMNS))


def price_calendar(pricing: DataFrame, start, end, service_type: str = "SEARCH_SERVICE",
                   fallback: float | None = None) -> DataFrame:
    """One row per day of ``start``..``end`` with the price in force: both
    ends inclusive, a NULL end open, the latest start winning on overlap,
    else ``fallback``. Its size is the number of days, so it is broadcast."""
    first, last = to_date(start), to_date(end)
    spark = pricing.sparkSession
    days = spark.range(0, (last - first).days + 1).select(F.date_add(date_lit(first), F.col("id").cast("int"))
                                                          .alias("metric_date"))
    prices = pricing.filter(F.col("service_type") == service_type)
    in_force = (F.col("effective_from") <= F.col("metric_date")) & (
        F.col("effective_to").isNull() | (F.col("metric_date") <= F.col("effective_to")))
    matched = (days.join(prices, in_force, "left")
                   .groupBy("metric_date").agg(F.max_by("credit_per_req", "effective_from").alias("_price")))
    price = F.col("_price") if fallback is None else F.coalesce(F.col("_price"), F.lit(float(fallback)))
    return matched.select("metric_date", price.alias("credit_per_req"))


def daily_service_rollup(req_log: DataFrame, pricing: DataFrame, start=DEFAULT_DAY, end=None,
                         fallback_price: float | None = None) -> DataFrame:
    """Per day and service: requests, users, latency mean and p95, errors,
    error rate and credits at the price in force that day.

    Serves both the daily job (one day, no fallback price) and the backfill
    (a range in one grouped job, with a fallback price).
    """
    end = end or start
    p = {"p95_latency_ms": 0.95}
    rows = _days(req_log, start, end)
    agg = (rows.groupBy(F.to_date("event_timestamp").alias("metric_date"), "service_name")
               .agg(F.count(F.lit(1)).alias("total_requests"), F.count_distinct("user_name").alias("unique_users"),
                    *latency_aggs(p), F.count_if(logged_error()).alias("error_count")))
    agg = finish_latency(agg, p)
    prices = price_calendar(pricing, start, end, fallback=fallback_price)
    # One row per day of the range: bounded by the range, so broadcast.
    out = agg.join(F.broadcast(prices), "metric_date", "left")
    return (out.withColumn("error_rate_pct", error_rate("error_count", "total_requests"))
               .withColumn("total_estimated_credits", F.col("total_requests") * F.col("credit_per_req"))
               .select(*DAILY_SERVICE_COLUMNS))


def backfill_service_rollup(req_log: DataFrame, pricing: DataFrame, start="2025-01-01", end="2025-03-31",
                            fallback_price: float = 0.001) -> DataFrame:
    """daily_service_rollup for every day of an inclusive range, in one job,
    with a fallback price where none applies."""
    return daily_service_rollup(req_log, pricing, start, end, fallback_price=fallback_price)


def retention_cutoff(as_of, months: int = 24) -> date:
    return to_date(add_months(to_datetime(to_date(as_of)), -months))


def apply_retention(rollup: DataFrame, as_of, months: int = 24) -> DataFrame:
    """Rows dated on or after ``date(as_of)`` minus ``months`` months."""
    return rollup.filter(F.col("metric_date") >= date_lit(retention_cutoff(as_of, months)))


HOURLY_STORED = ["hour_bucket", "service_name", "request_count", "latency_sum", "latency_count", "error_count"]


def hourly_service_partials(req_log: DataFrame) -> DataFrame:
    """Mergeable hourly figures per service: counts and latency sums."""
    return (req_log.groupBy(hour_start(F.col("event_timestamp")).alias("hour_bucket"), "service_name")
                   .agg(F.count(F.lit(1)).alias("request_count"), F.sum("response_time_ms").alias("latency_sum"),
                        F.count("response_time_ms").alias("latency_count"),
                        F.count_if(logged_error()).alias("error_count")))


def merge_hourly_partials(*parts: DataFrame) -> DataFrame:
    """Merge stored hourly partials with increments (sums add up)."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.groupBy("hour_bucket", "service_name")
                 .agg(F.sum("request_count").alias("request_count"), F.sum("latency_sum").alias("latency_sum"),
                      F.sum("latency_count").alias("latency_count"), F.sum("error_count").alias("error_count")))


def add_arrivals(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The stored hourly partials of the days that ``arrivals`` touch, with
    the arrivals added. ``added_count`` is the part of request_count that is
    new, ``event_date`` the hour's day.

    ``stored`` carries ``merged_to`` per day: arrivals before that moment are
    in the day's figures already, so merging them again adds nothing.
    """
    marks = stored.groupBy("event_date").agg(F.max("merged_to").alias("_merged_to"))
    fresh = (arrivals.withColumn("event_date", F.to_date("event_timestamp")).join(marks, "event_date", "left")
                     .filter(F.col("_merged_to").isNull() | (F.col("observed_timestamp") >= F.col("_merged_to"))))
    new = hourly_service_partials(fresh).withColumn("added_count", F.col("request_count"))
    days = new.select(F.to_date("hour_bucket").alias("event_date")).distinct()
    old = stored.join(days, "event_date", "left_semi").select(*HOURLY_STORED, F.lit(0).alias("added_count"))
    figures = [c for c in new.columns if c not in ("hour_bucket", "service_name")]
    return (old.unionByName(new).groupBy("hour_bucket", "service_name").agg(*[F.sum(c).alias(c) for c in figures])
               .withColumn("event_date", F.to_date("hour_bucket")))


def finish_hourly(partials: DataFrame) -> DataFrame:
    """Hourly rollup from its partials: count, mean latency, errors."""
    mean = F.when(F.col("latency_count") > 0, F.col("latency_sum") / F.col("latency_count"))
    return partials.select("hour_bucket", "service_name", "request_count", mean.alias("avg_latency_ms"), "error_count")


def hourly_service_rollup(req_log: DataFrame) -> DataFrame:
    """All history per hour and service: count, mean of known latencies, errors."""
    return finish_hourly(hourly_service_partials(req_log))


def daily_user_trends(req_log: DataFrame) -> DataFrame:
    """All history per day, service and user: count, mean and max latency, errors."""
    return (req_log.groupBy(day_start(F.col("event_timestamp")).alias("day_bucket"), "service_name", "user_name")
                   .agg(F.count(F.lit(1)).alias("request_count"), F.avg("response_time_ms").alias("avg_latency_ms"),
                        F.max("response_time_ms").alias("max_latency_ms"),
                        F.count_if(logged_error()).alias("error_count")))


HOURLY_METRICS = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


HOURLY_GROUP = ["hour_bucket", "service_name", "user_name", "role_name"]


def hourly_metrics(stable: DataFrame) -> DataFrame:
    """Per hour, service, user and role from settled requests: count, latency
    mean and percentiles, max, errors, error rate and distinct queries."""
    group = {"hour_bucket": hour_start(F.col("event_timestamp")), **{c: F.col(c) for c in HOURLY_GROUP[1:]}}
    sums = {"request_count": F.lit(1), "error_count": is_error()}
    return finish_hourly_metrics(summarize_figures(request_figures(stable, group, sums), HOURLY_GROUP, list(sums),
                                                   HOURLY_METRICS))


def finish_hourly_metrics(summary: DataFrame) -> DataFrame:
    agg = finish_latency(summary, HOURLY_METRICS)
    return agg.select(*HOURLY_GROUP, "request_count", "avg_latency_ms", "p50_ms", "p95_ms", "p99_ms", "max_latency_ms",
                      "error_count", error_rate().alias("error_rate_pct"), "unique_queries")


# Stored figures of an hour: errors as logged, and requests without a status, which the request view counts as errors.
STORED_SUMS = ["request_count", "error_count", "no_status_count"]


def stored_figures(req_log: DataFrame, settled: Column) -> DataFrame:
    """The figures that all streamed rollups are built from, with a flag for
    requests that are settled. ``req_log`` keeps null latencies and statuses."""
    group = {"hour_bucket": hour_start(F.col("event_timestamp")), **{c: F.col(c) for c in HOURLY_GROUP[1:]},
             "settled": settled}
    return request_figures(req_log, group, {"request_count": F.lit(1), "error_count": logged_error(),
                                            "no_status_count": F.col("status_code").isNull()})


def rollups_from_figures(figures: DataFrame) -> dict[str, DataFrame]:
    """The streamed rollups from merged figures, by table name; each equals the
    operator that builds it from requests."""
    logged = ["request_count", "error_count"]
    hourly = summarize_figures(figures, ["hour_bucket", "service_name"], logged, {})
    by_day = figures.withColumn("day_bucket", day_start(F.col("hour_bucket")))
    daily = summarize_figures(by_day, ["day_bucket", "service_name", "user_name"], logged, {})
    viewed = figures.filter("settled").withColumn("error_count", F.col("error_count") + F.col("no_status_count"))
    metrics = finish_hourly_metrics(summarize_figures(viewed, HOURLY_GROUP, logged, HOURLY_METRICS, unknown_latency=-1))
    mean = F.when(F.col("_lat_n") > 0, F.col("_lat_sum") / F.col("_lat_n"))
    return {
        "hourly_service_metrics": hourly.select("hour_bucket", "service_name", "request_count",
                                                F.col("_lat_sum").alias("latency_sum"),
                                                F.col("_lat_n").alias("latency_count"), "error_count"),
        "daily_user_trends": daily.select("day_bucket", "service_name", "user_name", "request_count",
                                          mean.alias("avg_latency_ms"),
                                          "max_latency_ms", "error_count"),
        "hourly_metrics": metrics,
        "daily_service_summary": daily_service_summary(metrics),
    }


def daily_service_summary(hourly: DataFrame) -> DataFrame:
    """Per day and service from hourly_metrics. The mean latency is the
    unweighted mean of the hourly means."""
    agg = (hourly.groupBy(day_start(F.col("hour_bucket")).alias("day_bucket"), "service_name")
                 .agg(F.sum("request_count").alias("daily_requests"),
                      F.count_distinct("user_name").alias("daily_active_users"),
                      F.avg("avg_latency_ms").alias("_m"), F.max("p95_ms").alias("peak_p95_ms"),
                      F.sum("error_count").alias("daily_errors")))
    return agg.select("day_bucket", "service_name", "daily_requests", "daily_active_users",
                      round_away(F.col("_m"), 2).alias("avg_latency_ms"), "peak_p95_ms", "daily_errors",
                      error_rate("daily_errors", "daily_requests").alias("daily_error_rate_pct"))


def weekly_summary(daily: DataFrame) -> DataFrame:
    """Per week and service from daily_service_summary. Weekly users are the
    sum of daily users, not distinct users."""
    agg = (daily.groupBy(week_start_date(F.to_date("day_bucket")).cast("timestamp_ntz").alias("week_start"),
                         "service_name")
                .agg(F.sum("daily_requests").alias("weekly_requests"),
                     F.sum("daily_active_users").alias("weekly_active_users"),
                     F.avg("avg_latency_ms").alias("_m"), F.max("peak_p95_ms").alias("peak_p95_ms"),
                     F.sum("daily_errors").alias("weekly_errors")))
    return agg.select("week_start", "service_name", "weekly_requests", "weekly_active_users",
                      round_away(F.col("_m"), 2).alias("avg_latency_ms"), "peak_p95_ms", "weekly_errors",
                      error_rate("weekly_errors", "weekly_requests").alias("weekly_error_rate_pct"))


# Seed prices inserted by the pricing merge: service type, credits per
# request, first day in force, last day in force (None: open-ended).
SEED_PRICES = [("SEARCH_SERVICE", 0.001, date(2024, 1, 1), None)]
PRICING_SCHEMA = "service_type string, credit_per_req double, effective_from date, effective_to date"


def merge_pricing(pricing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing prices plus the incoming rows whose (service type, start
    date) is new. Existing rows are never changed, so merging twice equals
    merging once."""
    keys = ["service_type", "effective_from"]
    fresh = incoming.join(pricing.select(*keys).distinct(), keys, "left_anti").dropDuplicates()
    return pricing.unionByName(fresh.select(*pricing.columns))
