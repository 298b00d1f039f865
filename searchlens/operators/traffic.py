"""Traffic, latency and error reports over the request view.

``req`` is the request view with defaults (missing latency and status read
-1, and count as errors and enter means and percentiles); ``req_log`` is the
view with NULLs kept, for the reports that read the log directly.
"""

from __future__ import annotations

import itertools
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.numeric import pct, ratio_round
from searchlens.functions.timecols import day_start, hour_start, ntz, to_datetime, week_start_date
from searchlens.operators.parse import DEFAULT_AS_OF, time_window
from searchlens.operators.stats import error_rate, finish_latency, is_error, latency_aggs

P50_95_99 = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}


def slow_requests(req: DataFrame, ms: int = 2000) -> DataFrame:
    """Requests slower than ``ms``; sorted slowest first for display."""
    return (req.filter(F.col("response_time_ms") > ms)
               .select("event_timestamp", "service_name", "user_name", "role_name", "query_text",
                       "response_time_ms", "result_limit"))


def failed_requests(req: DataFrame) -> DataFrame:
    """Requests whose status is not 200, including the -1 of a missing status."""
    return (req.filter(is_error())
               .select("event_timestamp", "service_name", "user_name", "role_name", "query_text",
                       "status_code"))


def top_users(req: DataFrame) -> DataFrame:
    """Volume, latency, errors and first and last request per user and role."""
    return (req.groupBy("user_name", "role_name")
               .agg(F.count(F.lit(1)).alias("total_requests"),
                    F.avg("response_time_ms").alias("avg_latency_ms"),
                    F.max("response_time_ms").alias("max_latency_ms"),
                    F.count_if(is_error()).alias("error_count"),
                    F.min("event_timestamp").alias("first_request"),
                    F.max("event_timestamp").alias("last_request")))


def service_metrics(req: DataFrame) -> DataFrame:
    """Per service and hour: count, mean and p50/p95/p99 latency, max, errors
    and error rate. The flagship dashboard figure."""
    agg = (req.groupBy("service_name", hour_start(F.col("event_timestamp")).alias("hour_bucket"))
              .agg(F.count(F.lit(1)).alias("request_count"),
                   *latency_aggs(P50_95_99),
                   F.max("response_time_ms").alias("max_latency_ms"),
                   F.count_if(is_error()).alias("error_count")))
    agg = finish_latency(agg, P50_95_99)
    return agg.select("service_name", "hour_bucket", "request_count", "avg_latency_ms", "p50_latency_ms",
                      "p95_latency_ms", "p99_latency_ms", "max_latency_ms", "error_count",
                      error_rate().alias("error_rate_pct"))


def approx_service_latency(req: DataFrame, accuracy: int = 10000) -> DataFrame:
    """service_metrics with approximate percentiles: each is a latency present
    in the group whose rank is within about n/accuracy of the exact one.
    The sketch has a fixed size, so it fits any group."""
    p = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    agg = (req.groupBy("service_name", hour_start(F.col("event_timestamp")).alias("hour_bucket"))
              .agg(F.count(F.lit(1)).alias("request_count"), p.alias("_p"),
                   F.count_if(is_error()).alias("error_count")))
    return agg.select("service_name", "hour_bucket", "request_count",
                      F.col("_p")[0].cast("double").alias("p50_latency_ms"),
                      F.col("_p")[1].cast("double").alias("p95_latency_ms"),
                      F.col("_p")[2].cast("double").alias("p99_latency_ms"), "error_count")


def daily_trends(req: DataFrame) -> DataFrame:
    """Per service and day: requests, distinct users, mean latency, errors."""
    return (req.groupBy("service_name", day_start(F.col("event_timestamp")).alias("day_bucket"))
               .agg(F.count(F.lit(1)).alias("daily_requests"),
                    F.count_distinct("user_name").alias("unique_users"),
                    F.avg("response_time_ms").alias("avg_latency_ms"),
                    F.count_if(is_error()).alias("daily_errors")))


LATENCY_PROFILE = {"p50_ms": 0.5, "p90_ms": 0.9, "p95_ms": 0.95, "p99_ms": 0.99}


def latency_analysis(req: DataFrame) -> DataFrame:
    """Hourly latency profile per service over positive latencies, with a
    health label from the rounded p95."""
    lat = F.col("response_time_ms")
    agg = (req.filter(lat > 0)
              .groupBy("service_name", hour_start(F.col("event_timestamp")).alias("hour_bucket"))
              .agg(F.count(F.lit(1)).alias("request_count"), *latency_aggs(LATENCY_PROFILE),
                   F.max(lat).alias("max_latency_ms"),
                   F.count_if(lat > 3000).alias("critical_slow_count"),
                   F.count_if((lat >= 1000) & (lat <= 3000)).alias("medium_slow_count"),
                   F.count_if(lat < 1000).alias("fast_count")))
    agg = finish_latency(agg, LATENCY_PROFILE)
    p95 = F.col("p95_ms")
    health = (F.when(p95 > 3000, "CRITICAL").when(p95 > 1500, "DEGRADED")
               .when(p95 > 1000, "ACCEPTABLE").otherwise("HEALTHY"))
    return agg.select("service_name", "hour_bucket", "request_count", "avg_latency_ms", "p50_ms", "p90_ms",
                      "p95_ms", "p99_ms", "max_latency_ms", "critical_slow_count", "medium_slow_count",
                      "fast_count", health.alias("latency_health"),
                      pct(F.col("critical_slow_count"), F.col("request_count")).alias("pct_critical_slow"))


def latency_bucket(lat) -> "F.Column":
    return (F.when(lat > 5000, "CRITICAL (>5s)").when(lat > 3000, "HIGH (3-5s)")
             .when(lat > 1000, "MEDIUM (1-3s)").when(lat > 500, "LOW (500ms-1s)")
             .otherwise("FAST (<500ms)"))


def latency_buckets(req: DataFrame) -> DataFrame:
    """Each request with a positive latency, labelled by latency band."""
    lat = F.col("response_time_ms")
    return (req.filter(lat > 0)
               .select("service_name", "user_name", "event_timestamp", "response_time_ms",
                       latency_bucket(lat).alias("latency_bucket"), "query_text"))


def error_category(status) -> "F.Column":
    return (F.when(status == 429, "RATE_LIMITED").when(status.isin(401, 403), "AUTH_ERROR")
             .when(status.between(400, 499), "CLIENT_ERROR").when(status.between(500, 599), "SERVER_ERROR")
             .otherwise("UNKNOWN"))


def error_classification(req: DataFrame) -> DataFrame:
    """Errors with a real status, by status, category, service and hour."""
    status = F.col("status_code")
    return (req.filter((status != 200) & (status != -1))
               .groupBy("status_code", "service_name",
                        hour_start(F.col("event_timestamp")).alias("hour_bucket"))
               .agg(F.count(F.lit(1)).alias("occurrences"),
                    F.count_distinct("user_name").alias("affected_users"),
                    F.count_distinct("query_text").alias("distinct_queries"))
               .select("status_code", error_category(status).alias("error_category"), "service_name",
                       "hour_bucket", "occurrences", "affected_users", "distinct_queries"))


def error_breakdown(req_log: DataFrame, as_of=DEFAULT_AS_OF, lookback: timedelta = timedelta(days=7)) -> DataFrame:
    """Error count per service and status over the window; a missing status
    is not counted as an error here."""
    end = to_datetime(as_of)
    rows = time_window(req_log, "event_timestamp", end - lookback, end)
    return (rows.filter(F.col("status_code").isNotNull() & is_error())
                .groupBy(F.col("service_name").alias("service"), "status_code")
                .agg(F.count(F.lit(1)).alias("occurrences")))


def top_queries(req_log: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20,
                lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """The k most frequent query texts of the window with their mean latency;
    ties at the cut go to the smaller text."""
    end = to_datetime(as_of)
    rows = time_window(req_log, "event_timestamp", end - lookback, end)
    return (rows.groupBy("query_text")
                .agg(F.count(F.lit(1)).alias("frequency"), F.avg("response_time_ms").alias("avg_latency_ms"))
                .orderBy(F.desc("frequency"), F.asc_nulls_last("query_text"))
                .limit(k))


def slowest_requests(req_log: DataFrame, as_of=DEFAULT_AS_OF, k: int = 25,
                     lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """The k slowest requests of the window, unknown latency last."""
    end = to_datetime(as_of)
    rows = time_window(req_log, "event_timestamp", end - lookback, end)
    return (rows.orderBy(F.desc_nulls_last("response_time_ms"), F.desc("event_timestamp"))
                .limit(k)
                .select(F.col("event_timestamp").alias("event_time"), F.col("service_name").alias("service"),
                        "user_name", "query_text", F.col("response_time_ms").alias("latency_ms")))


def request_volume(req_log: DataFrame, as_of=DEFAULT_AS_OF, grain: str = "hour", by_service: bool = True,
                   lookback: timedelta = timedelta(days=7)) -> DataFrame:
    """Request counts per hour and service (or per day, optionally overall)."""
    end = to_datetime(as_of)
    rows = time_window(req_log, "event_timestamp", end - lookback, end)
    ts = F.col("event_timestamp")
    bucket = hour_start(ts).alias("hour_bucket") if grain == "hour" else day_start(ts).alias("day_bucket")
    keys = [bucket] + ([F.col("service_name").alias("service")] if by_service else [])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))


def service_registry(req: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inventory of services seen, with an activity status by last sighting."""
    end = to_datetime(as_of)
    last = F.col("last_seen")
    status = (F.when(last < ntz(end - timedelta(days=7)), "INACTIVE")
               .when(last < ntz(end - timedelta(days=1)), "LOW_ACTIVITY").otherwise("ACTIVE"))
    return (req.filter(F.col("service_name").isNotNull())
               .groupBy("service_name", "database_name", "schema_name")
               .agg(F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
                    F.count(F.lit(1)).alias("total_requests"),
                    F.count_distinct("user_name").alias("unique_users"),
                    F.count_distinct("role_name").alias("unique_roles"),
                    F.sum("response_time_ms").alias("_s"), F.count("response_time_ms").alias("_n"))
               .select("service_name", "database_name", "schema_name", "first_seen", "last_seen",
                       "total_requests", "unique_users", "unique_roles",
                       ratio_round(F.col("_s"), F.col("_n")).alias("avg_latency_ms"),
                       status.alias("service_status")))


def tenant_metrics(req: DataFrame) -> DataFrame:
    """Daily usage per tenant (the role) and service."""
    p95 = {"p95_latency_ms": 0.95}
    agg = (req.groupBy(F.col("role_name").alias("tenant_identifier"), "service_name",
                       F.to_date("event_timestamp").alias("usage_date"))
              .agg(F.count(F.lit(1)).alias("daily_requests"), F.count_distinct("user_name").alias("active_users"),
                   *latency_aggs(p95), F.count_if(is_error()).alias("error_count")))
    agg = finish_latency(agg, p95)
    return agg.select("tenant_identifier", "service_name", "usage_date", "daily_requests", "active_users",
                      "avg_latency_ms", "p95_latency_ms", "error_count",
                      error_rate("error_count", "daily_requests").alias("error_rate_pct"))


def adoption_trend(req: DataFrame) -> DataFrame:
    """Weekly requests, active users and services with week-over-week growth.

    Weeks without requests are skipped, so growth compares with the previous
    week that had traffic. The ordered window runs over the handful of weekly
    rows, never over requests.
    """
    weekly = (req.groupBy(week_start_date(F.to_date("event_timestamp")).cast("timestamp_ntz").alias("week_start"))
                 .agg(F.count(F.lit(1)).alias("weekly_requests"),
                      F.count_distinct("user_name").alias("weekly_active_users"),
                      F.count_distinct("service_name").alias("services_used")))
    prev = F.lag("weekly_requests").over(Window.orderBy("week_start"))
    weekly = weekly.withColumn("prev_week_requests", prev)
    growth = ratio_round((F.col("weekly_requests") - F.col("prev_week_requests")) * 100, F.col("prev_week_requests"))
    return weekly.withColumn("wow_growth_pct", growth)


NO_SERVICE = "(none)"


def latency_pivot(profile: DataFrame, n: int = 168, services: list[str] | None = None) -> DataFrame:
    """The newest rows of latency_analysis as an hour-by-service matrix of
    p95, one column per service (``(none)`` for rows without a service).

    It holds every hour that the newest ``n`` rows reach, each with all its
    services. Column names that differ only in case get a number, as in
    ``search`` and ``search (2)``, since a table can't hold both. Passing
    ``services`` fixes the columns and saves the job that would find them."""
    newest = profile.orderBy(F.desc("hour_bucket"), F.asc_nulls_last("service_name")).limit(n)
    oldest = newest.agg(F.min("hour_bucket").alias("_oldest"))  # one row
    keyed = (profile.join(F.broadcast(oldest), F.col("hour_bucket") >= F.col("_oldest")).drop("_oldest")
             .withColumn("service", F.coalesce(F.col("service_name"), F.lit(NO_SERVICE))))
    if services is None:
        services = sorted(r["service"] for r in keyed.select("service").distinct().collect())
    taken, columns = {"hour_bucket"}, []
    for service in services:
        names = itertools.chain([service], (f"{service} ({n})" for n in itertools.count(2)))
        name = next(n for n in names if n.lower() not in taken)
        taken.add(name.lower())
        columns.append(F.first(F.when(F.col("service") == service, F.col("p95_ms")), ignorenulls=True).alias(name))
    hours = keyed.groupBy("hour_bucket")
    return (hours.agg(*columns) if columns else keyed.select("hour_bucket").distinct()).orderBy("hour_bucket")
