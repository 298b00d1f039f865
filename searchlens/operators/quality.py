"""Search quality and user behaviour: query shapes, zero-result share,
repeated queries, abuse rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.numeric import pct, ratio_round
from searchlens.functions.patterns import collapse_whitespace, query_fingerprint
from searchlens.functions.timecols import hour_start, minute_start, seconds_between, ntz, to_datetime
from searchlens.operators.figures import request_figures, summarize_figures
from searchlens.operators.parse import DEFAULT_AS_OF, NULL_QUERY, time_window
from searchlens.operators.stats import error_rate, finish_latency, is_error, latency_aggs

EMPTY_QUERY = "EMPTY_QUERY"
HEAVY_SHAPE = 1_000_000  # requests above which a query shape is too popular for one task
BLANK = "^[ \\t\\n\\r\\f\\x0B]*$"


def enrich_requests(req: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds a request fingerprint (SHA-256 of query, bar and user), the row's
    age in whole seconds at ``as_of`` and the whitespace-collapsed query."""
    q = F.col("query_text")
    fingerprint = F.sha2(F.concat(F.coalesce(q, F.lit("NULL")), F.lit("|"),
                                  F.coalesce(F.col("user_name"), F.lit(""))), 256)
    cleaned = (F.when(q.isNull() | (q == NULL_QUERY) | q.rlike(BLANK), F.lit(EMPTY_QUERY))
                .otherwise(collapse_whitespace(q)))
    return (req.withColumn("request_fingerprint", fingerprint)
               .withColumn("ingestion_lag_seconds", seconds_between(F.col("event_timestamp"), ntz(as_of)))
               .withColumn("cleaned_query", cleaned))


def fingerprint_queries(req: DataFrame, heavy_rows: int = HEAVY_SHAPE) -> DataFrame:
    """Adds the normalized query shape and how many rows share it.

    The shape counts are aggregated map-side and joined back in two steps.
    Shapes of at least ``heavy_rows`` requests are few (one per ``heavy_rows``
    requests at most), so their counts are broadcast. The other rows meet
    their counts in a shuffle, through which the rows already counted are
    spread evenly.
    """
    shaped = req.withColumn("query_fingerprint", query_fingerprint(F.col("query_text")))
    counts = shaped.groupBy("query_fingerprint").agg(F.count(F.lit(1)).alias("_rows"))
    # Part of the join key, so that rows already counted don't follow their shape.
    own_lane, any_lane = F.hash("query_fingerprint"), F.hash(F.monotonically_increasing_id())
    heavy = counts.filter(F.col("_rows") >= heavy_rows).select("query_fingerprint", F.col("_rows").alias("_heavy"))
    light = counts.filter(F.col("_rows") < heavy_rows).withColumn("_lane", own_lane)
    rows = (shaped.join(F.broadcast(heavy), "query_fingerprint", "left")
                  .withColumn("_lane", F.when(F.col("_heavy").isNull(), own_lane).otherwise(any_lane))
                  .join(light, ["query_fingerprint", "_lane"], "left"))
    return rows.select(*req.columns, "query_fingerprint",
                       F.coalesce("_heavy", "_rows").alias("fingerprint_frequency"))


def slow_query_shapes(req: DataFrame) -> DataFrame:
    """Per query shape: volume, users, p50 and p95 latency and errors, to find
    costly query patterns."""
    p = {"p50_ms": 0.5, "p95_ms": 0.95}
    agg = (req.groupBy(query_fingerprint(F.col("query_text")).alias("query_fingerprint"))
              .agg(F.count(F.lit(1)).alias("request_count"), F.count_distinct("user_name").alias("distinct_users"),
                   *latency_aggs(p), F.count_if(is_error()).alias("error_count")))
    agg = finish_latency(agg, p, mean=None)
    return agg.select("query_fingerprint", "request_count", "distinct_users", "p50_ms", "p95_ms", "error_count",
                      error_rate().alias("error_rate_pct"))


def query_quality(req: DataFrame) -> DataFrame:
    """Per query text: volume, share of "zero result" requests (limit 0 or an
    error; no result count is logged), users, latency and a rating."""
    zero = (F.col("result_limit") == 0) | is_error()
    agg = (req.filter(F.col("query_text") != NULL_QUERY)
              .groupBy("query_text")
              .agg(F.count(F.lit(1)).alias("total_requests"), F.count_if(zero).alias("zero_result_count"),
                   F.count_distinct("user_name").alias("unique_users"),
                   F.sum("response_time_ms").alias("_s"), F.count("response_time_ms").alias("_n")))
    zpct = pct(F.col("zero_result_count"), F.col("total_requests"))
    rating = F.when(F.col("zero_result_pct") > 50, "POOR").when(F.col("zero_result_pct") > 20,
                                                                 "NEEDS_IMPROVEMENT").otherwise("GOOD")
    return (agg.select("query_text", "total_requests", "zero_result_count", "unique_users",
                       zpct.alias("zero_result_pct"), ratio_round(F.col("_s"), F.col("_n")).alias("avg_latency_ms"))
               .withColumn("quality_rating", rating))


def frustration_signals(req: DataFrame, as_of=DEFAULT_AS_OF, lookback: timedelta = timedelta(days=1),
                        min_repeats: int = 2) -> DataFrame:
    """Users repeating the same query in the window, graded by repeats and
    the time between first and last attempt."""
    end = to_datetime(as_of)
    rows = time_window(req, "event_timestamp", end - lookback, end)
    agg = (rows.groupBy("user_name", "query_text")
               .agg(F.count(F.lit(1)).alias("repeat_count"), F.min("event_timestamp").alias("first_attempt"),
                    F.max("event_timestamp").alias("last_attempt"))
               .filter(F.col("repeat_count") >= min_repeats))
    duration = seconds_between(F.col("first_attempt"), F.col("last_attempt"))
    level = (F.when((F.col("repeat_count") >= 5) & (F.col("session_duration_sec") < 300), "HIGH_FRUSTRATION")
              .when(F.col("repeat_count") >= 3, "MODERATE_FRUSTRATION").otherwise("NORMAL"))
    return agg.withColumn("session_duration_sec", duration).withColumn("frustration_level", level)


def search_quality(stable: DataFrame) -> DataFrame:
    """Hourly search-quality figures per service from settled requests."""
    p = {"p50_ms": 0.5, "p95_ms": 0.95}
    limit = F.col("result_limit")
    group = {"service_name": F.col("service_name"), "hour_bucket": hour_start(F.col("event_timestamp"))}
    sums = {"request_count": F.lit(1), "error_count": is_error(), "no_limit_requests": (limit == 0) | limit.isNull(),
            "_limit_sum": limit, "_limit_n": limit.isNotNull()}
    agg = summarize_figures(request_figures(stable, group, sums), list(group), list(sums), p)
    agg = agg.withColumn("avg_result_limit", F.when(F.col("_limit_n") > 0, F.col("_limit_sum") / F.col("_limit_n")))
    agg = finish_latency(agg, p)
    repeated = F.col("request_count") - F.col("unique_queries")
    return (agg.select("service_name", "hour_bucket", "request_count", "avg_result_limit", "no_limit_requests",
                       "avg_latency_ms", "p50_ms", "p95_ms", "error_count", "unique_queries")
               .withColumn("repeated_queries", repeated)
               .withColumn("query_repetition_pct", pct(F.col("repeated_queries"), F.col("request_count"))))


# One fixed piece of advice per abuse class.
ABUSE_ADVICE = {
    "CRITICAL_ABUSE": "Throttle or block the user now and review the traffic source",
    "HIGH_RATE": "Apply a per-user rate limit and contact the owner",
    "SUSTAINED_HIGH_VOLUME": "Review the workload with its owner and agree a quota",
    "NORMAL": "No action needed",
}


def abuse_class(peak, total, critical: int = 100, high: int = 50, sustained: int = 10000):
    return (F.when(peak > critical, "CRITICAL_ABUSE").when(peak > high, "HIGH_RATE")
             .when(total > sustained, "SUSTAINED_HIGH_VOLUME").otherwise("NORMAL"))


def minute_counts(req_log: DataFrame) -> DataFrame:
    """Requests per user, role, service and clock minute."""
    return (req_log.groupBy("user_name", "role_name", "service_name",
                            minute_start(F.col("event_timestamp")).alias("minute"))
                   .agg(F.count(F.lit(1)).alias("rpm")))


def abuse_detection(req_log: DataFrame, as_of=DEFAULT_AS_OF, lookback: timedelta = timedelta(hours=1),
                    critical: int = 100, high: int = 50, sustained: int = 10000) -> DataFrame:
    """Per user, role and service in the window: peak and mean requests per
    active minute, active minutes, total, and an abuse class with advice."""
    end = to_datetime(as_of)
    rows = time_window(req_log, "event_timestamp", end - lookback, end)
    per_triple = (minute_counts(rows).groupBy("user_name", "role_name", "service_name")
                  .agg(F.max("rpm").alias("peak_rpm"), F.avg("rpm").alias("avg_rpm"),
                       F.count(F.lit(1)).alias("active_minutes"), F.sum("rpm").alias("total_requests_1h")))
    cls = abuse_class(F.col("peak_rpm"), F.col("total_requests_1h"), critical, high, sustained)
    advice = F.create_map(*[x for kv in ABUSE_ADVICE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (per_triple.withColumn("abuse_classification", cls)
                      .withColumn("recommended_action", advice[F.col("abuse_classification")]))
