"""Incidents of a service, and what users search for after a failed search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.patterns import query_fingerprint
from searchlens.functions.timecols import hour_start, seconds_between
from searchlens.operators.figures import merge_figures, request_figures, summarize_figures
from searchlens.operators.quality import BLANK
from searchlens.operators.rollups import logged_error
from searchlens.operators.stats import finish_latency

P95 = {"p95_latency_ms": 0.95}


def incident_report(req_log: DataFrame, slow_ms: int = 3000, error_pct: int = 5, min_requests: int = 10) -> DataFrame:
    """One row per incident: an unbroken run of bad clock hours of a service.

    An hour is bad if it has more than ``min_requests`` requests and over
    ``error_pct`` percent of them failed or their p95 latency is above
    ``slow_ms``. An hour without requests ends an incident. Requests are reduced
    to hourly figures that add up; the incident's exact percentile and its
    users follow from those, so only counts are shuffled. NULL is a service.
    """
    failed, slow = logged_error(), F.coalesce(F.col("response_time_ms") > slow_ms, F.lit(False))
    rows = req_log.withColumn("affected_user", F.when(failed | slow, F.col("user_name")))
    sums = {"request_count": F.lit(1), "failed_count": failed, "slow_count": slow}
    group = {"service_name": F.col("service_name"), "hour": hour_start(F.col("event_timestamp"))}
    hourly = request_figures(rows, group, sums, text="affected_user")
    hours = finish_latency(summarize_figures(hourly, list(group), list(sums), P95), P95, mean=None, digits=None)
    # Naming every figure here keeps both uses of the hourly figures alike, so that Spark computes them once.
    bad = hours.filter((F.col("request_count") > min_requests)
                       & ((F.col("failed_count") * 100 > F.col("request_count") * error_pct)
                          | ((F.col("slow_count") > 0) & (F.col("p95_latency_ms") > slow_ms))))
    # One row per service and hour: the windows hold as many rows as the log has hours.
    in_order = Window.partitionBy("service_name").orderBy("hour")
    follows = F.coalesce(seconds_between(F.lag("hour").over(in_order), F.col("hour")) == 3600, F.lit(False))
    incidents = (bad.withColumn("_start", F.when(~follows, F.col("hour")))
                    .withColumn("started_at", F.last("_start", ignorenulls=True).over(in_order))
                    .select(F.col("service_name").alias("_service"), F.col("hour").alias("_hour"), "started_at",
                            F.max("hour").over(Window.partitionBy("service_name", "started_at")).alias("_last")))
    figures = (hourly.join(incidents, F.col("service_name").eqNullSafe(F.col("_service")) & F.col("hour").eqNullSafe(F.col("_hour")))
                     .withColumn("ended_at", F.timestamp_add("HOUR", F.lit(1), F.col("_last")))
                     .drop("hour", "_service", "_hour", "_last"))
    key = ["service_name", "started_at", "ended_at"]
    report = finish_latency(summarize_figures(merge_figures(figures, list(sums)), key, list(sums), P95), P95, mean=None,
                            digits=None)
    return report.select(*key, *sums, F.col("unique_queries").alias("affected_users"), *P95)


def query_rewrites(requests: DataFrame) -> DataFrame:
    """Pairs of query shapes: a failed search and the next search of the same
    session that did not fail and has another shape (at equal times the
    smallest), with the number of such searches and of their users.

    ``requests`` holds each request once, with session_id, event_timestamp,
    user_name, query_text, status_code and result_limit. A search fails with an
    error status or a limit of 0. Searches without session or text are left out,
    and failed ones that nothing follows give no row.

    A session is first reduced to one row per moment. Going back in time over
    those, each moment takes the next success and the next one of another shape
    from its successor, so no search is paired with all later ones.
    """
    failed = logged_error() | F.coalesce(F.col("result_limit") == 0, F.lit(False))
    searches = (requests.filter(F.col("session_id").isNotNull() & ~F.col("query_text").rlike(BLANK))
                .groupBy("session_id", "event_timestamp", query_fingerprint(F.col("query_text")).alias("shape"),
                         F.when(failed, F.col("user_name")).alias("user_name"), failed.alias("failed"))
                .agg(F.count(F.lit(1)).alias("searches")))
    succeeded = F.array_sort(F.collect_set(F.when(~F.col("failed"), F.col("shape"))))
    moments = searches.groupBy("session_id", "event_timestamp").agg(
        F.slice(succeeded, 1, 2).alias("_shapes"),  # a shape and an alternative to it are enough
        F.collect_list(F.when(F.col("failed"), F.struct("shape", "user_name", "searches"))).alias("_failed"))
    back = Window.partitionBy("session_id").orderBy(F.desc("event_timestamp"))
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    shapes = F.when(F.size("_shapes") > 0, F.col("_shapes"))
    moments = moments.withColumn("_shapes", shapes).withColumn("_next", F.last("_shapes", ignorenulls=True).over(later))
    changed = F.when(F.col("_shapes").isNotNull() & (F.col("_next") != F.col("_shapes")), F.col("_next"))
    moments = (moments.withColumn("_changed", changed)
                      .withColumn("_other", F.last("_changed", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
                      .withColumn("_after_next", F.last(F.when(F.col("_shapes").isNotNull(), F.struct("_other")), ignorenulls=True)
                                  .over(later)))
    pairs = moments.select("_next", F.col("_after_next._other").alias("_other"), F.inline("_failed"))
    candidates = F.concat("_next", F.coalesce("_other", F.array().cast("array<string>")))
    return (pairs.withColumn("rewrite_shape", F.get(F.filter(candidates, lambda s: s != F.col("shape")), F.lit(0)))
                 .filter(F.col("rewrite_shape").isNotNull())
                 .groupBy(F.col("shape").alias("failed_shape"), "rewrite_shape")
                 .agg(F.sum("searches").alias("failed_searches"), F.count_distinct("user_name").alias("distinct_users")))
