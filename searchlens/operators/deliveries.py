"""Requests told apart from their deliveries, and the sessions they form.

The log may deliver a request more than once, so these reports count
requests by what they contain, and a further delivery changes nothing but
the delivery figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.timecols import seconds_between
from searchlens.operators.parse import (DEFAULT_LAYOUT, JSON_COLUMNS, EventLayout, extract_requests, is_request,
                                        json_text_columns)

REQUEST_FIELDS = ["service_name", "user_name", "role_name", "query_text", "response_time_ms", "status_code",
                  "request_id"]


def exactly_once_requests(raw: DataFrame, layout: EventLayout = DEFAULT_LAYOUT,
                          fields: list[str] = REQUEST_FIELDS) -> DataFrame:
    """One row per request with its first and last arrival, its number of
    deliveries and the chosen typed ``fields``.

    Rows with equal event times and equal JSON texts are one request. The
    texts are compared by a SHA-256 hash, so the payloads are not shuffled.
    The typed fields follow from the texts; grouping by them as well leaves
    only numeric aggregates, which stay in hash aggregation.
    """
    texts = [F.coalesce(F.sha2(F.col(c), 256), F.lit("-")) for c in JSON_COLUMNS]
    events = json_text_columns(raw).filter(is_request(layout)).withColumn("content", F.sha2(F.concat(*texts), 256))
    rows = extract_requests(events, layout, defaults=False, identifiers=True, keep=("observed_timestamp", "content"))
    return (rows.groupBy("event_timestamp", "content", *fields)
                .agg(F.min("observed_timestamp").alias("first_observed"),
                     F.max("observed_timestamp").alias("last_observed"), F.count(F.lit(1)).alias("deliveries"))
                .select("event_timestamp", "first_observed", "last_observed", "deliveries", *fields))


def search_sessions(requests: DataFrame) -> DataFrame:
    """Per session: requests, failed requests, users, time span and the query
    texts in the order they were first tried (equal times by text).

    ``requests`` holds all history with identifiers and NULLs kept. Rows
    without a session are left out. A session is not split by gaps.
    """
    rows = requests.filter(F.col("session_id").isNotNull())
    failed = F.when(F.col("status_code") != 200, F.col("request_id"))
    totals = rows.groupBy("session_id").agg(
        F.count_distinct("request_id").alias("request_count"), F.count_distinct(failed).alias("failed_count"),
        F.count_distinct("user_name").alias("distinct_users"), F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"))
    tried = (rows.filter(F.col("query_text").isNotNull()).groupBy("session_id", "query_text")
                 .agg(F.min("event_timestamp").alias("_first")))
    queries = tried.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("_first", "query_text"))).getField("query_text").alias("queries"))
    return totals.join(queries, "session_id", "left").select(
        "session_id", "request_count", "failed_count", "distinct_users", "started_at", "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_sec"),
        F.coalesce("queries", F.array().cast("array<string>")).alias("queries"))
