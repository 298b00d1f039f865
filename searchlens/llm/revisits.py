"""Resolving "not modified" records of a web archive.

A crawler that is told a page has not changed stores a revisit record without
content. Its content is that of the latest earlier full response for the same
address, provided the validators agree. The search is an as-of join: within
an address and hour, the latest response is carried forward by a window; what
an hour inherits comes from one row per address and hour, so a page captured
millions of times is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.common import materialize

# Query parameters that name a visitor's origin, not a page.
TRACKING = "utm_[a-z]+|gclid|fbclid"
# Stored headers a "not modified" answer must not replace: they describe the stored body or one connection.
BODY_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
RESPONSE, REVISIT = "response", "revisit"


def canonical_url(url: Column) -> Column:
    """Address without scheme, leading www., default port, fragment, tracking
    parameters and closing slash; the host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), f"(?i)(?<=[?&])({TRACKING})=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(rest, "[/?&]+$", ""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the last one's value."""
    pairs = F.transform(F.map_entries(F.coalesce(headers, F.expr("map()").cast("map<string,string>"))),
                        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p["key"]))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(pairs, lambda p: p["key"] == n), -1)["value"]))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's headers, updated by those of the revisit that may be."""
    permitted = F.map_filter(fresh, lambda k, _: ~k.isin(*BODY_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(permitted, k)), permitted)


def _agree(revisit: Column, response: Column) -> Column:
    """Whether validators match: entity tags if the revisit has one (weakly
    compared), else modification dates, else there is nothing to contradict."""
    def tag(h):
        return F.regexp_replace(F.element_at(h, "etag"), "^W/", "")

    modified = [F.element_at(h, "last-modified") for h in (revisit, response)]
    return F.coalesce(F.when(tag(revisit).isNotNull(), tag(revisit).eqNullSafe(tag(response)))
                      .when(modified[0].isNotNull(), modified[0].eqNullSafe(modified[1])), F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record: record_id, canonical, refers_to, resolution,
    status, headers and payload_digest as a reader should see them.

    ``records`` holds record_id (unique), url, captured_at, kind (response or
    revisit), status, headers (a map) and payload_digest. A response resolves
    to itself. A revisit reads "resolved", "changed" if its validators
    contradict the latest earlier response, or "missing" if there is none,
    and keeps its own fields in both latter cases. "Earlier" goes by time,
    then record_id. A record without address or time is never a revisit's
    source, and as a revisit reads "missing". Further columns are not read.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("canonical"), "captured_at", "kind", "status",
                          _lower_keys(F.col("headers")).alias("headers"), "payload_digest")
    usable = F.col("canonical").isNotNull() & F.col("captured_at").isNotNull()
    found = F.when((F.col("kind") == RESPONSE) & usable, F.struct("record_id", "status", "headers", "payload_digest"))
    rows = materialize(rows.withColumn("hour", F.date_trunc("hour", "captured_at")), "revisit-records")
    dated = rows.filter(usable).withColumn("_full", found)

    def latest(parts, order):
        return Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # Only the record's number is carried; its headers are fetched once it is chosen.
    within = latest(["canonical", "hour"], ["captured_at", "record_id"])
    own = dated.withColumn("_near", F.last("_full.record_id", ignorenulls=True).over(within)).drop("_full")
    hours = dated.groupBy("canonical", "hour").agg(
        F.max(F.when(F.col("_full").isNotNull(), F.struct("captured_at", "record_id"))).alias("last"))
    before = hours.select(F.col("canonical").alias("_c"), F.col("hour").alias("_h"),
                          F.last("last.record_id", ignorenulls=True).over(latest(["canonical"], ["hour"])).alias("_far"))
    sourced = (own.join(before, (F.col("canonical") == F.col("_c")) & (F.col("hour") == F.col("_h")))
               .withColumn("source", F.when(F.col("kind") == REVISIT, F.coalesce("_near", "_far")))
               .drop("_c", "_h", "_near", "_far"))
    sourced = sourced.unionByName(rows.filter(~usable).withColumn("source", F.lit(None).cast(
        rows.schema["record_id"].dataType)))

    full = rows.filter(F.col("kind") == RESPONSE).select(
        F.col("record_id").alias("_id"), F.struct("status", "headers", "payload_digest").alias("_full"))
    waiting = sourced.filter("source is not null").join(full, F.col("source") == F.col("_id"))
    same = _agree(F.col("headers"), F.col("_full.headers"))
    taken = waiting.select(
        "record_id", "canonical", F.when(same, F.col("source")).alias("refers_to"),
        F.when(same, "resolved").otherwise("changed").alias("resolution"),
        F.when(same, F.col("_full.status")).otherwise(F.col("status")).alias("status"),
        F.when(same, merged_headers(F.col("_full.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(same, F.col("_full.payload_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"))
    rest = sourced.filter("source is null").select(
        "record_id", "canonical", F.when(F.col("kind") == RESPONSE, F.col("record_id")).alias("refers_to"),
        F.when(F.col("kind") == RESPONSE, "original").otherwise("missing").alias("resolution"),
        "status", "headers", "payload_digest")
    return taken.unionByName(rest)
