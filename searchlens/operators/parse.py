"""Parsing the raw event log into typed request rows.

The event log holds one row per event: the event time, the arrival time and
three JSON texts (``record`` with the event kind, ``record_attributes`` with
flat keys such as ``obs.object.name`` whose dots are part of the key, and
``value`` with the response figures and the request body). This module is
the only place that knows that layout.

Each JSON text is parsed once, with a declared schema whose leaves are all
strings, so numbers written as text, JSON nulls and malformed payloads all
arrive as text or NULL and are then converted leniently.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.functions.numeric import lenient_long
from searchlens.functions.timecols import ntz, to_datetime

DEFAULT_AS_OF = "2025-04-01 00:00:00"
NULL_QUERY = "NULL_QUERY"


@dataclass(frozen=True)
class EventLayout:
    """Names that vary between deployments: the key prefix and the event
    kind that marks a search request."""

    prefix: str = "obs"
    request_event: str = "SEARCH_REQUEST"

    def key(self, suffix: str) -> str:
        return f"{self.prefix}.{suffix}"


DEFAULT_LAYOUT = EventLayout()

# Output column -> attribute key suffix.
ATTRIBUTE_FIELDS = [
    ("service_name", "object.name"),
    ("database_name", "database.name"),
    ("schema_name", "schema.name"),
    ("user_name", "user.name"),
    ("role_name", "role.name"),
]

REQUEST_COLUMNS = ["event_timestamp", "service_name", "database_name", "schema_name", "user_name",
                   "role_name", "query_text", "response_time_ms", "status_code", "result_limit",
                   "operation_type", "raw_event"]

_RECORD_SCHEMA = T.StructType([T.StructField("name", T.StringType())])
_BODY_SCHEMA = T.StructType([T.StructField(k, T.StringType())
                             for k in ("query", "limit", "request_id", "session_id")])


def _attribute_schema(layout: EventLayout) -> T.StructType:
    return T.StructType([T.StructField(layout.key(s), T.StringType()) for _, s in ATTRIBUTE_FIELDS])


UNREADABLE = "_unreadable"  # holds the whole text if any part of it could not be read


def _value_schema(layout: EventLayout) -> T.StructType:
    return T.StructType([
        T.StructField(layout.key("response_time_ms"), T.StringType()),
        T.StructField(layout.key("response_status_code"), T.StringType()),
        T.StructField(layout.key("operation_type"), T.StringType()),
        T.StructField(layout.key("request_body"), _BODY_SCHEMA),
        T.StructField(UNREADABLE, T.StringType()),
    ])


JSON_COLUMNS = ("record", "record_attributes", "value")


def json_text_columns(events: DataFrame) -> DataFrame:
    """Accept a log whose JSON columns arrive as VARIANT: they are turned
    into JSON text, so the same declared-schema parse applies."""
    types = dict(events.dtypes)
    for name in JSON_COLUMNS:
        if types.get(name) == "variant":
            events = events.withColumn(name, F.to_json(F.col(name)))
    return events


def event_name(record: Column | str = "record") -> Column:
    """The event kind from the ``record`` JSON (NULL if unparseable)."""
    return F.from_json(record, _RECORD_SCHEMA).getField("name")


def attribute(json_text: Column | str, suffix: str, layout: EventLayout = DEFAULT_LAYOUT) -> Column:
    """One attribute of the ``record_attributes`` JSON (NULL if unparseable)."""
    key = layout.key(suffix)
    return F.from_json(json_text, T.StructType([T.StructField(key, T.StringType())])).getField(key)


def is_request(layout: EventLayout = DEFAULT_LAYOUT) -> Column:
    """True for search-request events; the kind is compared exactly."""
    return F.coalesce(event_name("record") == F.lit(layout.request_event), F.lit(False))


def has_key(json_text: Column | str, key: str) -> Column:
    """Whether a JSON object text holds ``key`` at top level, JSON null
    included; unparseable text holds nothing."""
    return F.coalesce(F.array_contains(F.json_object_keys(json_text), key), F.lit(False))


def is_json_object(json_text: Column | str) -> Column:
    return F.json_object_keys(json_text).isNotNull()


def time_window(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep ``start <= column < end``; either bound may be None."""
    if start is not None:
        df = df.filter(F.col(column) >= ntz(start))
    if end is not None:
        df = df.filter(F.col(column) < ntz(end))
    return df


def extract_requests(events: DataFrame, layout: EventLayout = DEFAULT_LAYOUT, defaults: bool = True,
                     identifiers: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of request events already selected from the log.

    With ``defaults`` a missing query reads ``NULL_QUERY`` and a missing or
    unreadable latency or status reads -1; otherwise they stay NULL.
    ``identifiers`` adds ``request_id`` and ``session_id``; ``keep`` carries
    raw columns through.
    """
    events = json_text_columns(events)
    attrs = F.from_json("record_attributes", _attribute_schema(layout))
    val = F.from_json("value", _value_schema(layout), {"columnNameOfCorruptRecord": UNREADABLE})
    parsed = events.select(
        *[F.col(c) for c in keep],
        F.col("timestamp").alias("event_timestamp"),
        attrs.alias("_a"), val.alias("_v"), F.col("value").alias("raw_event"))
    # A payload cut off inside the request body still gives the fields before
    # the cut (partial results of the nested struct). Only such flagged texts
    # are read again, to tell them from whole objects with an odd body.
    flagged = F.col("_v").getField(UNREADABLE)
    parsed = parsed.withColumn("_v", F.when(flagged.isNull() | is_json_object(flagged), F.col("_v")))
    body = F.col("_v").getField(layout.key("request_body"))
    latency = lenient_long(F.col("_v").getField(layout.key("response_time_ms")))
    status = lenient_long(F.col("_v").getField(layout.key("response_status_code")))
    query = body.getField("query")
    if defaults:
        latency = F.coalesce(latency, F.lit(-1).cast("long"))
        status = F.coalesce(status, F.lit(-1).cast("long"))
        query = F.coalesce(query, F.lit(NULL_QUERY))
    cols = [F.col(c) for c in keep] + [F.col("event_timestamp")]
    cols += [F.col("_a").getField(layout.key(s)).alias(name) for name, s in ATTRIBUTE_FIELDS]
    cols += [query.alias("query_text"), latency.alias("response_time_ms"), status.alias("status_code"),
             lenient_long(body.getField("limit")).alias("result_limit"),
             F.col("_v").getField(layout.key("operation_type")).alias("operation_type"),
             F.col("raw_event")]
    if identifiers:
        cols += [body.getField("request_id").alias("request_id"),
                 body.getField("session_id").alias("session_id")]
    return parsed.select(*cols)


def parse_requests(raw: DataFrame, as_of=DEFAULT_AS_OF, lookback: timedelta | None = timedelta(days=7),
                   defaults: bool = True, layout: EventLayout = DEFAULT_LAYOUT,
                   identifiers: bool = False) -> DataFrame:
    """Typed request view over ``as_of - lookback <= timestamp < as_of``.

    ``as_of=None`` reads all history; ``lookback=None`` drops the lower bound.
    Repeated deliveries stay repeated. The time filter is applied to the bare
    timestamp before any JSON is parsed, so it reaches the file scan.
    """
    events = json_text_columns(raw)
    if as_of is not None:
        end = to_datetime(as_of)
        start = end - lookback if lookback is not None else None
        events = time_window(events, "timestamp", start, end)
    events = events.filter(is_request(layout))
    return extract_requests(events, layout, defaults=defaults, identifiers=identifiers)


def request_log(raw: DataFrame, layout: EventLayout = DEFAULT_LAYOUT) -> DataFrame:
    """All request events with NULLs kept and no time window."""
    return parse_requests(raw, as_of=None, defaults=False, layout=layout)


def trace_requests(raw: DataFrame, as_of=DEFAULT_AS_OF, lookback: timedelta = timedelta(days=7),
                   layout: EventLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The request view plus the request and session identifiers."""
    return parse_requests(raw, as_of, lookback, defaults=True, layout=layout, identifiers=True)


def stable_requests(req: DataFrame, as_of=DEFAULT_AS_OF, delay: timedelta = timedelta(minutes=3)) -> DataFrame:
    """Requests at least ``delay`` old, so that late arrivals are unlikely."""
    return req.filter(is_settled(as_of, delay))


def is_settled(as_of=DEFAULT_AS_OF, delay: timedelta = timedelta(minutes=3)) -> Column:
    return F.col("event_timestamp") <= ntz(to_datetime(as_of) - delay)


def localize_requests(req: DataFrame, eastern: str = "America/New_York",
                      pacific: str = "America/Los_Angeles") -> DataFrame:
    """Adds Eastern and Pacific wall-clock times and the Eastern business day.

    ``convert_timezone`` on a zone-less value does not consult the session
    zone, so the result is the same under any session setting.
    """
    et = F.convert_timezone(F.lit("UTC"), F.lit(eastern), F.col("event_timestamp"))
    pt = F.convert_timezone(F.lit("UTC"), F.lit(pacific), F.col("event_timestamp"))
    return (req.withColumn("event_timestamp_et", et)
               .withColumn("event_timestamp_pt", pt)
               .withColumn("business_day_et", F.to_date(F.col("event_timestamp_et"))))


INGEST_COLUMNS = ["event_timestamp", "observed_timestamp", "event_date", "service_name", "database_name",
                  "schema_name", "user_name", "role_name", "query_text", "response_time_ms", "status_code",
                  "result_limit", "operation_type", "request_id", "session_id"]


def ingest_requests(raw: DataFrame, layout: EventLayout = DEFAULT_LAYOUT) -> tuple[DataFrame, DataFrame]:
    """Split the whole log into typed request rows and quarantined ones.

    A request row whose ``value`` is not a JSON object is quarantined with
    its reason; every other request row is typed, with NULLs kept.
    """
    requests = json_text_columns(raw).filter(is_request(layout)).withColumn("_ok", is_json_object(F.col("value")))
    typed = extract_requests(requests.filter(F.col("_ok")), layout, defaults=False, identifiers=True,
                             keep=("observed_timestamp",))
    typed = typed.withColumn("event_date", F.to_date("event_timestamp")).select(*INGEST_COLUMNS)
    quarantine = (requests.filter(~F.col("_ok"))
                  .select(F.col("timestamp").alias("event_timestamp"), "observed_timestamp", "record",
                          "record_attributes", "value",
                          F.when(F.col("value").isNull(), F.lit("value is NULL"))
                           .otherwise(F.lit("value is not a JSON object")).alias("reason")))
    return typed, quarantine
