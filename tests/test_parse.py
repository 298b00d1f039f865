"""Parsing of the raw event log: defaults, lenient numbers, windows."""

from __future__ import annotations

from searchlens.operators import parse
from events import raw_log, request

AS_OF = "2025-04-01 00:00:00"


def test_lenient_numbers_and_defaults(spark):
    rows = [request("2025-03-31 10:00:00", latency=None, query=None),
            request("2025-03-31 10:00:01", latency="n/a"),
            request("2025-03-31 10:00:02", latency="12.5", status="404"),
            request("2025-03-31 10:00:03", latency="412", limit="5"),
            # deliberately truncated payload, made up for the test
            request("2025-03-31 10:00:04", value_text='{"obs.response_time_ms": 255, "obs.req')]
    out = parse.parse_requests(raw_log(spark, rows), AS_OF).orderBy("event_timestamp").collect()
    assert [r.response_time_ms for r in out] == [-1, -1, 13, 412, -1]
    assert [r.status_code for r in out] == [200, 200, 404, 200, -1]
    assert out[0].query_text == "NULL_QUERY" and out[4].query_text == "NULL_QUERY"
    assert out[3].result_limit == 5
    assert out[4].service_name == "product_search"


def test_json_null_latency_reads_default(spark):
    row = request("2025-03-31 10:00:00", value_text='{"obs.response_time_ms": null, "obs.response_status_code": 200}')
    out = parse.parse_requests(raw_log(spark, [row]), AS_OF).collect()
    assert out[0].response_time_ms == -1 and out[0].status_code == 200


def test_defaults_off_keeps_nulls(spark):
    rows = [request("2025-03-31 10:00:00", latency=None, status=None, query=None)]
    out = parse.parse_requests(raw_log(spark, rows), AS_OF, defaults=False).collect()
    assert (out[0].response_time_ms, out[0].status_code, out[0].query_text) == (None, None, None)


def test_window_edges_and_event_kinds(spark):
    rows = [request("2025-03-25 00:00:00"), request("2025-04-01 00:00:00"), request("2025-03-24 23:59:59"),
            request("2025-03-30 00:00:00", name="search_request"),
            request("2025-03-30 00:00:00", name="SEARCH_REQUEST_V2")]
    out = parse.parse_requests(raw_log(spark, rows), AS_OF).collect()
    assert [str(r.event_timestamp) for r in out] == ["2025-03-25 00:00:00"]


def test_repeated_rows_stay(spark):
    row = request("2025-03-31 10:00:00")
    assert parse.parse_requests(raw_log(spark, [row, row]), AS_OF).count() == 2


def test_localize_is_zone_independent(spark):
    rows = [request("2024-03-10 07:30:00")]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = parse.localize_requests(parse.parse_requests(raw_log(spark, rows), "2024-03-11 00:00:00")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(out[0].event_timestamp_et) == "2024-03-10 03:30:00"
    assert str(out[0].business_day_et) == "2024-03-10"


def test_ingest_quarantines_unreadable_payloads(spark):
    rows = [request("2025-03-31 10:00:00"),
            request("2025-03-31 10:00:01", value_text='{"obs.response_time_ms": 1'),
            request("2025-03-31 10:00:02", name="OTHER")]
    typed, quarantine = parse.ingest_requests(raw_log(spark, rows))
    assert typed.count() == 1
    assert [r.reason for r in quarantine.collect()] == ["value is not a JSON object"]


def test_variant_payloads_parse_like_text(spark):
    from pyspark.sql import functions as F
    rows = [request("2025-03-31 10:00:00", latency="12.5"), request("2025-03-31 10:00:01", latency=None)]
    text = raw_log(spark, rows)
    variant = text.select("timestamp", "observed_timestamp", *[F.parse_json(c).alias(c)
                                                              for c in ("record", "record_attributes", "value")])
    a = parse.parse_requests(text, AS_OF).drop("raw_event").orderBy("event_timestamp").collect()
    b = parse.parse_requests(variant, AS_OF).drop("raw_event").orderBy("event_timestamp").collect()
    assert a == b and [r.response_time_ms for r in b] == [13, -1]


def test_payload_cut_inside_the_body_reads_as_unparseable(spark):
    # A made-up payload cut off right after the body's first key.
    text = ('{"obs.response_time_ms":1644,"obs.response_status_code":200,"obs.operation_type":"QUERY",'
            '"obs.request_body":{"query"')
    out = parse.parse_requests(raw_log(spark, [request("2025-03-31 10:00:00", value_text=text)]), AS_OF).first()
    assert (out.response_time_ms, out.status_code, out.query_text, out.operation_type) == (-1, -1, "NULL_QUERY", None)
