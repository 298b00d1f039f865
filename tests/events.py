"""Builders of small raw event logs for tests. Every row here is made up."""

from __future__ import annotations

import json
from datetime import datetime

from searchlens.sources.tables import SCHEMAS


def request(ts, service="product_search", user="user_1", role="ANALYST", latency=100, status=200,
            query="red shoes", limit=10, name="SEARCH_REQUEST", extra_attrs=None, value_text=None):
    """One raw event row; ``None`` leaves a key out, and ``value_text``
    replaces the whole value JSON text."""
    attrs = {"obs.object.name": service, "obs.database.name": "SHOP_DB", "obs.schema.name": "SEARCH",
             "obs.user.name": user, "obs.role.name": role}
    attrs = {k: v for k, v in attrs.items() if v is not None}
    attrs.update(extra_attrs or {})
    body = {"query": query, "limit": limit, "request_id": "rq-1", "session_id": "ss-1"}
    body = {k: v for k, v in body.items() if v is not None}
    value = {"obs.response_time_ms": latency, "obs.response_status_code": status, "obs.operation_type": "QUERY",
             "obs.request_body": body}
    value = {k: v for k, v in value.items() if v is not None}
    moment = ts if isinstance(ts, datetime) else datetime.fromisoformat(ts)
    return (moment, moment, json.dumps({"name": name}), json.dumps(attrs),
            value_text if value_text is not None else json.dumps(value))


def raw_log(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["obs_events"])
