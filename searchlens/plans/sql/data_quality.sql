, w AS (
  SELECT date_trunc('hour', ts) AS hour_bucket, coalesce(ev_name = 'SEARCH_REQUEST', false) AS is_req,
         coalesce(list_contains(json_keys(attrs), 'obs.object.name'), false) AS has_service,
         coalesce(list_contains(json_keys(val), 'obs.response_time_ms'), false) AS has_latency,
         coalesce(list_contains(json_keys(val), 'obs.response_status_code'), false) AS has_status
  FROM ev WHERE ts >= TIMESTAMP '2025-03-31 00:00:00' AND ts < TIMESTAMP '2025-04-01 00:00:00'
), g AS (
  SELECT hour_bucket, count(*) AS t, count(*) FILTER (WHERE is_req) AS s,
         count(*) FILTER (WHERE is_req AND NOT has_service) AS ns,
         count(*) FILTER (WHERE is_req AND NOT has_latency) AS nl,
         count(*) FILTER (WHERE is_req AND NOT has_status) AS nst
  FROM w GROUP BY ALL
)
SELECT hour_bucket, t AS total_events, s AS search_events, ((20000 * s + t) // (2 * t)) / 100.0 AS pct_valid_events,
       ns AS null_service_name, nl AS null_latency, nst AS null_status_code,
       CASE WHEN ns * 100 > s * 5 THEN 'FAIL' WHEN nl * 100 > s * 10 THEN 'WARNING' ELSE 'PASS' END AS data_quality_status
FROM g
