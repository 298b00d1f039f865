, g AS (
  SELECT role_name AS tenant_identifier, service_name, CAST(event_timestamp AS DATE) AS usage_date, count(*) AS n,
         count(DISTINCT user_name) AS u, CAST(sum(response_time_ms) AS BIGINT) AS s,
         quantile_cont(response_time_ms, 0.95) AS p95, count(*) FILTER (WHERE status_code <> 200) AS e
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
)
SELECT tenant_identifier, service_name, usage_date, n AS daily_requests, u AS active_users,
       sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_latency_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_latency_ms, e AS error_count,
       ((20000 * e + n) // (2 * n)) / 100.0 AS error_rate_pct
FROM g
