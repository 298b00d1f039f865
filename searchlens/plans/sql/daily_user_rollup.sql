, g AS (
  SELECT CAST(event_timestamp AS DATE) AS metric_date, service_name, user_name, role_name, count(*) AS n,
         CAST(sum(response_time_ms) AS BIGINT) AS s, count(response_time_ms) AS c,
         quantile_cont(response_time_ms, 0.5) AS p50, quantile_cont(response_time_ms, 0.95) AS p95,
         quantile_cont(response_time_ms, 0.99) AS p99, max(response_time_ms) AS mx,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS e,
         count(DISTINCT query_text) AS uq
  FROM log
  WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
)
SELECT metric_date, service_name, user_name, role_name, n AS total_requests,
       CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END AS avg_latency_ms,
       CAST(round(CAST(p50 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p50_latency_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_latency_ms,
       CAST(round(CAST(p99 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p99_latency_ms,
       CAST(mx AS DOUBLE) AS max_latency_ms, e AS error_count, ((20000 * e + n) // (2 * n)) / 100.0 AS error_rate_pct,
       uq AS unique_queries
FROM g
