, g AS (
  SELECT service_name, date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS n,
         CAST(sum(response_time_ms) AS BIGINT) AS s, count(response_time_ms) AS c,
         quantile_cont(response_time_ms, 0.5) AS p50, quantile_cont(response_time_ms, 0.95) AS p95,
         quantile_cont(response_time_ms, 0.99) AS p99, max(response_time_ms) AS mx,
         count(*) FILTER (WHERE status_code <> 200) AS e
  FROM req GROUP BY ALL
)
SELECT service_name, hour_bucket, n AS request_count,
       sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 AS avg_latency_ms,
       CAST(round(CAST(p50 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p50_latency_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_latency_ms,
       CAST(round(CAST(p99 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p99_latency_ms,
       mx AS max_latency_ms, e AS error_count, ((20000 * e + n) // (2 * n)) / 100.0 AS error_rate_pct
FROM g
