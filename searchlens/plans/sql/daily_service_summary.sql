, g AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name, user_name, role_name, count(*) AS n,
         CAST(sum(response_time_ms) AS BIGINT) AS s, quantile_cont(response_time_ms, 0.5) AS p50,
         quantile_cont(response_time_ms, 0.95) AS p95, quantile_cont(response_time_ms, 0.99) AS p99,
         max(response_time_ms) AS mx, count(*) FILTER (WHERE status_code <> 200) AS e, count(DISTINCT query_text) AS uq
  FROM req WHERE event_timestamp <= TIMESTAMP '2025-03-31 23:57:00' GROUP BY ALL
), hm AS (SELECT hour_bucket, service_name, user_name, role_name, n AS request_count,
       sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_latency_ms,
       CAST(round(CAST(p50 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p50_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_ms,
       CAST(round(CAST(p99 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p99_ms, mx AS max_latency_ms, e AS error_count,
       ((20000 * e + n) // (2 * n)) / 100.0 AS error_rate_pct, uq AS unique_queries
FROM g
)
, dd AS (
  SELECT CAST(date_trunc('day', hour_bucket) AS TIMESTAMP) AS day_bucket, service_name,
         CAST(sum(request_count) AS BIGINT) AS r, count(DISTINCT user_name) AS u, avg(avg_latency_ms) AS m,
         max(p95_ms) AS p, CAST(sum(error_count) AS BIGINT) AS e
  FROM hm GROUP BY ALL
)
SELECT day_bucket, service_name, r AS daily_requests, u AS daily_active_users,
       CAST(round(CAST(m AS DECIMAL(38,6)), 2) AS DOUBLE) AS avg_latency_ms, p AS peak_p95_ms, e AS daily_errors,
       ((20000 * e + r) // (2 * r)) / 100.0 AS daily_error_rate_pct
FROM dd
