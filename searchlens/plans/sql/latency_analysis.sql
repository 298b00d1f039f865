, g AS (
  SELECT service_name, date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS n,
         CAST(sum(response_time_ms) AS BIGINT) AS s,
         quantile_cont(response_time_ms, 0.5) AS p50, quantile_cont(response_time_ms, 0.9) AS p90,
         quantile_cont(response_time_ms, 0.95) AS p95, quantile_cont(response_time_ms, 0.99) AS p99,
         max(response_time_ms) AS mx,
         count(*) FILTER (WHERE response_time_ms > 3000) AS crit,
         count(*) FILTER (WHERE response_time_ms BETWEEN 1000 AND 3000) AS med,
         count(*) FILTER (WHERE response_time_ms < 1000) AS fast
  FROM req WHERE response_time_ms > 0 GROUP BY ALL
), r AS (
  SELECT *, CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95r FROM g
)
SELECT service_name, hour_bucket, n AS request_count, ((200 * s + n) // (2 * n)) / 100.0 AS avg_latency_ms,
       CAST(round(CAST(p50 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p50_ms,
       CAST(round(CAST(p90 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p90_ms, p95r AS p95_ms,
       CAST(round(CAST(p99 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p99_ms, mx AS max_latency_ms,
       crit AS critical_slow_count, med AS medium_slow_count, fast AS fast_count,
       CASE WHEN p95r > 3000 THEN 'CRITICAL' WHEN p95r > 1500 THEN 'DEGRADED' WHEN p95r > 1000 THEN 'ACCEPTABLE'
            ELSE 'HEALTHY' END AS latency_health,
       ((20000 * crit + n) // (2 * n)) / 100.0 AS pct_critical_slow
FROM r
