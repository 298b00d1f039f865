, k AS (
  SELECT service_name, response_time_ms,
         CAST(floor((epoch(date_trunc('second', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 300) AS BIGINT) AS j
  FROM log WHERE response_time_ms IS NOT NULL
), t AS (
  SELECT service_name, response_time_ms, j + 1 AS tick FROM k UNION ALL
  SELECT service_name, response_time_ms, j + 2 FROM k UNION ALL
  SELECT service_name, response_time_ms, j + 3 FROM k
)
SELECT 'latency_p95' AS alert_name, TIMESTAMP '2025-01-01 00:00:00' + tick * INTERVAL 300 SECOND AS evaluated_at,
       service_name AS alert_key, quantile_cont(response_time_ms, 0.95) AS observed, 3000.0 AS threshold
FROM t WHERE tick BETWEEN 0 AND 25920 GROUP BY tick, service_name
HAVING quantile_cont(response_time_ms, 0.95) > 3000
