, a AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00') AS d,
         count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00' AND status_code <> 200) AS e,
         quantile_cont(response_time_ms, 0.95) FILTER (WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00'
                                                      AND response_time_ms > 0) AS p95,
         count(DISTINCT user_name) AS users,
         count(DISTINCT service_name) FILTER (WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00') AS services
  FROM req
)
SELECT 'TOTAL_REQUESTS_7D' AS metric_name, CAST(total AS VARCHAR) AS metric_value FROM a
UNION ALL SELECT 'ERROR_RATE_24H', CASE WHEN d > 0 THEN CAST(CAST(((20000 * e + d) // (2 * d)) / 100.0 AS DECIMAL(38,2)) AS VARCHAR) END FROM a
UNION ALL SELECT 'P95_LATENCY_24H', CAST(CAST(round(CAST(p95 AS DECIMAL(38,6)), 0) AS BIGINT) AS VARCHAR) FROM a
UNION ALL SELECT 'UNIQUE_USERS_7D', CAST(users AS VARCHAR) FROM a
UNION ALL SELECT 'ACTIVE_SERVICES', CAST(services AS VARCHAR) FROM a
