, g AS (
  SELECT CAST(event_timestamp AS DATE) AS metric_date, service_name, count(*) AS n,
         count(DISTINCT user_name) AS u, CAST(sum(response_time_ms) AS BIGINT) AS s, count(response_time_ms) AS c,
         quantile_cont(response_time_ms, 0.95) AS p95,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS e
  FROM log
  WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), p AS (
  SELECT arg_max(credit_per_req, effective_from) AS price FROM pricing_config
  WHERE service_type = 'SEARCH_SERVICE' AND effective_from <= DATE '2025-03-31'
    AND (effective_to IS NULL OR DATE '2025-03-31' <= effective_to)
)
SELECT metric_date, service_name, n AS total_requests, u AS unique_users,
       CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END AS avg_latency_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_latency_ms, e AS error_count,
       ((20000 * e + n) // (2 * n)) / 100.0 AS error_rate_pct, n * (SELECT price FROM p) AS total_estimated_credits
FROM g
