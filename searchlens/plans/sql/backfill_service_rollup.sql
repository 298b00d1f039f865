, g AS (
  SELECT CAST(event_timestamp AS DATE) AS metric_date, service_name, count(*) AS n,
         count(DISTINCT user_name) AS u, CAST(sum(response_time_ms) AS BIGINT) AS s, count(response_time_ms) AS c,
         quantile_cont(response_time_ms, 0.95) AS p95,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS e
  FROM log
  WHERE event_timestamp >= TIMESTAMP '2025-01-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), d AS (
  SELECT DISTINCT metric_date FROM g
), p AS (
  SELECT d.metric_date, arg_max(credit_per_req, effective_from) AS price
  FROM d LEFT JOIN pricing_config k ON k.service_type = 'SEARCH_SERVICE' AND k.effective_from <= d.metric_date
    AND (k.effective_to IS NULL OR d.metric_date <= k.effective_to)
  GROUP BY d.metric_date
)
SELECT metric_date, service_name, n AS total_requests, u AS unique_users,
       CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END AS avg_latency_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_latency_ms, e AS error_count,
       ((20000 * e + n) // (2 * n)) / 100.0 AS error_rate_pct, n * coalesce(p.price, 0.001) AS total_estimated_credits
FROM g JOIN p USING (metric_date)
