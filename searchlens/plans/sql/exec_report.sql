, t AS (
  SELECT count(*) AS total_requests, count(DISTINCT service_name) AS distinct_services,
         count(DISTINCT user_name) AS distinct_users, CAST(sum(response_time_ms) AS BIGINT) AS s,
         count(*) FILTER (WHERE status_code <> 200) AS e,
         quantile_cont(response_time_ms, 0.95) AS p95, quantile_cont(response_time_ms, 0.99) AS p99
  FROM req
), latest AS (
  SELECT suite_run_id FROM check_runs ORDER BY started_at DESC, suite_run_id DESC LIMIT 1
), c AS (
  SELECT count(*) AS total_tests, count(*) FILTER (WHERE passed) AS passed_count,
         count(*) FILTER (WHERE passed = false) AS failed_count
  FROM check_results WHERE test_suite_run_id IN (SELECT suite_run_id FROM latest)
), r AS (
  SELECT total_requests, distinct_services, distinct_users,
         CASE WHEN total_requests > 0 THEN sign(s) * ((20 * abs(s) + total_requests) // (2 * total_requests)) / 10.0 END AS avg_latency_ms,
         CASE WHEN total_requests > 0 THEN ((2000 * e + total_requests) // (2 * total_requests)) / 10.0 END AS error_rate_pct,
         total_tests, passed_count, failed_count,
         CASE WHEN total_tests > 0 THEN ((200 * passed_count + total_tests) // (2 * total_tests)) * 1.0 END AS pass_rate_pct,
         CAST(round(CAST(p95 AS DECIMAL(38,6)), 1) AS DOUBLE) AS p95_ms, CAST(round(CAST(p99 AS DECIMAL(38,6)), 1) AS DOUBLE) AS p99_ms
  FROM t, c
)
SELECT *, p95_ms <= 1500 AS p95_compliant, p99_ms <= 3000 AS p99_compliant, error_rate_pct > 1 AS error_sla_breached,
       error_rate_pct > 5 AS error_highlight
FROM r
