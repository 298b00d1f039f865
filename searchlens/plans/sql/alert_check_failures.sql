--standalone
WITH r AS (
  SELECT test_suite_run_id AS suite_run_id, count(*) AS total, count(*) FILTER (WHERE passed) AS passed
  FROM check_results GROUP BY ALL
), s AS (
  SELECT k.suite_run_id, k.completed_at, coalesce(r.total, 0) - coalesce(r.passed, 0) AS failed
  FROM check_runs k LEFT JOIN r USING (suite_run_id)
)
SELECT 'check_failures' AS alert_name, date_trunc('hour', completed_at) + INTERVAL 1 HOUR AS evaluated_at,
       suite_run_id AS alert_key, CAST(failed AS DOUBLE) AS observed, 0.0 AS threshold
FROM s
WHERE failed > 0 AND completed_at IS NOT NULL AND completed_at >= TIMESTAMP '2025-01-01 00:00:00'
  AND completed_at < TIMESTAMP '2025-04-01 00:00:00'
