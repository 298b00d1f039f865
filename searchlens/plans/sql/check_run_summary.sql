--standalone
WITH r AS (
  SELECT test_suite_run_id AS suite_run_id, count(*) AS total, count(*) FILTER (WHERE passed) AS passed
  FROM check_results GROUP BY ALL
), j AS (
  SELECT k.suite_run_id, k.started_at, k.completed_at, coalesce(r.total, 0) AS total, coalesce(r.passed, 0) AS passed,
         k.run_duration_sec, k.triggered_by, k.trigger_type
  FROM check_runs k LEFT JOIN r USING (suite_run_id)
)
SELECT suite_run_id, started_at, completed_at, total AS total_tests, passed AS passed_tests,
       total - passed AS failed_tests,
       CASE WHEN total > 0 THEN ((2000 * passed + total) // (2 * total)) / 10.0 END AS pass_rate_pct,
       CASE WHEN total - passed = 0 THEN 'ALL_PASSED' ELSE 'HAS_FAILURES' END AS overall_status,
       run_duration_sec, triggered_by, trigger_type
FROM j
