--standalone
WITH latest AS (
  SELECT suite_run_id FROM check_runs ORDER BY started_at DESC, suite_run_id DESC LIMIT 1
)
SELECT test_run_id, test_category, test_id, test_name, test_description, expected_result, actual_result,
       execution_time_ms, executed_at
FROM check_results WHERE passed = false AND test_suite_run_id IN (SELECT suite_run_id FROM latest)
