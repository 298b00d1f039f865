--standalone
WITH r AS (
  SELECT test_suite_run_id AS suite_run_id, count(*) AS total, count(*) FILTER (WHERE passed) AS passed
  FROM check_results GROUP BY ALL
), s AS (
  SELECT k.started_at, k.run_duration_sec, coalesce(r.total, 0) AS total, coalesce(r.passed, 0) AS passed,
         CASE WHEN coalesce(r.total, 0) > 0 THEN ((2000 * r.passed + r.total) // (2 * r.total)) / 10.0 END AS rate
  FROM check_runs k LEFT JOIN r USING (suite_run_id)
  WHERE k.started_at >= TIMESTAMP '2025-03-01 00:00:00' AND k.started_at < TIMESTAMP '2025-04-01 00:00:00'
)
SELECT CAST(started_at AS DATE) AS test_date, count(*) AS runs_per_day,
       CAST(round(CAST(avg(rate) AS DECIMAL(38,6)), 1) AS DOUBLE) AS avg_pass_rate, min(rate) AS min_pass_rate,
       count(*) FILTER (WHERE total - passed > 0) AS failed_runs,
       CASE WHEN count(run_duration_sec) > 0 THEN
         ((2 * CAST(sum(run_duration_sec) AS BIGINT) + count(run_duration_sec)) // (2 * count(run_duration_sec))) * 1.0
       END AS avg_duration_sec
FROM s GROUP BY ALL
