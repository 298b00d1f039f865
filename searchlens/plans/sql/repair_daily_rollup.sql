, runs AS (
  SELECT metric_date, started_at, rows_written FROM job_runs
  WHERE job_name = 'daily_rollup' AND status = 'SUCCEEDED' AND completed_at <= TIMESTAMP '2025-04-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY completed_at DESC, run_id DESC) = 1
), days AS (
  SELECT ts::DATE AS metric_date, observed_timestamp FROM ev
  WHERE ev_name = 'SEARCH_REQUEST' AND ts < TIMESTAMP '2025-04-01 00:00:00' AND observed_timestamp <= TIMESTAMP '2025-04-01 00:00:00'
), counts AS (
  SELECT metric_date, started_at AS last_run_at,
         count(*) FILTER (rows_written > 0 AND observed_timestamp <= started_at) AS stored_requests, count(*) AS current_requests
  FROM days LEFT JOIN runs USING (metric_date) GROUP BY ALL
)
SELECT *, current_requests - stored_requests AS missing_requests FROM counts WHERE stored_requests < current_requests
