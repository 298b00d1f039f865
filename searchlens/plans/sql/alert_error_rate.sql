, k AS (
  SELECT CAST(floor((epoch(date_trunc('second', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 300) AS BIGINT) + 1 AS tick,
         status_code
  FROM reqall
)
SELECT 'error_rate' AS alert_name, TIMESTAMP '2025-01-01 00:00:00' + tick * INTERVAL 300 SECOND AS evaluated_at,
       CAST(NULL AS VARCHAR) AS alert_key,
       count(*) FILTER (WHERE status_code <> 200) * 100.0 / count(*) AS observed, 5.0 AS threshold
FROM k WHERE tick BETWEEN 0 AND 25920 GROUP BY tick
HAVING count(*) FILTER (WHERE status_code <> 200) * 100.0 / count(*) > 5
