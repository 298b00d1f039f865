, g AS (
  SELECT user_name, query_text, count(*) AS n, min(event_timestamp) AS f, max(event_timestamp) AS l
  FROM req WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY ALL HAVING count(*) >= 2
), r AS (
  SELECT *, CAST(epoch(date_trunc('second', l)) - epoch(date_trunc('second', f)) AS BIGINT) AS d FROM g
)
SELECT user_name, query_text, n AS repeat_count, f AS first_attempt, l AS last_attempt, d AS session_duration_sec,
       CASE WHEN n >= 5 AND d < 300 THEN 'HIGH_FRUSTRATION' WHEN n >= 3 THEN 'MODERATE_FRUSTRATION' ELSE 'NORMAL' END
         AS frustration_level
FROM r
