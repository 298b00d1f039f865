, k AS (
  SELECT CAST(floor((epoch(date_trunc('second', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 1800) AS BIGINT) AS j
  FROM reqall
), t AS (
  SELECT j + 1 AS tick FROM k UNION ALL SELECT j + 2 FROM k
)
SELECT 'volume_cap' AS alert_name, TIMESTAMP '2025-01-01 00:00:00' + tick * INTERVAL 1800 SECOND AS evaluated_at,
       CAST(NULL AS VARCHAR) AS alert_key, CAST(count(*) AS DOUBLE) AS observed, 10000.0 AS threshold
FROM t WHERE tick BETWEEN 0 AND 4320 GROUP BY tick HAVING count(*) > 10000
