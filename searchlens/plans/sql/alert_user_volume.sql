, k AS (
  SELECT user_name, CAST(floor((epoch(date_trunc('second', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 120) AS BIGINT) AS j,
         count(*) AS c
  FROM reqall GROUP BY ALL
), t AS (
  SELECT user_name, c, unnest(range(j + 1, j + 31)) AS tick FROM k
)
SELECT 'user_volume' AS alert_name, TIMESTAMP '2025-01-01 00:00:00' + tick * INTERVAL 120 SECOND AS evaluated_at,
       user_name AS alert_key, CAST(sum(c) AS DOUBLE) AS observed, 10000.0 AS threshold
FROM t WHERE tick BETWEEN 0 AND 64800 GROUP BY tick, user_name HAVING sum(c) > 10000
