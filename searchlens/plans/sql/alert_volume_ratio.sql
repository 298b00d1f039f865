, b AS (
  SELECT CAST(floor((epoch(date_trunc('second', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 1800) AS BIGINT) AS j,
         count(*) AS c
  FROM log WHERE event_timestamp < TIMESTAMP '2025-04-01 00:00:00' GROUP BY ALL
), t AS (
  SELECT range AS k FROM range(0, 4321)
), per AS (
  SELECT k, coalesce(sum(c) FILTER (WHERE j >= k - 2 AND j < k), 0) AS cur,
         coalesce(sum(c) FILTER (WHERE j >= k - 336 AND j < k - 48), 0) AS base
  FROM t JOIN b ON b.j >= t.k - 336 AND b.j < t.k GROUP BY k
)
SELECT 'volume_ratio' AS alert_name, TIMESTAMP '2025-01-01 00:00:00' + k * INTERVAL 1800 SECOND AS evaluated_at,
       CAST(NULL AS VARCHAR) AS alert_key, CAST(cur AS DOUBLE) AS observed, base / 144.0 * 3.0 AS threshold
FROM per WHERE base > 0 AND cur > base / 144.0 * 3.0
