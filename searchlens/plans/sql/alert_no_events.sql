, ticks AS (
  SELECT TIMESTAMP '2025-01-01 00:30:00' + i * INTERVAL 15 MINUTE AS t FROM range(0, 8639) r(i)
), seen AS (
  SELECT DISTINCT t FROM ticks JOIN ev ON ev.ev_name = 'SEARCH_REQUEST' AND ev.ts >= ticks.t - INTERVAL 30 MINUTE
    AND ev.ts < ticks.t
)
SELECT 'no_events' AS alert_name, t AS evaluated_at, CAST(NULL AS VARCHAR) AS alert_key, 0.0 AS observed,
       0.0 AS threshold
FROM ticks WHERE t NOT IN (SELECT t FROM seen)
