--standalone
WITH snaps AS (
  SELECT service_name, check_timestamp, bool_or(coalesce(indexing_state <> 'ACTIVE', false)) AS stale
  FROM freshness_log GROUP BY ALL
), ticks AS (
  SELECT TIMESTAMP '2025-01-01 00:00:00' + i * INTERVAL 10 MINUTE AS t FROM range(0, 12961) r(i)
), pairs AS (
  SELECT t, service_name FROM ticks, (SELECT DISTINCT service_name FROM snaps)
), latest AS (
  SELECT p.t, p.service_name, s.stale FROM pairs p ASOF JOIN snaps s
    ON p.service_name = s.service_name AND p.t >= s.check_timestamp
)
SELECT 'stale_index' AS alert_name, t AS evaluated_at, service_name AS alert_key, 1.0 AS observed, 0.0 AS threshold
FROM latest WHERE stale
