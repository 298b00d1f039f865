--standalone
WITH ticks AS (
  SELECT TIMESTAMP '2025-01-01 01:00:00' + i * INTERVAL 1 HOUR AS t FROM range(0, 2160) r(i)
), m AS (
  SELECT start_time, credits_used FROM warehouse_metering WHERE warehouse_name = 'OBS_MONITOR_WH'
)
SELECT 'daily_cost' AS alert_name, t AS evaluated_at, CAST(NULL AS VARCHAR) AS alert_key,
       CAST(sum(credits_used) AS DOUBLE) AS observed, 10.0 AS threshold
FROM ticks JOIN m ON m.start_time >= CAST(CAST(t - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP) AND m.start_time < t
GROUP BY t HAVING sum(credits_used) > 10
