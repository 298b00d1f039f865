, h AS (
  SELECT date_trunc('hour', ts) AS hb, count(*) AS c
  FROM ev
  WHERE ev_name = 'SEARCH_REQUEST' AND ts >= TIMESTAMP '2025-03-04 00:00:00' AND ts < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY ALL
), base AS (
  SELECT CAST(dayofweek(hb) AS INTEGER) AS dow, CAST(hour(hb) AS INTEGER) AS hr,
         CAST(round(CAST(avg(c) + 3 * coalesce(stddev_samp(c), 0) AS DECIMAL(38,6)), 0) AS DOUBLE) AS spike
  FROM h GROUP BY ALL
), b AS (
  SELECT CAST(floor((epoch(date_trunc('second', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 1800) AS BIGINT) AS j,
         count(*) AS c
  FROM log GROUP BY ALL
), per AS (
  SELECT k.range AS k, sum(c) AS cur FROM range(0, 4321) k JOIN b ON b.j >= k.range - 2 AND b.j < k.range GROUP BY k.range
), t AS (
  SELECT k, cur, TIMESTAMP '2025-01-01 00:00:00' + k * INTERVAL 1800 SECOND AS tt FROM per
)
SELECT 'volume_contextual' AS alert_name, tt AS evaluated_at, CAST(NULL AS VARCHAR) AS alert_key,
       CAST(cur AS DOUBLE) AS observed, spike AS threshold
FROM t JOIN base ON base.dow = dayofweek(tt) AND base.hr = hour(tt)
WHERE cur > spike
