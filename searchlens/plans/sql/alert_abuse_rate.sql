, m AS (
  SELECT user_name, role_name, service_name,
         CAST((epoch(date_trunc('minute', event_timestamp)) - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 60 AS BIGINT) AS mi,
         count(*) AS rpm
  FROM log GROUP BY ALL
), busy AS (
  SELECT * FROM m WHERE rpm > 50
), t AS (
  SELECT busy.*, unnest(range(CAST(ceil((mi + 1) / 2.0) AS BIGINT), CAST(floor((mi + 60) / 2.0) AS BIGINT) + 1)) AS k
  FROM busy
)
SELECT 'abuse_rate' AS alert_name, TIMESTAMP '2025-01-01 00:00:00' + k * INTERVAL 120 SECOND AS evaluated_at,
       concat_ws('|', coalesce(user_name, ''), coalesce(role_name, ''), coalesce(service_name, '')) AS alert_key,
       CAST(max(rpm) AS DOUBLE) AS observed, 50.0 AS threshold
FROM t WHERE k BETWEEN 0 AND 64800 GROUP BY k, user_name, role_name, service_name
