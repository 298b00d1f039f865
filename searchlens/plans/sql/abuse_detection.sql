, m AS (
  SELECT user_name, role_name, service_name, date_trunc('minute', event_timestamp) AS minute, count(*) AS rpm
  FROM log
  WHERE event_timestamp >= TIMESTAMP '2025-03-31 23:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), t AS (
  SELECT user_name, role_name, service_name, max(rpm) AS peak_rpm, avg(rpm) AS avg_rpm, count(*) AS active_minutes,
         CAST(sum(rpm) AS BIGINT) AS total_requests_1h
  FROM m GROUP BY ALL
)
SELECT user_name, role_name, service_name, peak_rpm, avg_rpm, active_minutes, total_requests_1h,
       CASE WHEN peak_rpm > 100 THEN 'CRITICAL_ABUSE' WHEN peak_rpm > 50 THEN 'HIGH_RATE'
            WHEN total_requests_1h > 10000 THEN 'SUSTAINED_HIGH_VOLUME' ELSE 'NORMAL' END AS abuse_classification
FROM t
