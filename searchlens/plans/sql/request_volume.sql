SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name AS service, count(*) AS requests
FROM log
WHERE event_timestamp >= TIMESTAMP '2025-03-25 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY ALL
