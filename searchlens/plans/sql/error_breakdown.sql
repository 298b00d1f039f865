SELECT service_name AS service, status_code, count(*) AS occurrences
FROM log
WHERE event_timestamp >= TIMESTAMP '2025-03-25 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  AND status_code IS NOT NULL AND status_code <> 200
GROUP BY ALL
