SELECT response_time_ms AS latency_ms
FROM log
WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
ORDER BY response_time_ms DESC NULLS LAST
LIMIT 25
