SELECT query_text, count(*) AS frequency, avg(response_time_ms) AS avg_latency_ms
FROM log
WHERE event_timestamp >= TIMESTAMP '2025-03-31 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY query_text
ORDER BY frequency DESC, query_text ASC NULLS LAST
LIMIT 20
