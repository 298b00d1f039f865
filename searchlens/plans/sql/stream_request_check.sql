SELECT count(*) AS new_event_count, count(*) FILTER (WHERE response_time_ms > 3000) AS high_latency_count,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS error_count,
       CASE WHEN count(*) > 0 THEN
         ((20000 * count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) + count(*)) // (2 * count(*))) / 100.0
       END AS error_rate_pct
FROM log
