SELECT service_name, user_name, event_timestamp, response_time_ms,
       CASE WHEN response_time_ms > 5000 THEN 'CRITICAL (>5s)' WHEN response_time_ms > 3000 THEN 'HIGH (3-5s)'
            WHEN response_time_ms > 1000 THEN 'MEDIUM (1-3s)' WHEN response_time_ms > 500 THEN 'LOW (500ms-1s)'
            ELSE 'FAST (<500ms)' END AS latency_bucket, query_text
FROM req WHERE response_time_ms > 0
