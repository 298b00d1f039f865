SELECT user_name, role_name, count(*) AS total_requests, avg(response_time_ms) AS avg_latency_ms,
       max(response_time_ms) AS max_latency_ms, count(*) FILTER (WHERE status_code <> 200) AS error_count,
       min(event_timestamp) AS first_request, max(event_timestamp) AS last_request
FROM req GROUP BY ALL
