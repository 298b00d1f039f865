SELECT service_name, date_trunc('day', event_timestamp)::TIMESTAMP AS day_bucket, count(*) AS daily_requests,
       count(DISTINCT user_name) AS unique_users, avg(response_time_ms) AS avg_latency_ms,
       count(*) FILTER (WHERE status_code <> 200) AS daily_errors
FROM req GROUP BY ALL
