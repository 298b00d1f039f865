SELECT event_timestamp, service_name, database_name, schema_name, user_name, role_name,
       coalesce(query_text, 'NULL_QUERY') AS query_text, coalesce(response_time_ms, -1) AS response_time_ms,
       coalesce(status_code, -1) AS status_code, result_limit, operation_type, raw_event, request_id, session_id
FROM log
WHERE event_timestamp >= TIMESTAMP '2025-03-25 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
