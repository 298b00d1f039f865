-- Request views over the raw event log, for DuckDB. Reporting moment
-- 2025-04-01 00:00:00. ev: every event with its kind and parseable JSON;
-- log: request events with NULLs kept; req: the 7-day view with defaults;
-- reqall: every request with defaults.
WITH ev AS (
  SELECT "timestamp" AS ts, observed_timestamp, record_attributes, value,
         CASE WHEN json_valid(record) THEN json_extract_string(record, '$.name') END AS ev_name,
         CASE WHEN json_valid(record_attributes) THEN record_attributes END AS attrs,
         CASE WHEN json_valid(value) THEN value END AS val
  FROM obs_events
),
log AS (
  SELECT ts AS event_timestamp,
         json_extract_string(attrs, '$."obs.object.name"') AS service_name,
         json_extract_string(attrs, '$."obs.database.name"') AS database_name,
         json_extract_string(attrs, '$."obs.schema.name"') AS schema_name,
         json_extract_string(attrs, '$."obs.user.name"') AS user_name,
         json_extract_string(attrs, '$."obs.role.name"') AS role_name,
         json_extract_string(val, '$."obs.request_body".query') AS query_text,
         TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.response_time_ms"') AS DECIMAL(38,0)) AS BIGINT) AS response_time_ms,
         TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.response_status_code"') AS DECIMAL(38,0)) AS BIGINT) AS status_code,
         TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.request_body".limit') AS DECIMAL(38,0)) AS BIGINT) AS result_limit,
         json_extract_string(val, '$."obs.operation_type"') AS operation_type,
         value AS raw_event,
         json_extract_string(val, '$."obs.request_body".request_id') AS request_id,
         json_extract_string(val, '$."obs.request_body".session_id') AS session_id
  FROM ev WHERE ev_name = 'SEARCH_REQUEST'
),
reqall AS (
  SELECT event_timestamp, service_name, database_name, schema_name, user_name, role_name,
         coalesce(query_text, 'NULL_QUERY') AS query_text, coalesce(response_time_ms, -1) AS response_time_ms,
         coalesce(status_code, -1) AS status_code, result_limit, operation_type, raw_event
  FROM log
),
req AS (
  SELECT * FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-25 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
)
