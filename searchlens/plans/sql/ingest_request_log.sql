, typed AS (
  SELECT ts AS event_timestamp, observed_timestamp, CAST(ts AS DATE) AS event_date,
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
         json_extract_string(val, '$."obs.request_body".request_id') AS request_id,
         json_extract_string(val, '$."obs.request_body".session_id') AS session_id
  FROM ev WHERE ev_name = 'SEARCH_REQUEST' AND val IS NOT NULL AND json_type(val) = 'OBJECT'
)
SELECT * FROM typed
