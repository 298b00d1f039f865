, d AS (
  SELECT "timestamp" AS event_timestamp, min(observed_timestamp) AS first_observed,
         max(observed_timestamp) AS last_observed, count(*) AS deliveries, record_attributes, value
  FROM obs_events WHERE CASE WHEN json_valid(record) THEN json_extract_string(record, '$.name') END = 'SEARCH_REQUEST'
  GROUP BY "timestamp", record, record_attributes, value
), p AS (
  SELECT *, CASE WHEN json_valid(record_attributes) THEN record_attributes END AS attrs,
         CASE WHEN json_valid(value) THEN value END AS val FROM d
)
SELECT event_timestamp, first_observed, last_observed, deliveries,
       json_extract_string(attrs, '$."obs.object.name"') AS service_name,
       json_extract_string(attrs, '$."obs.user.name"') AS user_name,
       json_extract_string(attrs, '$."obs.role.name"') AS role_name,
       json_extract_string(val, '$."obs.request_body".query') AS query_text,
       TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.response_time_ms"') AS DECIMAL(38,0)) AS BIGINT) AS response_time_ms,
       TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.response_status_code"') AS DECIMAL(38,0)) AS BIGINT) AS status_code,
       json_extract_string(val, '$."obs.request_body".request_id') AS request_id
FROM p
