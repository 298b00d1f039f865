, r AS (
  SELECT date_trunc('hour', ts) AS hour_bucket, json_extract_string(attrs, '$."obs.object.name"') AS service_name,
         observed_timestamp >= TIMESTAMP '2025-03-31 15:30:00' AS fresh,
         TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.response_time_ms"') AS DECIMAL(38,0)) AS BIGINT) AS latency,
         TRY_CAST(TRY_CAST(json_extract_string(val, '$."obs.response_status_code"') AS DECIMAL(38,0)) AS BIGINT) AS status
  FROM ev WHERE ev_name = 'SEARCH_REQUEST'
)
SELECT hour_bucket, service_name, count(*) FILTER (WHERE NOT fresh) AS previous_count,
       count(*) FILTER (WHERE fresh) AS added_count, count(*) AS request_count, avg(latency) AS avg_latency_ms,
       count(*) FILTER (WHERE status <> 200) AS error_count
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE fresh) > 0
