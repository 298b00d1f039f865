, named AS (
  SELECT 'obs_events' AS table_name, json_extract_string(attrs, '$."obs.user.name"') AS user_name FROM ev
  UNION ALL SELECT 'access_log', user_name FROM access_log
  UNION ALL SELECT CASE WHEN val IS NULL OR json_type(val) <> 'OBJECT' THEN 'quarantine' ELSE 'typed_requests' END,
                   json_extract_string(attrs, '$."obs.user.name"') FROM ev WHERE ev_name = 'SEARCH_REQUEST'
  UNION ALL SELECT 'daily_user_rollup', user_name
            FROM (SELECT DISTINCT event_timestamp::DATE, service_name, user_name, role_name FROM log)
  UNION ALL SELECT 'daily_user_trends', user_name FROM (SELECT DISTINCT event_timestamp::DATE, service_name, user_name FROM log)
), names AS (
  SELECT unnest(['obs_events', 'access_log', 'typed_requests', 'quarantine', 'daily_user_rollup', 'daily_user_trends']) AS table_name
)
SELECT table_name, count(named.table_name) AS rows_before, count(*) FILTER (lower(user_name) = 'svc_catalog_sync') AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM names LEFT JOIN named USING (table_name) GROUP BY table_name
