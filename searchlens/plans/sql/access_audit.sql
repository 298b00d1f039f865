--standalone
SELECT a.query_id, a.query_start_time, a.user_name, q.role_name, q.query_text,
       list_transform(a.direct_objects_accessed, lambda o: o.objectName) AS direct_objects_accessed
FROM access_log a JOIN query_log q USING (query_id)
WHERE coalesce(list_bool_or(list_transform(a.direct_objects_accessed,
        lambda o: o.objectName = 'OBS_DB' OR starts_with(o.objectName, 'OBS_DB.'))), false)
