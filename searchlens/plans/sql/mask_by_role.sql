SELECT event_timestamp, service_name, user_name, role_name,
       substring(CASE WHEN regexp_matches(query_text, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN '***SSN_DETECTED***'
            WHEN regexp_matches(query_text, '[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}') THEN '***CC_DETECTED***'
            WHEN regexp_matches(query_text, '(?i)(password|passwd|pwd|secret|token)') THEN '***CREDENTIAL_DETECTED***'
            ELSE regexp_replace(query_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '***EMAIL***', 'g')
       END, 1, 10) || '***REDACTED***' AS query_text,
       response_time_ms, status_code, CAST(NULL AS VARCHAR) AS raw_event
FROM req
