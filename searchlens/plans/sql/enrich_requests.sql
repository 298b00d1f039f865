SELECT *, sha256(coalesce(query_text, 'NULL') || '|' || coalesce(user_name, '')) AS request_fingerprint,
       CAST(epoch(TIMESTAMP '2025-04-01 00:00:00') - epoch(date_trunc('second', event_timestamp)) AS BIGINT) AS ingestion_lag_seconds,
       CASE WHEN query_text = 'NULL_QUERY' OR regexp_matches(query_text, '^[ \t\n\r\f\v]*$') THEN 'EMPTY_QUERY'
            ELSE regexp_replace(query_text, '[ \t\n\r\f\v]+', ' ', 'g') END AS cleaned_query
FROM req
