, tried AS (
  SELECT session_id, query_text, min(event_timestamp) AS first_at
  FROM log WHERE session_id IS NOT NULL AND query_text IS NOT NULL GROUP BY ALL
), texts AS (
  SELECT session_id, list(query_text ORDER BY first_at, query_text) AS queries FROM tried GROUP BY ALL
), totals AS (
  SELECT session_id, count(DISTINCT request_id) AS request_count,
         count(DISTINCT request_id) FILTER (WHERE status_code <> 200) AS failed_count,
         count(DISTINCT user_name) AS distinct_users, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at
  FROM log WHERE session_id IS NOT NULL GROUP BY ALL
)
SELECT totals.*, date_diff('second', started_at, ended_at) AS duration_sec, coalesce(queries, []) AS queries
FROM totals LEFT JOIN texts USING (session_id)
