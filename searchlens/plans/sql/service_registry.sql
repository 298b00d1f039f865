, g AS (
  SELECT service_name, database_name, schema_name, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
         count(*) AS n, count(DISTINCT user_name) AS u, count(DISTINCT role_name) AS r,
         CAST(sum(response_time_ms) AS BIGINT) AS s
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-02 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
    AND service_name IS NOT NULL
  GROUP BY ALL
)
SELECT service_name, database_name, schema_name, first_seen, last_seen, n AS total_requests, u AS unique_users,
       r AS unique_roles, sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_latency_ms,
       CASE WHEN last_seen < TIMESTAMP '2025-03-25 00:00:00' THEN 'INACTIVE'
            WHEN last_seen < TIMESTAMP '2025-03-31 00:00:00' THEN 'LOW_ACTIVITY' ELSE 'ACTIVE' END AS service_status
FROM g
