--standalone
WITH f AS (
  SELECT *, coalesce(indexing_state <> 'ACTIVE', false) AS stale,
         max(check_timestamp) OVER (PARTITION BY service_name) AS newest
  FROM freshness_log
), l AS (
  SELECT * FROM f WHERE check_timestamp = newest
)
SELECT newest AS check_timestamp, service_name,
       CASE WHEN bool_or(stale) THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM l GROUP BY newest, service_name
