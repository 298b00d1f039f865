, hours AS (
  SELECT service_name, date_trunc('hour', event_timestamp) AS hour, count(*) AS n,
         count(*) FILTER (status_code <> 200) AS failed, quantile_cont(response_time_ms, 0.95) AS p95
  FROM log GROUP BY ALL
), bad AS (
  SELECT service_name, hour, hour - to_hours(row_number() OVER (PARTITION BY service_name ORDER BY hour)) AS run
  FROM hours WHERE n > 10 AND (failed * 100 > n * 5 OR p95 > 3000)
), incidents AS (
  SELECT service_name AS service, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at
  FROM bad GROUP BY service_name, run
)
SELECT service AS service_name, started_at, ended_at, count(*) AS request_count,
       count(*) FILTER (status_code <> 200) AS failed_count, count(*) FILTER (response_time_ms > 3000) AS slow_count,
       count(DISTINCT user_name) FILTER (status_code <> 200 OR response_time_ms > 3000) AS affected_users,
       quantile_cont(response_time_ms, 0.95) AS p95_latency_ms
FROM incidents JOIN log ON service_name IS NOT DISTINCT FROM service AND event_timestamp >= started_at AND event_timestamp < ended_at
GROUP BY service, started_at, ended_at
