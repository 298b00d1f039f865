, g AS (
  SELECT service_name, date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS n,
         avg(result_limit) AS al, count(*) FILTER (WHERE result_limit = 0 OR result_limit IS NULL) AS nl,
         CAST(sum(response_time_ms) AS BIGINT) AS s, quantile_cont(response_time_ms, 0.5) AS p50,
         quantile_cont(response_time_ms, 0.95) AS p95, count(*) FILTER (WHERE status_code <> 200) AS e,
         count(DISTINCT query_text) AS uq
  FROM req WHERE event_timestamp <= TIMESTAMP '2025-03-31 23:57:00' GROUP BY ALL
)
SELECT service_name, hour_bucket, n AS request_count, al AS avg_result_limit, nl AS no_limit_requests,
       sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_latency_ms,
       CAST(round(CAST(p50 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p50_ms,
       CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS p95_ms, e AS error_count, uq AS unique_queries,
       n - uq AS repeated_queries, ((20000 * (n - uq) + n) // (2 * n)) / 100.0 AS query_repetition_pct
FROM g
