, g AS (
  SELECT query_text, count(*) AS n,
         count(*) FILTER (WHERE result_limit = 0 OR status_code <> 200) AS z,
         count(DISTINCT user_name) AS u, CAST(sum(response_time_ms) AS BIGINT) AS s
  FROM req WHERE query_text <> 'NULL_QUERY' GROUP BY ALL
), r AS (
  SELECT *, ((20000 * z + n) // (2 * n)) / 100.0 AS zp FROM g
)
SELECT query_text, n AS total_requests, z AS zero_result_count, u AS unique_users, zp AS zero_result_pct,
       sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS avg_latency_ms,
       CASE WHEN zp > 50 THEN 'POOR' WHEN zp > 20 THEN 'NEEDS_IMPROVEMENT' ELSE 'GOOD' END AS quality_rating
FROM r
