, w AS (
  SELECT CAST(date_trunc('week', event_timestamp) AS TIMESTAMP) AS week_start, count(*) AS weekly_requests,
         count(DISTINCT user_name) AS weekly_active_users, count(DISTINCT service_name) AS services_used
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-01-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), l AS (
  SELECT *, lag(weekly_requests) OVER (ORDER BY week_start) AS prev_week_requests FROM w
)
SELECT *, CASE WHEN prev_week_requests > 0 THEN
         sign(weekly_requests - prev_week_requests)
         * ((200 * abs(weekly_requests - prev_week_requests) * 100 + prev_week_requests) // (2 * prev_week_requests)) / 100.0
       END AS wow_growth_pct
FROM l
