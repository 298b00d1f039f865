, c AS (
  SELECT role_name, service_name, CAST(date_trunc('week', event_timestamp) AS DATE) AS usage_week, count(*) AS n
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-01-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
    AND service_name IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT service_name, usage_week, CAST(sum(n) AS BIGINT) AS total FROM c GROUP BY ALL
), b AS (
  SELECT service_name, CAST(date_trunc('week', usage_date) AS DATE) AS usage_week, sum(credits) AS credits
  FROM billing_daily WHERE usage_date >= DATE '2025-01-01' AND usage_date < DATE '2025-04-01' GROUP BY ALL
), s AS (
  -- Exact rounding in integers: credits are whole micro-credits.
  SELECT c.*, t.total, b.credits,
         sign(CAST(b.credits * 1000000 AS HUGEINT))
         * ((2 * abs(CAST(b.credits * 1000000 AS HUGEINT)) * n + total) // (2 * total)) AS share_micro
  FROM c JOIN t USING (service_name, usage_week) LEFT JOIN b USING (service_name, usage_week)
)
SELECT role_name, service_name, usage_week, n AS weekly_requests, total AS total_weekly_requests,
       ((20000 * n + total) // (2 * total)) / 100.0 AS pct_of_weekly_traffic,
       coalesce(credits, 0) AS service_actual_weekly_credits, share_micro / 1000000.0 AS attributed_credits_actual,
       sign(share_micro) * ((2 * abs(share_micro) * 3 + 100) // 200) / 10000.0 AS attributed_cost_usd
FROM s
