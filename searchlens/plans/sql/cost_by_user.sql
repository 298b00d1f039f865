, r AS (
  SELECT * FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-01-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
    AND service_name IS NOT NULL
), c AS (
  SELECT user_name, role_name, service_name, CAST(event_timestamp AS DATE) AS usage_date, count(*) AS n FROM r GROUP BY ALL
), t AS (
  SELECT service_name, usage_date, CAST(sum(n) AS BIGINT) AS total FROM c GROUP BY ALL
), b AS (
  SELECT service_name, usage_date, sum(credits) AS credits FROM billing_daily
  WHERE usage_date >= DATE '2025-01-01' AND usage_date < DATE '2025-04-01' GROUP BY ALL
), j AS (
  -- Exact rounding in integers: credits are whole micro-credits.
  SELECT c.*, t.total, b.credits, CAST(b.credits * 1000000 AS HUGEINT) AS cm FROM c JOIN t USING (service_name, usage_date)
  LEFT JOIN b USING (service_name, usage_date)
), s AS (
  SELECT *, sign(cm) * ((2 * abs(cm) * n + total) // (2 * total)) AS share_micro FROM j
)
SELECT user_name, role_name, service_name, usage_date, n AS request_count, total AS total_daily_requests,
       ((20000 * n + total) // (2 * total)) / 100.0 AS pct_of_daily_traffic,
       coalesce(credits, 0) AS service_actual_credits, share_micro / 1000000.0 AS attributed_credits_actual,
       sign(share_micro) * ((2 * abs(share_micro) * 3 + 100) // 200) / 10000.0 AS attributed_cost_usd
FROM s
