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
), s AS (
  -- Exact rounding in integers: credits are whole micro-credits.
  SELECT c.*, sign(CAST(b.credits * 1000000 AS HUGEINT))
         * ((2 * abs(CAST(b.credits * 1000000 AS HUGEINT)) * n + total) // (2 * total)) AS share_micro
  FROM c JOIN t USING (service_name, usage_date) LEFT JOIN b USING (service_name, usage_date)
)
SELECT role_name AS team_identifier, CAST(date_trunc('month', usage_date) AS DATE) AS billing_month,
       CAST(sum(n) AS BIGINT) AS total_requests, sum(share_micro) / 1000000.0 AS total_credits,
       sum(sign(share_micro) * ((2 * abs(share_micro) * 3 + 100) // 200)) / 10000.0 AS total_cost_usd
FROM s GROUP BY ALL
