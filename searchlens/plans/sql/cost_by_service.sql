, u AS (
  SELECT service_name, CAST(date_trunc('month', event_timestamp) AS DATE) AS usage_month, count(*) AS r,
         count(DISTINCT user_name) AS uu
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2024-04-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
    AND service_name IS NOT NULL
  GROUP BY ALL
), b AS (
  SELECT service_name, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month,
         sum(credits) FILTER (WHERE consumption_type = 'SERVING') AS sv,
         sum(credits) FILTER (WHERE consumption_type = 'EMBED_TEXT_TOKENS') AS em,
         sum(credits) FILTER (WHERE consumption_type = 'BATCH') AS ba, sum(credits) AS tot,
         CAST(sum(CASE WHEN regexp_matches(tokens, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                       THEN TRY_CAST(TRY_CAST(trim(tokens) AS DECIMAL(38,0)) AS BIGINT) END) AS BIGINT) AS tk
  FROM billing_daily WHERE usage_date >= DATE '2024-04-01' AND usage_date < DATE '2025-04-01'
  GROUP BY ALL
), j AS (
  SELECT coalesce(u.service_name, b.service_name) AS service_name, coalesce(u.usage_month, b.usage_month) AS usage_month,
         coalesce(r, 0) AS monthly_requests, coalesce(uu, 0) AS unique_users, coalesce(sv, 0) AS serving_credits,
         coalesce(em, 0) AS embedding_credits, coalesce(ba, 0) AS batch_credits, coalesce(tot, 0) AS total_actual_credits,
         coalesce(tk, 0) AS total_tokens_consumed
  FROM u FULL JOIN b ON u.service_name = b.service_name AND u.usage_month = b.usage_month
)
SELECT service_name, usage_month, monthly_requests, unique_users, serving_credits, embedding_credits, batch_credits,
       total_actual_credits, round(total_actual_credits * 3.00, 2) AS total_cost_usd, total_tokens_consumed,
       CASE WHEN monthly_requests > 0 THEN
         sign(total_actual_credits) * ((2 * abs(CAST(total_actual_credits * 1000000 AS HUGEINT)) * 100 + monthly_requests)
                                       // (2 * monthly_requests)) / 100000000.0 END AS actual_credit_per_request
FROM j
