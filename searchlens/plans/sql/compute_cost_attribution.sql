, c AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name, user_name, role_name, count(*) AS n
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), t AS (
  SELECT hour_bucket, CAST(sum(n) AS BIGINT) AS total FROM c GROUP BY ALL
), m AS (
  -- Exact rounding in integers: credits are whole micro-credits.
  SELECT date_trunc('hour', start_time) AS hour_bucket, CAST(sum(credits_used) * 1000000 AS HUGEINT) AS cm
  FROM warehouse_metering
  WHERE warehouse_name = 'OBS_MONITOR_WH' AND start_time >= TIMESTAMP '2025-03-01 00:00:00'
    AND start_time < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
)
SELECT c.hour_bucket, service_name, user_name, role_name, n AS request_count,
       sign(cm) * ((2 * abs(cm) * 3 * n + 100 * total) // (200 * total)) / 10000.0 AS attributed_cost_usd,
       sign(cm) * ((2 * abs(cm) * n + total) // (2 * total)) / 1000000.0 AS attributed_credits
FROM c JOIN t USING (hour_bucket) JOIN m USING (hour_bucket)
