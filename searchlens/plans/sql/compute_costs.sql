--standalone
WITH price AS (
  SELECT coalesce((SELECT arg_max(credit_per_req, effective_from) FROM pricing_config
                   WHERE service_type = 'WAREHOUSE_CREDIT_RATE' AND effective_to IS NULL) * 1000, 3.00) AS p
)
SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name, sum(credits_used) AS total_credits,
       CAST(sum(credits_used) AS DOUBLE) * (SELECT p FROM price) AS estimated_cost_usd
FROM warehouse_metering
WHERE warehouse_name = 'OBS_MONITOR_WH' AND start_time >= TIMESTAMP '2025-03-01 00:00:00'
  AND start_time < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY ALL
