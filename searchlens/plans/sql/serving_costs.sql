--standalone
SELECT start_time, end_time, service_name, database_name, schema_name, credits AS serving_credits,
       round(credits * 3.00, 4) AS serving_cost_usd, service_id
FROM serving_hourly
WHERE start_time >= TIMESTAMP '2025-03-01 00:00:00' AND start_time < TIMESTAMP '2025-04-01 00:00:00'
