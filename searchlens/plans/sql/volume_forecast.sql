, d AS (
  SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS y FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-01-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), f AS (
  SELECT min(day) AS first_day FROM d
), fit AS (
  SELECT regr_slope(y, day - first_day) AS b, regr_intercept(y, day - first_day) AS a, count(*) AS n FROM d, f
), h AS (
  SELECT DATE '2025-04-01' + CAST(k AS INTEGER) AS forecast_date FROM range(1, 31) t(k)
), p AS (
  SELECT forecast_date, CASE WHEN n >= 2 THEN greatest(0.0, a + b * (forecast_date - first_day)) END AS v
  FROM h, fit, f
)
SELECT forecast_date, v AS predicted_daily_requests, v * 0.001 AS predicted_daily_credits, v * 0.001 * 3.00 AS predicted_daily_cost_usd
FROM p
