--standalone
WITH m AS (
  SELECT date_trunc('month', start_time)::DATE AS usage_month, sum(credits_used) AS c
  FROM warehouse_metering WHERE warehouse_name = 'OBS_MONITOR_WH' GROUP BY ALL
), b AS (
  SELECT * FROM (VALUES ('monthly_500', 500.0, 75, 'NOTIFY'), ('monthly_500', 500.0, 90, 'NOTIFY'),
                        ('monthly_500', 500.0, 100, 'SUSPEND'), ('monthly_50', 50.0, 80, 'NOTIFY'),
                        ('monthly_50', 50.0, 100, 'SUSPEND')) t(budget_name, quota, pct, action)
), j AS (
  SELECT b.budget_name, m.usage_month, m.c, b.quota, b.pct, b.action, CAST(m.c AS DECIMAL(38,12)) * 100 / b.quota AS exact
  FROM m, b
), r AS (
  SELECT budget_name, usage_month, any_value(c) AS month_credits, any_value(exact) AS exact,
         max(pct) FILTER (WHERE pct <= exact) AS highest_trigger_pct,
         arg_max(action, pct) FILTER (WHERE pct <= exact) AS trigger_action
  FROM j GROUP BY ALL
)
SELECT budget_name, usage_month, month_credits, CAST(round(CAST(exact AS DECIMAL(38,12)), 2) AS DOUBLE) AS pct_of_quota,
       highest_trigger_pct, trigger_action
FROM r
