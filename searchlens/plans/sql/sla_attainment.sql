, h AS (
  SELECT service_name, date_trunc('hour', event_timestamp) AS hour_at, count(*) AS n,
         quantile_cont(response_time_ms, 0.95) AS p95, quantile_cont(response_time_ms, 0.99) AS p99,
         count(*) FILTER (WHERE status_code <> 200) AS e
  FROM reqall WHERE event_timestamp < TIMESTAMP '2025-04-01 00:00:00' GROUP BY ALL
), m AS (
  SELECT service_name, hour_at, 'p95_latency_ms' AS sla_metric, CAST(round(CAST(p95 AS DECIMAL(38,6)), 2) AS DOUBLE) AS v FROM h
  UNION ALL
  SELECT service_name, hour_at, 'p99_latency_ms', CAST(round(CAST(p99 AS DECIMAL(38,6)), 2) AS DOUBLE) FROM h
  UNION ALL
  SELECT service_name, hour_at, 'error_rate_pct', ((20000 * e + n) // (2 * n)) / 100.0 FROM h
), judged AS (
  SELECT m.*, (SELECT max(snapshot_at) FROM sla_definitions WHERE snapshot_at <= m.hour_at) AS snap FROM m
), t AS (
  SELECT snapshot_at, service_name, sla_metric, min(threshold_value) AS threshold FROM sla_definitions GROUP BY ALL
), c AS (
  SELECT j.service_name, j.sla_metric, CAST(date_trunc('month', j.hour_at) AS DATE) AS usage_month,
         count(*) AS measured_hours, count(*) FILTER (WHERE j.v > t.threshold) AS breached_hours
  FROM judged j JOIN t ON t.snapshot_at = j.snap AND t.service_name = j.service_name AND t.sla_metric = j.sla_metric
  GROUP BY ALL
)
SELECT *, ((20000 * (measured_hours - breached_hours) + measured_hours) // (2 * measured_hours)) / 100.0 AS attainment_pct
FROM c
