, m AS (
  SELECT service_name, quantile_cont(response_time_ms, 0.95) AS p95, quantile_cont(response_time_ms, 0.99) AS p99,
         count(*) AS n, count(*) FILTER (WHERE status_code <> 200) AS e
  FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-31 23:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
), s AS (
  SELECT * FROM sla_definitions WHERE snapshot_at = (SELECT max(snapshot_at) FROM sla_definitions)
), j AS (
  SELECT s.service_name, s.sla_metric, s.threshold_value, s.severity,
         CASE s.sla_metric WHEN 'p95_latency_ms' THEN CAST(round(CAST(m.p95 AS DECIMAL(38,6)), 2) AS DOUBLE)
                           WHEN 'p99_latency_ms' THEN CAST(round(CAST(m.p99 AS DECIMAL(38,6)), 2) AS DOUBLE)
                           WHEN 'error_rate_pct' THEN ((20000 * m.e + m.n) // (2 * m.n)) / 100.0 END AS current_value
  FROM s LEFT JOIN m ON s.service_name = m.service_name
)
SELECT *, CASE WHEN current_value > threshold_value THEN 'BREACHED' ELSE 'COMPLIANT' END AS sla_status FROM j
