, h AS (
  SELECT service_name, date_trunc('hour', event_timestamp) AS hb, count(*) AS c FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-02 00:00:00' AND event_timestamp < TIMESTAMP '2025-03-31 23:00:00'
  GROUP BY ALL
), b AS (
  SELECT service_name, CAST(hour(hb) AS INTEGER) AS hour_of_day, avg(c) AS avg_volume, stddev_samp(c) AS stddev_volume
  FROM h GROUP BY ALL
), n AS (
  SELECT service_name, CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, count(*) AS current_volume FROM reqall
  WHERE event_timestamp >= TIMESTAMP '2025-03-31 23:00:00' AND event_timestamp < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY ALL
)
SELECT n.service_name, n.hour_of_day, current_volume, avg_volume, stddev_volume,
       CASE WHEN stddev_volume IS NULL OR stddev_volume = 0 THEN 'INSUFFICIENT_DATA'
            WHEN abs(current_volume - avg_volume) > 3 * stddev_volume THEN 'ANOMALY'
            WHEN abs(current_volume - avg_volume) > 2 * stddev_volume THEN 'WARNING' ELSE 'NORMAL' END AS anomaly_status
FROM n LEFT JOIN b ON n.service_name IS NOT DISTINCT FROM b.service_name AND n.hour_of_day = b.hour_of_day
