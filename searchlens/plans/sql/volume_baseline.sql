, h AS (
  SELECT date_trunc('hour', ts) AS hb, count(*) AS c
  FROM ev
  WHERE ev_name = 'SEARCH_REQUEST' AND ts >= TIMESTAMP '2025-03-04 00:00:00' AND ts < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY ALL
), g AS (
  SELECT CAST(dayofweek(hb) AS INTEGER) AS dow, CAST(hour(hb) AS INTEGER) AS hr, CAST(sum(c) AS BIGINT) AS s,
         count(*) AS n, avg(c) AS m, stddev_samp(c) AS sd
  FROM h GROUP BY ALL
)
SELECT dow, hr, ((2 * s + n) // (2 * n)) * 1.0 AS avg_requests,
       CAST(round(CAST(sd AS DECIMAL(38,6)), 0) AS DOUBLE) AS stddev_requests,
       CAST(round(CAST(m + 3 * coalesce(sd, 0) AS DECIMAL(38,6)), 0) AS DOUBLE) AS spike_threshold
FROM g
