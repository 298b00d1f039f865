, s AS (
  SELECT attrs, val FROM ev
  WHERE ev_name = 'SEARCH_REQUEST' AND ts >= TIMESTAMP '2025-03-31 23:00:00' AND ts < TIMESTAMP '2025-04-01 00:00:00'
  ORDER BY ts DESC LIMIT 100
), f AS (
  SELECT * FROM (VALUES ('obs.object.name', 'STRING', 1), ('obs.database.name', 'STRING', 2),
                        ('obs.schema.name', 'STRING', 3), ('obs.user.name', 'STRING', 4), ('obs.role.name', 'STRING', 5),
                        ('obs.response_time_ms', 'NUMBER', 6), ('obs.response_status_code', 'NUMBER', 7)) t(field_path, expected_type, o)
), c AS (
  SELECT f.field_path, f.expected_type,
         count(*) FILTER (WHERE coalesce(list_contains(json_keys(s.attrs), f.field_path), false)
                           OR coalesce(list_contains(json_keys(s.val), f.field_path), false)) AS present_count,
         (SELECT count(*) FROM s) AS total_sampled
  FROM f CROSS JOIN s GROUP BY f.field_path, f.expected_type
), p AS (
  SELECT *, ((20000 * present_count + total_sampled) // (2 * total_sampled)) / 100.0 AS presence_pct FROM c
)
SELECT *, CASE WHEN presence_pct = 0 THEN 'MISSING' WHEN presence_pct < 50 THEN 'DEGRADED'
               WHEN presence_pct < 95 THEN 'PARTIAL' ELSE 'HEALTHY' END AS drift_status
FROM p
