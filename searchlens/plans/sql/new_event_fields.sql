, k AS (
  SELECT ts, unnest(json_keys(attrs)) AS key FROM ev WHERE ev_name = 'SEARCH_REQUEST' AND attrs IS NOT NULL
    AND json_type(attrs) = 'OBJECT'
)
SELECT DISTINCT key AS new_field_name, 'record_attributes' AS source_column,
       TIMESTAMP '2025-04-01 00:00:00' AS detected_at
FROM k WHERE ts >= TIMESTAMP '2025-03-31 00:00:00' AND ts < TIMESTAMP '2025-04-01 00:00:00'
  AND key NOT IN (SELECT key FROM k WHERE ts >= TIMESTAMP '2025-03-24 00:00:00' AND ts <= TIMESTAMP '2025-03-31 00:00:00')
