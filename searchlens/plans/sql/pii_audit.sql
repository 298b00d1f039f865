, d AS (
  SELECT event_timestamp, user_name, service_name,
         CASE WHEN regexp_matches(query_text, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN 'SSN'
              WHEN regexp_matches(query_text, '[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}') THEN 'CREDIT_CARD'
              WHEN regexp_matches(query_text, '(?i)(password|passwd|pwd|secret|token)') THEN 'CREDENTIAL'
              WHEN regexp_matches(query_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'EMAIL' END AS detected_pii_type
  FROM req
)
SELECT event_timestamp, user_name, service_name, detected_pii_type, '***REDACTED***' AS redacted_query
FROM d WHERE detected_pii_type IS NOT NULL
