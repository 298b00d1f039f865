--standalone
-- The delivered firings: each alert's signals processed one at a time (FIRE
-- before RESOLVE at equal times); a FIRE is delivered when 15 minute
-- boundaries separate it from the last delivered one, and the first RESOLVE
-- while firing ends it.
WITH RECURSIVE s AS (
  SELECT alert_name, evaluated_at, action, CAST(floor(epoch(evaluated_at) / 60) AS BIGINT) AS m,
         row_number() OVER (PARTITION BY alert_name ORDER BY evaluated_at, CASE action WHEN 'FIRE' THEN 0 ELSE 1 END) AS rn
  FROM alert_signals
), st AS (
  SELECT DISTINCT alert_name, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS last_min,
         CAST(NULL AS TIMESTAMP) AS last_fired, CAST(NULL AS TIMESTAMP) AS last_resolved,
         CAST(NULL AS VARCHAR) AS current_state, CAST(0 AS BIGINT) AS fire_count
  FROM s
  UNION ALL
  SELECT st.alert_name, s.rn,
         CASE WHEN deliver THEN s.m ELSE st.last_min END,
         CASE WHEN deliver THEN s.evaluated_at ELSE st.last_fired END,
         CASE WHEN s.action = 'RESOLVE' AND st.current_state = 'FIRING' THEN s.evaluated_at ELSE st.last_resolved END,
         CASE WHEN deliver THEN 'FIRING' WHEN s.action = 'RESOLVE' AND st.current_state = 'FIRING' THEN 'RESOLVED'
              ELSE st.current_state END,
         st.fire_count + CASE WHEN deliver THEN 1 ELSE 0 END
  FROM st JOIN (SELECT *, true AS one FROM s) s ON s.alert_name = st.alert_name AND s.rn = st.rn + 1,
       LATERAL (SELECT s.action = 'FIRE' AND (st.last_min IS NULL OR s.m - st.last_min >= 15) AS deliver)
), fires AS (
  SELECT alert_name, last_fired AS fired_at, fire_count FROM st WHERE fire_count > 0
  GROUP BY ALL
), resolves AS (
  SELECT alert_name, fire_count, min(last_resolved) FILTER (WHERE last_resolved >= last_fired) AS resolved_at
  FROM st WHERE fire_count > 0 AND current_state = 'RESOLVED' GROUP BY ALL
)
SELECT f.alert_name, f.fired_at, r.resolved_at FROM fires f LEFT JOIN resolves r USING (alert_name, fire_count)
