--standalone
WITH snaps AS (
  SELECT snapshot_at, dense_rank() OVER (ORDER BY snapshot_at DESC) AS r FROM (SELECT DISTINCT snapshot_at FROM sla_definitions)
), n AS (
  SELECT s.* FROM sla_definitions s JOIN snaps USING (snapshot_at) WHERE r = 1
), o AS (
  SELECT s.* FROM sla_definitions s JOIN snaps USING (snapshot_at) WHERE r = 2
), j AS (
  SELECT coalesce(n.service_name, o.service_name) AS service_name, coalesce(n.sla_metric, o.sla_metric) AS sla_metric,
         o.threshold_value AS old_threshold, n.threshold_value AS new_threshold, o.severity AS old_severity,
         n.severity AS new_severity,
         CASE WHEN o.service_name IS NULL THEN 'INSERT' WHEN n.service_name IS NULL THEN 'DELETE'
              WHEN o.threshold_value IS DISTINCT FROM n.threshold_value OR o.severity IS DISTINCT FROM n.severity
              THEN 'UPDATE' END AS action
  FROM n FULL JOIN o ON n.service_name = o.service_name AND n.sla_metric = o.sla_metric
)
SELECT (SELECT snapshot_at FROM snaps WHERE r = 1) AS change_timestamp, 'sla_admin' AS changed_by, action,
       service_name, sla_metric, old_threshold, new_threshold, old_severity, new_severity
FROM j WHERE action IS NOT NULL
