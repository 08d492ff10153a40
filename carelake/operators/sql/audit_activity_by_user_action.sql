-- Per account and action: distinct accesses, weekend accesses, first and last access.
WITH d AS (SELECT DISTINCT log_id, user_id, action, accessed_at FROM audit_logs WHERE log_id IS NOT NULL)
SELECT user_id, action, count(*) AS accesses,
       count(*) FILTER (WHERE isodow(accessed_at) IN (6, 7)) AS weekend_accesses,
       min(accessed_at) AS first_access, max(accessed_at) AS last_access
FROM d GROUP BY user_id, action
